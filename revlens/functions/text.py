"""Array expressions for review text: tokenizing, stop-word removal, noun lemmas, bigrams.

Most are higher-order SQL functions evaluated per row inside the JVM, the others work on Arrow
batches: no Python per row and no shuffle of tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Informal forms the word tokenizer splits after their third letter.
SPLIT_FORMS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# Noun suffix rewrites of the lemmatiser, in the order candidates are made.
NOUN_SUFFIX_RULES = (("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
                     ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"))

# Byte by byte: a-z for a letter in either case, 0 for all else.
LOWER_LETTERS = np.array([ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else 0 for b in range(256)], np.uint8)


def _split_pattern() -> str:
    parts = [f"{w[:3]}(?={w[3:]}(?![a-z]))" for w in SPLIT_FORMS]
    return f"(?<![a-z])({'|'.join(parts)})"


def tokenize(text: Column) -> Column:
    """Lower-case and split at everything but a-z.

    Digits, accents, apostrophes and emoji break or vanish.  An empty or blank
    text gives an empty array; a null text gives null.  Only texts that hold
    an informal form are searched for it by pattern.
    """
    t = F.lower(text)
    informal = reduce(or_, (t.contains(w) for w in SPLIT_FORMS))
    t = F.when(informal, F.regexp_replace(t, _split_pattern(), "$1 ")).otherwise(t)
    return F.filter(F.split(t, "[^a-z]+"), lambda x: x != F.lit(""))


def remove_stop_terms(tokens: Column, stop_terms: Sequence[str], min_len: int = 3) -> Column:
    """Keep, in order and with repeats, tokens of at least ``min_len`` letters that are not stop terms.

    The stop list becomes a hashed set literal, so each token costs one lookup.
    """
    stops = sorted(set(stop_terms))
    return F.filter(tokens, lambda t: (F.length(t) >= min_len) & ~t.isin(stops))


def _candidates(t: Column, exceptions: Mapping[str, str]) -> Column:
    rewrites = [F.when(t.endswith(suf) & (F.length(t) >= len(suf)),
                       F.concat(t.substr(F.lit(1), F.length(t) - F.lit(len(suf))), F.lit(rep)))
                for suf, rep in NOUN_SUFFIX_RULES]
    rule_based = F.array(t, *rewrites)
    if not exceptions:
        return rule_based
    forms = sorted(exceptions)
    exc_map = F.create_map(*[x for f in forms for x in (F.lit(f), F.lit(exceptions[f]))])
    exc = F.try_element_at(exc_map, t)
    return F.when(exc.isNotNull(), F.array(t, exc)).otherwise(rule_based)


def lemmatize(tokens: Column, lemmas: Sequence[str], exceptions: Mapping[str, str]) -> Column:
    """Replace each token by its shortest candidate base form found in the noun dictionary.

    Candidates are the token itself and then either its irregular base form
    or its suffix rewrites (in rule order); the shortest dictionary entry wins,
    the earliest on equal length; with none the token is kept.  The lambda
    refers to nothing but its own token, so no outer array is re-evaluated
    per element.
    """
    known = sorted(set(lemmas))

    # Only a token with a rewritable ending or an irregular form can change:
    # every other token's only candidate is itself.
    endings = sorted({suf[-1] for suf, _ in NOUN_SUFFIX_RULES if suf.endswith("s")})
    others = sorted({suf for suf, _ in NOUN_SUFFIX_RULES if not suf.endswith("s")})
    forms = sorted(exceptions)

    def may_change(t: Column) -> Column:
        cond = F.lit(False)
        for e in endings + others:
            cond = cond | t.endswith(e)
        return cond | t.isin(forms) if forms else cond

    def one(t: Column) -> Column:
        found = F.filter(_candidates(t, exceptions), lambda c: c.isNotNull() & c.isin(known))
        best = F.aggregate(found, F.lit(None).cast("string"),
                           lambda acc, c: F.when(acc.isNull() | (F.length(c) < F.length(acc)), c).otherwise(acc))
        return F.when(may_change(t), F.coalesce(best, t)).otherwise(t)

    return F.transform(tokens, one)


def lemma_table(lemmas: Iterable[str], exceptions: Mapping[str, str]) -> dict[str, str]:
    """Every token that :func:`lemmatize` would change, with its base form.

    Read backwards, the suffix rules give the few forms that each noun can have, so the table grows with the dictionary only.
    """
    known, best = set(lemmas), {}
    for lemma in known:
        for order, (suffix, rewrite) in enumerate(NOUN_SUFFIX_RULES, 1):
            if lemma.endswith(rewrite):
                form = lemma[:len(lemma) - len(rewrite)] + suffix
                own = [(len(form), 0, form)] if form in known else []
                best[form] = min([best.get(form, (len(lemma), order, lemma)), (len(lemma), order, lemma), *own])
    for form, lemma in exceptions.items():
        found = [(len(c), i, c) for i, c in enumerate((form, lemma)) if c in known]
        best[form] = min(found) if found else (0, 0, form)
    return {form: lemma for form, (_, _, lemma) in best.items() if lemma != form}


def replace_tokens(batches: Iterator[pa.RecordBatch], column: str, table: Mapping[str, str]) -> Iterator[pa.RecordBatch]:
    """Batches in which the tokens that ``table`` lists are replaced, a whole batch at once."""
    forms, lemmas = pa.array(list(table), pa.string()), pa.array(list(table.values()), pa.string())
    for batch in batches:
        lists = batch.column(column)
        tokens = lists.flatten()
        at = pc.index_in(tokens, value_set=forms)
        offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())]).astype(np.int32)
        replaced = pa.ListArray.from_arrays(pa.array(offsets), pc.coalesce(lemmas.take(at), tokens), mask=lists.is_null())
        yield batch.set_column(batch.schema.get_field_index(column), column, replaced)


def _words(text: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The tokens of :func:`tokenize` for a batch of texts one after another, and the text that each is from."""
    text = pc.replace_substring(pc.replace_substring(text, "\u0130", "i\u0307"), "\u212a", "k")      # the others that have a-z in lower case
    ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    letters = LOWER_LETTERS[np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]] if data else np.zeros(0, np.uint8)
    ends, inside = ends - ends[0], np.concatenate([[False], letters > 0])
    first = inside[1:] & ~inside[:-1]
    edges = ends[:-1][ends[:-1] < len(letters)]
    first[edges] = inside[1:][edges]
    begin = np.flatnonzero(first)
    doc = np.searchsorted(ends, begin, side="right") - 1
    letters_before = np.concatenate([[0], np.cumsum(letters > 0)])
    offsets = np.append(letters_before[begin], letters_before[-1])

    def tokens() -> pa.StringArray:
        return pa.StringArray.from_buffers(len(doc), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters[letters > 0]))

    informal = np.flatnonzero(pc.is_in(tokens(), value_set=pa.array(SPLIT_FORMS)).to_numpy(zero_copy_only=False))
    offsets, doc = np.insert(offsets, informal + 1, offsets[informal] + 3), np.insert(doc, informal + 1, doc[informal])
    return tokens(), doc


def clean_text(text: Column, stop_terms: Sequence[str], lemmas: Iterable[str], exceptions: Mapping[str, str], min_len: int = 3) -> Column:
    """:func:`tokenize`, :func:`remove_stop_terms` and :func:`lemmatize` in one step over whole batches of texts.

    Stop terms and lemmas are looked up once for each different word of a batch.
    """
    stops, table = pa.array(sorted(set(stop_terms)), pa.string()), lemma_table(lemmas, exceptions)
    forms, bases = pa.array(list(table), pa.string()), pa.array(list(table.values()), pa.string())

    @F.arrow_udf("array<string>")
    def cleaned(texts: pa.Array) -> pa.Array:
        tokens, doc = _words(texts.cast(pa.string()))
        coded = tokens.dictionary_encode()
        words, code = coded.dictionary, coded.indices.to_numpy()
        kept = pc.and_(pc.greater_equal(pc.binary_length(words), min_len), pc.invert(pc.is_in(words, value_set=stops))).to_numpy(zero_copy_only=False)[code]
        words = pc.coalesce(bases.take(pc.index_in(words, value_set=forms)), words)
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc[kept], minlength=len(texts)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), words.take(pa.array(code[kept])), mask=texts.is_null())

    return cleaned(text)


def count_terms(batches: Iterator[pa.RecordBatch], terms: Mapping[str, int]) -> Iterator[pa.RecordBatch]:
    """For each row and each of ``terms`` among its tokens (the last column): the other columns, term, index and count."""
    known, index = pa.array(list(terms), pa.string()), pa.array(list(terms.values()), pa.int32())
    for batch in batches:
        *keys, tokens = batch.columns
        found = pc.fill_null(pc.index_in(tokens.flatten(), value_set=known), -1).to_numpy()
        row = np.repeat(np.arange(len(tokens)), pc.fill_null(pc.list_value_length(tokens), 0).to_numpy())
        pairs, n = np.unique(row[found >= 0] * max(1, len(terms)) + found[found >= 0], return_counts=True)
        row, term = np.divmod(pairs, max(1, len(terms)))
        yield pa.RecordBatch.from_arrays([*(k.take(pa.array(row)) for k in keys), known.take(pa.array(term)), index.take(pa.array(term)),
                                          pa.array(n, pa.int32())], names=[*batch.schema.names[:-1], "term", "term_index", "n"])


def explode_tokens(df: DataFrame, tokens: str, keep: Sequence[str] = (), out: str = "term") -> DataFrame:
    """One row per token, with the ``keep`` columns.

    Written as ``inline(arrays_zip(...))``: a plain ``explode`` of an array
    built by higher-order functions re-evaluated those functions per output
    row (measured at five times slower on review text).
    """
    return (df.select(*keep, F.inline(F.arrays_zip(F.col(tokens))))
            .withColumnRenamed(tokens, out))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs of an array, as 'first second' strings."""
    return F.filter(
        F.transform(tokens, lambda x, i: F.when(i + 1 < F.size(tokens), F.concat_ws(" ", x, tokens[i + 1]))),
        lambda b: b.isNotNull())
