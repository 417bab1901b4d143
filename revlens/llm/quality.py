"""Quality rules for documents: fixed limits and the distance from what a language usually looks like.

Each document gets two histograms: its characters by class, and how often it uses the common words of its
language.  The reference of a language is the mean histogram of its documents that pass the fixed limits.
A document whose Jensen-Shannon distance from the reference is too large is rejected.  Short texts have
unsteady histograms, so each distance is only judged from a minimum length on.  A document of unknown language
is held against the reference it is nearest to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.llm.words import mix, split_words, text_slices, window_codes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20      # share of words in five-word windows that occur twice
MAX_CHARACTER_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.33
MIN_CHARACTERS_JUDGED = 500
MIN_WORDS_JUDGED = 100
MIN_REFERENCE_DOCS = 30        # in fewer, a handful of bad documents can bend the mean

# Frequent function words that are counted in every text, whatever its language.
COMMON_WORDS = {
    "en": "the of and to in a is that for on with as was at by it be this from are or an he not which you his have",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er aus bei",
    "fr": "de la le et les des en un du une que est pour qui dans sur pas au par il plus ce avec ne se son sont",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha",
}
SYMBOLS = "#*$%&|<>"
# Character classes: lower case, upper case, digits, white space, punctuation, symbols, characters beyond ASCII.
_CLASSES = 7
_CLASS = np.full(256, 4, np.uint8)
_CLASS[[b for b in range(128) if chr(b).islower()]] = 0
_CLASS[[b for b in range(128) if chr(b).isupper()]] = 1
_CLASS[[b for b in range(128) if chr(b).isdigit()]] = 2
_CLASS[list(b" \t\n\v\f\r")] = 3
_CLASS[list(SYMBOLS.encode())] = 5
_CLASS[192:] = 6
_CLASS[128:192] = 7            # later bytes of a character: not counted
_WORDS = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
_SIZE = _CLASSES + len(_WORDS) + 1     # the last entry counts all other words
_LIMITS = np.array([MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE])

_COUNTED = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, characters long, histogram array<float>")


def _known_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of the common words, also capitalised, and the number of each word."""
    forms = [f for w in _WORDS for f in (w, w.capitalize())]
    code = split_words(pa.array(forms)).code
    order = np.argsort(code)
    return code[order], np.repeat(np.arange(len(_WORDS)), 2)[order]


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, number = _known_words()
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts, n = part.column("text"), part.num_rows
            words = split_words(texts)
            n_words = np.diff(words.first)
            doc_of_word = np.repeat(np.arange(n), n_words)

            size = np.array([0 if t is None else len(t.encode()) for t in texts.to_pylist()])
            doc_of_byte = np.repeat(np.arange(n), size)
            kind = _CLASS[words.data]
            classes = np.bincount(doc_of_byte * 8 + kind, minlength=n * 8).reshape(n, 8)[:, :_CLASSES]

            place = np.minimum(np.searchsorted(known, words.code), len(known) - 1)
            word = np.where(known[place] == words.code, number[place], len(_WORDS))
            usage = np.bincount(doc_of_word * (len(_WORDS) + 1) + word, minlength=n * (len(_WORDS) + 1)).reshape(n, -1)

            start, code = window_codes(words, 5)
            _, which, times = np.unique(code ^ mix(doc_of_word[start].astype(np.uint64)), return_inverse=True, return_counts=True)
            covered = np.zeros(len(words.code) + 6, np.int64)
            twice = start[times[which] > 1]
            covered[twice] += 1
            covered[twice + 5] -= 1
            repeated = np.bincount(doc_of_word, np.cumsum(covered)[:len(words.code)] > 0, minlength=n).astype(np.int64)

            characters = classes.sum(axis=1)
            histogram = np.hstack([classes / np.maximum(characters, 1)[:, None], usage / np.maximum(n_words, 1)[:, None]])
            lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * _SIZE, pa.array(histogram.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("lang"), pa.array(n_words), pa.array(characters - classes[:, 3]),
                pa.array(classes[:, 5]), pa.array([_repeated_lines(t) for t in texts.to_pylist()], pa.int64()),
                pa.array(repeated), pa.array(characters), lists,
            ], names=[c.split()[0] for c in _COUNTED.split(", ")])


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, between 0 and 1) of each row of p from q."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, q)]
    return np.sqrt(np.maximum(0, sum(parts) / 2))


def _judge(batches: Iterator[pa.RecordBatch], references: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        lang = np.array(batch.column("lang").to_pylist(), object)
        flat = batch.column("histogram").flatten().to_numpy().reshape(-1, _SIZE).astype(float)
        found = np.full((2, len(lang)), np.nan)            # distances by characters and by words
        unknown = np.array([k is None for k in lang])
        for name, reference in references.items():
            rows = np.flatnonzero(unknown | (lang == name))
            own = np.stack([distance(flat[rows, part], reference[part]) for part in (slice(0, _CLASSES), slice(_CLASSES, None))])
            excess = [(d / _LIMITS[:, None]).max(axis=0) for d in (own, found[:, rows])]
            nearer = ~(excess[0] >= excess[1])              # also where there is no distance yet
            found[:, rows[nearer]] = own[:, nearer]
        columns = batch.drop_columns(["histogram", "lang"])
        for name, distances in zip(("character_distance", "word_distance"), found):
            columns = columns.append_column(name, pa.array(distances, from_pandas=True))
        yield columns


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, its two distances, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or more than 20 percent of the words lie in five-word windows
    that occur twice.  ``kept`` is false for these and for documents too far from their language.  A null
    text counts as empty.  Each value of lang has a reference of its own, and a document with a null lang is judged
    by the nearest one.  Where too few documents give a reference, only the fixed limits apply and the distances
    are null.  ``docs`` needs doc_id, text and lang; other columns are ignored.
    """
    counted = stored(docs.select("doc_id", "text", "lang").mapInArrow(_count, _COUNTED), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    means = (counted.where("not base_failed and lang is not null").groupBy("lang")
             .agg(F.count(F.lit(1)).alias("docs"), F.array(*[F.avg(F.col("histogram")[i]) for i in range(_SIZE)]).alias("mean"))
             .where(F.col("docs") >= MIN_REFERENCE_DOCS).collect())
    references = {r["lang"]: np.array(r["mean"]) for r in means}

    columns = [c for c in counted.columns if c not in ("histogram", "lang")]
    kinds = dict(counted.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in columns), "character_distance double", "word_distance double"])
    judged = counted.select(*columns, "histogram", "lang").mapInArrow(partial(_judge, references=references), schema)
    odd = (((F.col("characters") >= MIN_CHARACTERS_JUDGED) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE))
           | ((F.col("n_words") >= MIN_WORDS_JUDGED) & (F.col("word_distance") > MAX_WORD_DISTANCE)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).drop("characters")
