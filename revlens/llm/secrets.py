"""Finding secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access key ids and long hexadecimal strings.
Other candidates are long runs of key-like characters, without the parts that an allow-list explains.  A window
slides over each, and its Shannon entropy is kept up to date from the counts of the one character that leaves and the
one that enters.  Where the entropy is high for the candidate's character class, the span is reported.  Everything is a Spark SQL expression on the text column.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
BLOCK = 256                # windows of a candidate that are scanned in one go
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1      # of the characters in a candidate
PIECE = 256                # matches of a text that are placed in one go
# Least entropy, in bits a character, of a random-looking window: hexadecimal digits only, or a larger alphabet.
MIN_ENTROPY = {"hex": 3.0, "mixed": 3.6}
# Strings with much entropy that are no secrets: UUIDs, placeholders, runs of the alphabet or of digits, paths.
ALLOWED = (r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|example|sample|placeholder|changeme"
           r"|abcdefgh|01234567|12345678|(/[A-Za-z_-]+){3}")

KINDS = ("assign", "access", "hex", "entropy")
_SPAN = "array<struct<start:int,rank:int,end:int>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _running(sizes: Column) -> Column:
    """Sum of the sizes before each element, added up in pieces so that very long lists take no square of time."""
    def sums(part: Column, start: Column) -> Column:
        state = F.struct(start.cast("int").alias("at"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(part, state, lambda s, size: F.struct((s["at"] + size).alias("at"), F.concat(s["sums"], F.array(s["at"])).alias("sums")),
                           lambda s: s["sums"])

    def by_piece(pieces: Column) -> Column:
        starts = sums(F.transform(pieces, lambda p: F.aggregate(p, F.lit(0), lambda n, size: n + size)), F.lit(0))
        return F.flatten(F.zip_with(pieces, starts, sums))

    firsts = F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / PIECE).cast("int"))
    return _let(F.transform(firsts, lambda k: F.slice(sizes, k * PIECE + 1, PIECE)), by_piece)


def _matches(text: Column, pattern: str, rank: int, wanted: Column | None = None) -> Column:
    """Spans of all matches: their lengths, and the lengths of what lies between them, give the places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps, sizes = F.transform(F.split(text, pattern, -1), F.length), F.transform(found, F.length)

    def spans(lengths: Column) -> Column:
        before = _let(F.transform(lengths, lambda x: x["gap"] + F.coalesce(x["size"], F.lit(0))), _running)
        whole = F.zip_with(lengths, before, lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), F.lit(rank).alias("rank"), (at + x["gap"] + x["size"]).alias("end")))
        return F.filter(whole, lambda s: s["end"].isNotNull())          # behind the last gap there is no match

    placed = _let(F.arrays_zip(gaps.alias("gap"), sizes.alias("size")), spans)
    if wanted is None:
        return placed
    pairs = F.filter(F.arrays_zip(placed.alias("span"), wanted.alias("wanted")), lambda p: p["wanted"])
    return F.transform(pairs, lambda p: p["span"])


def _first_random(codes: Column, most: Column) -> Column:
    """The first window of a block whose sum of count * log2(count) is at most ``most``; null if there is none.

    One character enters and one leaves at each step.  ``counts`` is a string with a letter for each possible
    character: A if the window lacks it, B if it occurs once, and so on.
    """
    weight = [n * log2(n) if n else 0.0 for n in range(WINDOW + 2)]
    more = F.array(*[F.lit(b - a) for a, b in zip(weight, weight[1:])])           # what one more of a character adds
    begin = F.struct(F.repeat(F.lit("A"), F.lit(CODES)).alias("counts"), F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("hit"))

    def count(counts: Column, code: Column) -> Column:
        return F.ascii(F.substr(counts, code, F.lit(1))) - ord("A")

    def changed(counts: Column, code: Column, by: int) -> Column:
        return F.overlay(counts, F.chr(count(counts, code) + (ord("A") + by)), code, F.lit(1))

    def step(state: Column, i: Column) -> Column:
        new, old = codes[i], F.when(i >= WINDOW, F.get(codes, i - WINDOW))
        counts = F.when(old.isNull(), state["counts"]).otherwise(changed(state["counts"], old, -1))
        lost = F.when(old.isNull(), 0.0).otherwise(more[count(state["counts"], old) - 1])
        total = state["total"] - lost + more[count(state["counts"], new)]
        hit = F.when((i >= WINDOW - 1) & (total <= most + 1e-9), i - (WINDOW - 1))
        moved = F.struct(changed(counts, new, 1).alias("counts"), total.alias("total"), hit.alias("hit"))
        return F.when(state["hit"].isNotNull() | new.eqNullSafe(old), state).otherwise(moved)

    return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), begin, step, lambda state: state["hit"])


def _first_in_blocks(candidate: Column, most: Column) -> Column:
    """The first random window of a candidate, which is scanned in blocks that overlap by a window less one."""
    overlapping = f"(?=(.{{{WINDOW},{BLOCK + WINDOW - 1}}})).{{1,{BLOCK}}}"
    blocks = F.regexp_extract_all(candidate, F.lit(overlapping), F.lit(1))
    begin = F.struct(F.lit(0).alias("at"), F.lit(None).cast("int").alias("hit"))

    def scan(state: Column, block: Column) -> Column:
        codes = F.transform(F.filter(F.split(block, ""), lambda c: c != ""), lambda c: F.ascii(c) - (FIRST_CODE - 1))
        # With few different characters no window can be random.
        varied = F.log2(F.size(F.array_distinct(codes)).cast("double")) * WINDOW >= F.lit(WINDOW * log2(WINDOW)) - most
        found = _let(codes, lambda c: F.when(varied, _first_random(c, most)))
        return F.when(state["hit"].isNotNull(), state).otherwise(
            F.struct((state["at"] + BLOCK).alias("at"), (state["at"] + found).alias("hit")))

    return F.aggregate(blocks, begin, scan, lambda state: state["hit"])


def random_part(candidate: Column) -> Column:
    """struct(first, last): first and last window of ``candidate`` with high entropy; nulls if there is none.

    The entropy of a window of n characters is log2(n) - sum(count * log2(count)) / n over its characters.  The last
    window is the first one from behind; what lies between them is not scanned.
    """
    least = F.when(candidate.rlike("^[0-9a-fA-F]+$"), MIN_ENTROPY["hex"]).otherwise(MIN_ENTROPY["mixed"])
    most = F.lit(WINDOW) * (F.lit(log2(WINDOW)) - least)       # largest sum that is still random

    def ends(bound: Column) -> Column:
        last = F.length(candidate) - WINDOW - _first_in_blocks(F.reverse(candidate), bound)
        return F.struct(_first_in_blocks(candidate, bound).alias("first"), last.alias("last"))

    return _let(most, ends)


def _without_allowed(text: Column) -> Column:
    """The text with spaces over everything that the allow-list explains; all places stay."""
    found = F.transform(F.regexp_extract_all(text, F.lit(ALLOWED), F.lit(0)), lambda s: F.repeat(F.lit(" "), F.length(s)))
    parts = F.zip_with(F.split(text, ALLOWED, -1), found, lambda gap, blank: F.concat(gap, F.coalesce(blank, F.lit(""))))
    return F.when(text.rlike(ALLOWED), F.array_join(parts, "")).otherwise(text)


def _random_spans(text: Column) -> Column:
    """Spans of candidates with letters and digits, cut to the part with high entropy."""
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    likely = F.transform(found, lambda s: s.rlike("[0-9]") & s.rlike("[A-Za-z]"))
    strings = F.transform(F.filter(F.arrays_zip(found.alias("s"), likely.alias("ok")), lambda p: p["ok"]), lambda p: p["s"])
    both = F.arrays_zip(_matches(text, CANDIDATE, 3, likely).alias("span"), F.transform(strings, random_part).alias("part"))
    return F.transform(F.filter(both, lambda b: b["part"]["first"].isNotNull()), lambda b: F.struct(
        (b["span"]["start"] + b["part"]["first"]).alias("start"), F.lit(3).alias("rank"),
        (b["span"]["start"] + b["part"]["last"] + WINDOW).alias("end")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``known`` and ``random``, arrays of struct(start, rank, end).

    Places count characters (code points), the end is exclusive, and ``rank`` is the position in KINDS.
    ``known`` has the matches of known forms, sorted; ``random`` the high-entropy spans that overlap none
    of them.  A null text counts as empty.  ``docs`` needs doc_id and text; other columns are ignored.
    """
    text, none = F.col("text"), F.array().cast(_SPAN)
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= MIN_ASSIGNED)
    # Each cheap test only skips texts in which the costly expression after it would find nothing.
    assigned = F.when((text.contains(":") | text.contains("=")) & text.rlike(ASSIGN), _matches(text, ASSIGN, 0, long_enough))
    access = F.when(text.contains("AKIA"), _matches(text, ACCESS, 1))
    hexadecimal = F.when(text.rlike(HEX), _matches(text, HEX, 2))
    random = F.when(F.col("_open").isNotNull(), _random_spans(F.col("_open")))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("_open", F.when(text.rlike(CANDIDATE), _without_allowed(text)))
            .withColumn("known", F.sort_array(F.concat(*(F.coalesce(s, none) for s in (assigned, access, hexadecimal)))))
            .withColumn("random", F.coalesce(random, none))
            .select("doc_id", "known", F.filter("random", lambda r: ~F.exists(
                "known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))).alias("random")))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")
