"""Column expressions shared by the operators.

Everything here builds a ``Column``; nothing runs Python per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.isspace`` treats as white space, written as a
# Java regex class.  Java's plain ``\s`` only knows the ASCII six.
WHITESPACE_CHARS = r"\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WHITESPACE_CLASS = f"[{WHITESPACE_CHARS}]"

# A submission time is valid only as 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'.
SUBMISSION_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (tabs and newlines included) from both ends."""
    return F.regexp_replace(col_(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_number(c: str | Column) -> Column:
    """True for a non-null, non-NaN value (NaN compares greater than any number in Spark)."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def cut(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed binning: ``(edges[i], edges[i+1]] -> labels[i]``, anything else null."""
    if len(edges) != len(labels) + 1:
        raise ValueError("cut needs one more edge than labels")
    c = col_(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = is_number(c) & (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Cap into ``[lo, hi]``; null stays null (``least/greatest`` would turn it into a bound)."""
    c = col_(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round the binary value half-to-even: ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def parse_submission_time(c: str | Column) -> Column:
    """Timestamp (no zone) for a valid 'YYYY-MM-DD[ HH:MM:SS]' text, else null.

    The format is checked first because Spark's cast is lenient ('2021-2-3'),
    and ``try_cast`` turns impossible dates such as 30 February into null.
    """
    c = col_(c)
    return F.when(c.rlike(SUBMISSION_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def submission_year(c: str | Column) -> Column:
    return F.year(parse_submission_time(c)).cast("int")


def sentiment_rule(rating: str | Column) -> Column:
    """Batch rule: >= 4 Positive, == 3 Neutral, anything else (null too) Negative."""
    r = col_(rating)
    ok = is_number(r)
    return (F.when(ok & (r >= 4), "Positive")
            .when(ok & (r == 3), "Neutral")
            .otherwise("Negative"))


def flag_as_int(c: str | Column, default: int | None = 0) -> Column:
    """A 0/1 flag read through DOUBLE (so '1.0' works), missing or invalid as ``default``."""
    v = F.rint(col_(c).try_cast("double")).cast("int")
    return v if default is None else F.coalesce(v, F.lit(default))


def null_count(columns: Sequence[str]) -> Column:
    """Number of nulls among the given columns of a row."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def stars(rating: str | Column, full: str = "★", empty: str = "☆") -> Column:
    """Five-star string; the count is the rating rounded half-to-even (3.5 and 4.5 give 4)."""
    k = F.least(F.greatest(F.rint(col_(rating)), F.lit(0.0)), F.lit(5.0)).cast("int")
    return F.concat(F.repeat(F.lit(full), k), F.repeat(F.lit(empty), F.lit(5) - k))


def percent_text(c: str | Column, digits: int = 1) -> Column:
    """'87.5%' style text of ``100 * c`` rounded half-to-even."""
    return F.format_string(f"%.{digits}f%%", round_half_even(col_(c) * F.lit(100.0), digits))


def fingerprint(columns: Sequence[str | Column]) -> Column:
    """A 128-bit fingerprint of a row's content, as a struct of two hashes.

    Spark's hash passes over nulls, so which columns are null is hashed too:
    a value that moves to the next column changes the fingerprint.
    """
    cols = [col_(c) for c in columns]
    nulls = [c.isNull() for c in cols]
    return F.struct(*[F.xxhash64(F.lit(salt), *nulls, *cols).alias(name) for salt, name in ((1, "a"), (2, "b"))])
