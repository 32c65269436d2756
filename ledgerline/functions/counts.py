"""Counts delivered as text.

Death and vaccination counts arrive as integer text. Comparing them as text
ranks '9' above '10', so every aggregate reads them as 64-bit integers first.
A value is:

* NULL when the text is NULL or is not an integer,
* 0 when the text is empty or only blanks,
* the integer otherwise, with surrounding blanks ignored and an optional sign.

Integers that do not fit 64 bits count as invalid, never as a wrapped value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed run of ASCII decimal digits, nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for empty or all-blank text, NULL for NULL."""
    return F.trim(_col(c)) == F.lit("")


def integer_value(c: str | Column) -> Column:
    """The integer a non-blank text holds, NULL when it holds none."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def is_integer(c: str | Column) -> Column:
    """True when the text holds a 64-bit integer (blank text does not)."""
    return F.coalesce(integer_value(c).isNotNull(), F.lit(False))


def count_value(c: str | Column) -> Column:
    """Read a text count as a 64-bit integer: blank is 0, invalid or NULL is NULL."""
    t = F.trim(_col(c))
    return F.when(t == F.lit(""), F.lit(0).cast("bigint")).otherwise(integer_value(c))


def is_valid_count(c: str | Column) -> Column:
    """True when the text is NULL, blank, or a 64-bit integer."""
    c = _col(c)
    return c.isNull() | F.coalesce(is_blank(c), F.lit(False)) | is_integer(c)


def to_counts(df, cols):
    """Replace each text count column in ``cols`` by its 64-bit integer value, in place."""
    return df.withColumns({c: count_value(c) for c in cols})
