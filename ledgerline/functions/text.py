"""Text predicates, recodes and address splits as native Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ignoring_case(c: str | Column, pattern: str) -> Column:
    """True when ``pattern`` occurs in the text, both lower-cased; NULL text never matches.

    The pattern is a literal substring: ``%`` and ``_`` have no special meaning.
    """
    return F.coalesce(F.lower(_col(c)).contains(F.lower(F.lit(pattern))), F.lit(False))


def folded(c: str | Column) -> Column:
    """Lower case without trailing blanks: the form in which flag values compare."""
    return F.lower(F.rtrim(_col(c)))


def equals_ignoring_case(c: str | Column, values: Iterable[str]) -> Column:
    """True when the text equals one of ``values``, ignoring case and trailing blanks."""
    return folded(c).isin([F.lower(F.rtrim(F.lit(v))) for v in values])


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace values equal to a key of ``mapping`` (ignoring case and trailing blanks).

    Every other value, NULL included, passes through unchanged.
    """
    c = _col(c)
    out = None
    for old, new in mapping.items():
        cond = folded(c) == F.lower(F.rtrim(F.lit(old)))
        out = F.when(cond, F.lit(new)) if out is None else out.when(cond, F.lit(new))
    return c if out is None else out.otherwise(c)


# The sold-as-vacant flag: single letters become the words they abbreviate.
VACANT_FLAG_WORDS = {"Y": "Yes", "N": "No"}


def split_at_first(c: str | Column, delim: str = ",") -> tuple[Column, Column]:
    """Split text at the first ``delim`` into (before, after).

    ``after`` is cut to at most as many characters as the whole text has
    without trailing blanks. Without the delimiter, ``before`` is the whole
    text and ``after`` is NULL. Nothing is trimmed.
    """
    c = _col(c)
    at = F.instr(c, delim)
    before = F.when(at > 0, F.substring_index(c, delim, 1)).otherwise(c)
    after = F.when(at > 0, F.substr(c, at + F.lit(len(delim)), F.length(F.rtrim(c))))
    return before, after


def split_from_right(c: str | Column, n_parts: int, delims: str = "[,.]", max_parts: int = 4) -> list[Column]:
    """Parts of the text counted from the right: index 0 is the last part.

    The text is cut at every character matched by ``delims``. With more than
    ``max_parts`` parts every result is NULL; a missing or empty part is NULL.
    Nothing is trimmed.
    """
    parts = F.split(_col(c), delims, -1)
    fits = F.size(parts) <= F.lit(max_parts)
    return [
        F.when(fits, F.nullif(F.try_element_at(parts, F.lit(-(i + 1))), F.lit("")))
        for i in range(n_parts)
    ]


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Conjunction of ``l <=> r`` over column pairs (NULL equals NULL)."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
