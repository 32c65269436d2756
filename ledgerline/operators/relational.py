"""Filters, joins and ordered reports over DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import contains_ignoring_case, equals_ignoring_case

#: Rows of a key that are paired with as many others at once. A task holds all their pairs.
PAIR_BLOCK = 128


def project(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{output name: input column}``."""
    return df.select([F.col(src).alias(out) for out, src in mapping.items()])


def present(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is not NULL (an empty string counts as present)."""
    return df.filter(F.col(col).isNotNull())


def missing(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` contains ``pattern``, ignoring case; NULL never matches."""
    return df.filter(contains_ignoring_case(col, pattern))


def excluding(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``col`` is none of ``values`` (ignoring case and trailing blanks); NULL is dropped."""
    return df.filter(~equals_ignoring_case(col, list(values)))


def align(left: DataFrame, right: DataFrame, keys: Sequence[str], right_prefix: str | None = None,
          renamed: Sequence[str] = ()) -> DataFrame:
    """Inner equi-join on ``keys``, keeping every column of both sides.

    Right-side columns named in ``renamed`` (the keys among them) are prefixed
    with ``right_prefix`` so no name repeats. Rows without a partner or with a
    NULL key drop out; repeated keys multiply.
    """
    prefix = right_prefix or "right_"
    r = right.select([F.col(c).alias(prefix + c) if c in renamed else F.col(c) for c in right.columns])
    cond = [left[k] == r[prefix + k if k in renamed else k] for k in keys]
    return left.join(r, cond, "inner")


def in_blocks(df: DataFrame, key: str, row_id: str, size: int) -> DataFrame:
    """The rows of each ``key`` as arrays ``rows`` of about ``size``, numbered by ``block``; rows with a NULL key are left out."""
    known = df.filter(F.col(key).isNotNull())
    # At most one key in ``size`` rows is cut, so these keys are few.
    large = known.groupBy(key).count().filter(F.col("count") > size).select(key, F.ceil(F.col("count") / size).alias("__blocks"))
    block = F.pmod(F.xxhash64(row_id), F.coalesce("__blocks", F.lit(1))).alias("block")
    return known.join(F.broadcast(large), key, "left").groupBy(key, block).agg(F.collect_list(F.struct(*df.columns)).alias("rows"))


def peer_pairs(df: DataFrame, key: str, row_id: str, left_filter: Column | None = None, size: int = PAIR_BLOCK) -> DataFrame:
    """Every ordered pair of different rows sharing ``key`` (a NULL key never pairs), in ascending order of ``key``.

    Output columns are the left row's columns prefixed ``a_`` and the right
    row's prefixed ``b_``. The result grows with the square of rows per key,
    so narrow the left side with ``left_filter`` whenever possible.

    Rows are paired in blocks, and these are put in order before their pairs
    are written out. So the pairs themselves are never shuffled or sorted, and a
    key with many rows is spread over tasks by its pairs of blocks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        in_blocks(rows, key, row_id, size).select(key, F.col("block").alias(f"{side}_block"), F.col("rows").alias(f"{side}_rows"))
        for side, rows in (("a", df if left_filter is None else df.filter(left_filter)), ("b", df))
    )
    # Tasks get equal numbers of rows, so two blocks stand as often as they have pairs for each ``size``; all but the first are empty.
    share = F.explode(F.sequence(F.lit(0), F.floor(F.size("a_rows") * F.size("b_rows") / size))).alias("share")
    order = [key, "a_block", "b_block", "share"]
    met = left.join(right, key).select("*", share).withColumns({c: F.when(F.col("share") == 0, F.col(c)) for c in ("a_rows", "b_rows")})
    placed = met.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Plain explode would let Spark drop the empty ones before it deals out the rows.
    pairs = placed.select(F.explode_outer("a_rows").alias("a"), "b_rows").select("a", F.explode_outer("b_rows").alias("b"))
    different = pairs.filter(F.col(f"a.{row_id}") != F.col(f"b.{row_id}"))
    return different.select(*(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in df.columns))


def having_key_in(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``other`` (``IN (subquery)``); never multiplies rows."""
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias("__key")).filter(F.col("__key").isNotNull())
    return df.join(keys, df[key] == keys["__key"], "left_semi")


def top(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def ranked(df: DataFrame, measure: str, *ties: str | Column) -> DataFrame:
    """Rows by ``measure`` descending, NULLs last, then by ``ties``."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *ties)
