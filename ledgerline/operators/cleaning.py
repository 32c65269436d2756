"""Table changes re-expressed as immutable DataFrame transforms.

``UPDATE``, ``DELETE`` and ``ALTER TABLE`` become functions that return a new
DataFrame; the input is never modified.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.repeats import sent_if_few


def derive(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns (``ALTER TABLE ADD`` followed by ``UPDATE SET``)."""
    return df.withColumns(dict(exprs))


def update(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Rewrite ``col`` with ``expr``, keeping its position and type."""
    return df.withColumn(col, expr.cast(df.schema[col].dataType))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is NULL stay, as in ``DELETE``."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def delete_matching(base: DataFrame, flagged: DataFrame, row_id: str) -> DataFrame:
    """Remove the rows of ``base`` whose ``row_id`` appears in ``flagged``, a stored table.

    Few ids are sent to every task, so that ``base`` needs no shuffle.
    """
    ids = sent_if_few(flagged.select(F.col(row_id).alias("__id")).filter(F.col("__id").isNotNull()))
    return base.join(ids, base[row_id] == ids["__id"], "left_anti")


def fill_from_group(df: DataFrame, col: str, key: str, order: str) -> DataFrame:
    """Fill NULLs of ``col`` from the row of the same ``key`` with the lowest ``order``.

    Only rows whose ``col`` is known can donate, and a NULL ``key`` never
    matches anything, so such rows stay NULL. Known values never change and
    the row count is unchanged.

    Donors are found with a grouped ``min_by``, which aggregates partially on
    the map side, so a key holding a large share of all rows costs one row per
    task in the shuffle. Only the rows that need a value are joined to the
    donors; the rest pass through without a shuffle.
    """
    value, k = F.col(col), F.col(key)
    donors = (
        df.filter(value.isNotNull() & k.isNotNull())
        .groupBy(key)
        .agg(F.min_by(col, order).alias("__donor"))
    )
    keep = df.filter(value.isNotNull() | k.isNull())
    need = df.filter(value.isNull() & k.isNotNull())
    filled = (
        need.join(donors, key, "left")
        .withColumn(col, F.col("__donor"))
        .select(*df.columns)
    )
    return keep.unionByName(filled)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, out: str | None = None) -> DataFrame:
    """Keep the row with the lowest ``order`` per business key (NULL equals NULL).

    ``dropDuplicates`` would keep an arbitrary row. This is ``row_number() = 1``,
    which Spark plans as a group limit applied before and after the shuffle,
    so even a very large group of copies sends one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    rn = "__rn" if out is None else out
    kept = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1)
    if out is None:
        return kept.drop(rn)
    return kept.withColumn(out, F.col(out).cast("bigint"))
