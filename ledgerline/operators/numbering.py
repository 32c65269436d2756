"""Row numbers within groups, also where one group is huge.

``row_number() OVER (PARTITION BY keys ORDER BY o)`` shuffles all rows and sends
every row of a group to one task. So groups are counted first, by a hash of their
keys. A row alone in its group is number 1 and stays where it is; only the others
are shuffled. If a group is larger than a
block, groups are cut into blocks of consecutive ``o`` values
(``floor(o / block_size)``), so no window partition holds more than
``block_size`` rows:

1. number rows within each (group, block);
2. count rows per (group, block), a partially aggregated grouping;
3. over those counts, one small row per block, a running sum gives each
   block's offset inside its group;
4. a row's number is its block's offset plus its number inside the block.

Everything is deterministic, so a recomputation after executor loss gives
the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import null_safe_equal
from ledgerline.operators.repeats import FEW_VALUES, apart, repeated_groups

DEFAULT_BLOCK = 1 << 16


def number_rows(df: DataFrame, keys: Sequence[str], order: str, out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` by ascending integer ``order``.

    NULL keys group together, as in ``GROUP BY``. ``order`` must be unique
    within a group, so the numbering is deterministic; a NULL ``order`` sorts
    first. Block sizes bound the per-task work when ``order`` values are
    roughly dense (record ids); a group then needs one offset row per block.
    """
    groups = repeated_groups(df, keys)
    found = groups.agg(F.count("*").alias("groups"), F.max("count").alias("rows")).first()
    number = number_groups if (found["rows"] or 0) <= block_size else number_blocks
    if found["groups"] > FEW_VALUES:
        return number(df, keys, order, out, block_size)
    repeated, alone = apart(df, keys, F.broadcast(groups))
    return number(repeated, keys, order, out, block_size).unionByName(alone.withColumn(out, F.lit(1).cast("bigint")))


def number_groups(df: DataFrame, keys: Sequence[str], order: str, out: str, block_size: int) -> DataFrame:
    """Number the rows of groups that each fit in a block."""
    whole = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_first())
    return df.withColumn(out, F.row_number().over(whole).cast("bigint"))


def number_blocks(df: DataFrame, keys: Sequence[str], order: str, out: str, block_size: int) -> DataFrame:
    """Number the rows of groups of any size, block by block."""
    o = F.col(order)
    with_block = df.withColumn("__block", F.coalesce(F.floor(o / F.lit(block_size)), F.lit(None).cast("bigint")))
    parts = [*keys, "__block"]
    inner = with_block.withColumn(
        "__inner", F.row_number().over(Window.partitionBy(*parts).orderBy(o.asc_nulls_first()))
    )
    sizes = with_block.groupBy(*parts).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(
                Window.partitionBy(*keys)
                .orderBy(F.col("__block").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*[F.col(k).alias("__k_" + k) for k in parts], "__offset")
    cond = null_safe_equal([inner[k] for k in parts], [offsets["__k_" + k] for k in parts])
    joined = inner.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("__offset") + F.col("__inner")).cast("bigint").alias(out))
