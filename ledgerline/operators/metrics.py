"""Totals, peaks, rates and running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.ratios import percent_of


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def totals(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str | Column]) -> DataFrame:
    """``SUM`` of each measure per group (one row overall when ``keys`` is empty); NULLs skipped."""
    aggs = [F.sum(_col(c)).alias(out) for out, c in measures.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def peaks(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str | Column]) -> DataFrame:
    """``MAX`` of each measure per group: the peak of a cumulative series, not its latest value."""
    aggs = [F.max(_col(c)).alias(out) for out, c in measures.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def pooled_rate(num: str | Column, den: str | Column) -> Column:
    """``SUM(num) / SUM(den) * 100`` as an aggregate; each sum skips its own NULLs."""
    return percent_of(F.sum(_col(num)), F.sum(_col(den)))


def peak_share(df: DataFrame, keys: Sequence[str], num: str | Column, den: str, peak: str, share: str) -> DataFrame:
    """Per group of ``keys`` plus ``den``: the peak of ``num`` and that peak as a percent of ``den``."""
    out = df.groupBy(*keys, den).agg(F.max(_col(num)).alias(peak))
    return out.withColumn(share, percent_of(peak, den))


def peak_rate(num: str | Column, den: str | Column) -> Column:
    """``MAX(num / den) * 100`` as an aggregate: the largest per-row ratio."""
    return F.max(F.try_divide(_col(num).cast("double"), _col(den).cast("double"))) * F.lit(100.0)


def running_total(df: DataFrame, value: str | Column, keys: Sequence[str], order: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` per group in ``order``.

    The frame is the default RANGE frame: rows sharing an ``order`` value
    share one total. The total is NULL until the first non-NULL value, then
    carries across NULLs. Each group is one window partition, so groups must
    be bounded in size (a daily series is bounded by its date span).
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.sum(_col(value)).over(w))
