"""Exploring the sales: approximate distributions and owner clusters.

The approximate statistics use Spark's mergeable sketches (quantile summaries
and HyperLogLog++), which aggregate partially on every task and merge after
the shuffle, so a large group never has to sit in one task.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.session import run_folder
from ledgerline.sources.tables import scan, store_table

QUANTILES = [0.25, 0.5, 0.75, 0.9]
# Quantile sketch accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Mergeable sketches of 2 to this power bytes: their estimates are off by about 0.6% (one standard deviation).
SKETCH_BITS = 15


def price_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of SalePrice per LandUse, with the exact count."""
    q = F.percentile_approx("SalePrice", QUANTILES, QUANTILE_ACCURACY)
    out = sales.groupBy("LandUse").agg(F.count("SalePrice").alias("n_sales"), q.alias("__q"))
    names = ["p25", "p50", "p75", "p90"]
    return out.select(
        "LandUse", "n_sales", *[F.col("__q").getItem(i).cast("double").alias(n) for i, n in enumerate(names)]
    )


def distinct_parcels_per_year(sales: DataFrame) -> DataFrame:
    """Approximate distinct parcels sold per calendar year, with the exact number of sales."""
    return sales.groupBy(F.year("SaleDate").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.approx_count_distinct("ParcelID", DISTINCT_RSD).alias("approx_parcels"),
    )


def owner_clusters(sales: DataFrame, id_col: str = "UniqueID", link_cols: tuple[str, ...] = ("OwnerName", "OwnerAddress")) -> DataFrame:
    """Clusters of sales linked, directly or through others, by an equal owner name or owner address.

    Sales with the same name and address count once, under their lowest id, and each
    is linked to the lowest id that has its name or its address. A sale without
    either is a cluster of its own.
    """
    linked = F.coalesce(*link_cols).isNotNull()
    owners = sales.filter(linked).groupBy(*link_cols).agg(F.min(id_col).alias("owner"))
    links = None
    for c in link_cols:
        known = owners.filter(F.col(c).isNotNull())
        part = known.join(known.groupBy(c).agg(F.min("owner").alias("first")), c).select("owner", "first")
        links = part if links is None else links.unionByName(part)
    components = connected_components(links).withColumnRenamed("id", "owner")
    named = owners.join(components, "owner", "left").select(*(F.col(c).alias(f"__{c}") for c in link_cols), F.coalesce("component", "owner").alias("cluster"))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"__{c}")) for c in link_cols))
    # Sales without either would all meet in one task of the join.
    labels = sales.filter(linked).select(id_col, *link_cols).join(named, same).select(id_col, F.col("cluster").alias("cluster_id"))
    alone = sales.filter(~linked).select(id_col, F.col(id_col).alias("cluster_id"))
    labels = labels.unionByName(alone)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(id_col, "cluster_id", "cluster_size")


def parcel_summaries(sales: DataFrame) -> DataFrame:
    """For each day of sale its number of sales and a small sketch of the distinct parcels, which can be merged over days."""
    return sales.filter("SaleDate is not null").groupBy(F.to_date("SaleDate").alias("day")).agg(
        F.count("*").alias("n_sales"), F.hll_sketch_agg("ParcelID", SKETCH_BITS).alias("parcels")
    )


def parcels_between(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row: the sales and about how many distinct parcels were sold from ``first`` to ``last``, both included."""
    days = summaries.filter(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_sales"), F.coalesce(merged_estimate(), F.lit(0)).alias("approx_parcels"))


def merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("parcels"))


def rolling_years(summaries: DataFrame) -> DataFrame:
    """For each calendar month with sales, the sales and distinct parcels of the twelve months that end with it."""
    month = F.trunc("day", "month").alias("sold")
    months = summaries.groupBy(month).agg(F.sum("n_sales").alias("n_sales"), F.hll_union_agg("parcels").alias("parcels"))
    ends = F.explode(F.sequence("sold", F.add_months("sold", 11), F.expr("interval 1 month"))).alias("month")
    years = months.select(ends, "n_sales", "parcels").groupBy("month").agg(F.sum("n_sales").alias("n_sales"), merged_estimate().alias("approx_parcels"))
    return years.join(months.select(F.col("sold").alias("month")), "month", "left_semi")


def parcels_any_range_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Store the daily summaries as ``parcel_summaries`` and report each rolling year from them.

    :func:`parcels_between` answers any other range of days from the stored table.
    """
    summaries = parcel_summaries(scan(spark, root, "parcel_sales"))
    return rolling_years(store_table(summaries, out_folder or run_folder(spark, "housing_parcels"), "parcel_summaries"))


def run_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return price_quantiles(scan(spark, root, "parcel_sales"))


def run_distinct_parcels(spark: SparkSession, root: str) -> DataFrame:
    return distinct_parcels_per_year(scan(spark, root, "parcel_sales"))


def run_owner_clusters(spark: SparkSession, root: str) -> DataFrame:
    return owner_clusters(scan(spark, root, "parcel_sales"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Reachability over rows sharing a link value; quadratic in a cluster's size, which suits small tables.
OWNER_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT UniqueID AS id, 'OwnerName:' || OwnerName AS link FROM parcel_sales WHERE OwnerName IS NOT NULL
  UNION ALL
  SELECT UniqueID, 'OwnerAddress:' || OwnerAddress FROM parcel_sales WHERE OwnerAddress IS NOT NULL),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b ON a.link = b.link AND a.id <> b.id),
reach(src, dst) AS (
  SELECT UniqueID, UniqueID FROM parcel_sales
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS UniqueID, MIN(dst) AS cluster_id, COUNT(*) AS cluster_size FROM reach GROUP BY src
"""
