"""Reports on the sales: the market by city and year, a price index, and audits of addresses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import first_per_key
from ledgerline.plans.housing import CLEANING_JOB_SQL, SALE_KEY, cleaned_rows, cleaned_working
from ledgerline.plans.modeling import MIN_MARKET_PRICE
from ledgerline.session import run_folder
from ledgerline.sources.tables import scan, store_table


def market_report(cleaned: DataFrame) -> DataFrame:
    """Sales, median price and its change on the year before, by city and year with all subtotals."""
    sales = cleaned.filter(F.col("SalePrice").isNotNull()).select(
        F.upper(F.trim("PropertyCity")).alias("city"), F.year("SaleDate").alias("sale_year"), "SalePrice"
    )
    # Each bit of the grouping id tells that the column is summed over.
    level = F.element_at(F.array(*map(F.lit, ("city_year", "city", "year", "all"))), F.grouping_id().cast("int") + 1)
    totals = (
        sales.cube("city", "sale_year")
        .agg(level.alias("level"), F.count("SalePrice").alias("n_sales"), F.median("SalePrice").alias("median_price"))
        .filter("n_sales > 0")
    )
    before = Window.partitionBy("level", "city").orderBy("sale_year")
    last = F.when(F.lag("sale_year").over(before) == F.col("sale_year") - 1, F.lag("median_price").over(before))
    change = F.when(F.col("level").isin("city_year", "year") & (last != 0), (F.col("median_price") / last - 1) * 100)
    return totals.select("level", "city", "sale_year", "n_sales", "median_price", change.alias("change_percent"))


def market_report_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Store the market report under ``housing_market_report``, replacing an earlier one."""
    report = market_report(cleaned_rows(cleaned_working(scan(spark, root, "parcel_sales"))))
    return store_table(report, out_folder or run_folder(spark, "housing_market"), "housing_market_report")


def price_levels(pairs: list[tuple[int, int, int, float]]) -> list[tuple[int, int, float | None]]:
    """Year, pairs with a sale in it and index of each year, from (earlier year, later year, pairs, summed log change)."""
    years = sorted({y for a, b, _, _ in pairs for y in (a, b)})
    linked = set(years[:1])
    while more := {y for a, b, _, _ in pairs if linked & {a, b} for y in (a, b)} - linked:
        linked |= more
    free = [y for y in years[1:] if y in linked]
    place = {y: i for i, y in enumerate(free)}
    curve, slope = np.zeros((len(free), len(free))), np.zeros(len(free))
    for a, b, n, total in pairs:
        signs = [(place[y], sign) for y, sign in ((a, -1), (b, 1)) if y in place]
        for i, s in signs:
            slope[i] += s * total
            for j, t in signs:
                curve[i, j] += n * s * t
    levels = {years[0]: 0.0} if years else {}
    levels |= dict(zip(free, np.linalg.solve(curve, slope).tolist() if free else []))
    return [(y, sum(n for a, b, n, _ in pairs if y in (a, b)), 100 * float(np.exp(levels[y])) if y in levels else None) for y in years]


def price_index(working: DataFrame) -> DataFrame:
    """Repeat-sales index per year by least squares; the driver solves for one level a year."""
    sales = first_per_key(working, SALE_KEY, "UniqueID").filter(F.col("SalePrice") >= MIN_MARKET_PRICE).dropna(subset=["ParcelID", "PropertyAddress", "SaleDate"])
    own = Window.partitionBy("ParcelID", "PropertyAddress").orderBy("SaleDate", "UniqueID")
    year = F.year("SaleDate")
    pairs = (
        sales.select(F.lag(year).over(own).alias("a"), year.alias("b"), F.log(F.col("SalePrice") / F.lag("SalePrice").over(own)).alias("change"))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("change").alias("n"), F.sum("change").alias("total"))
    )
    rows = price_levels([tuple(r) for r in pairs.orderBy("a", "b").collect()])
    return working.sparkSession.createDataFrame(rows, "sale_year int, n_pairs long, price_index double")


def fill_choices(sales: DataFrame) -> DataFrame:
    """Each known address of a parcel that lacks one on some sale: its support, and whether the fill takes it."""
    known = F.col("PropertyAddress").isNotNull()
    parcels = (
        sales.filter("ParcelID is not null")
        .groupBy("ParcelID")
        .agg(F.count_if(~known).alias("n_missing"), F.min_by("PropertyAddress", F.when(known, F.col("UniqueID"))).alias("chosen"))
        .filter("n_missing > 0 and chosen is not null")
    )
    donors = sales.filter(known).groupBy("ParcelID", "PropertyAddress").agg(F.count("*").alias("n_donors"))
    return donors.join(parcels, "ParcelID").select(
        "ParcelID", "PropertyAddress", "n_missing", "n_donors", (F.col("PropertyAddress") == F.col("chosen")).alias("is_chosen")
    )


def standard_addresses(sales: DataFrame) -> DataFrame:
    """Give spellings of a parcel's address that differ in case, commas and blanks one spelling.

    One with a comma comes first, then the most frequent, then the lowest in code point order.
    """
    plain = F.trim(F.regexp_replace(F.translate(F.lower("PropertyAddress"), ",", " "), " +", " "))
    rows = sales.select("UniqueID", "ParcelID", "PropertyAddress", plain.alias("plain"))
    spellings = rows.dropna(subset=["ParcelID", "plain"]).groupBy("ParcelID", "plain", "PropertyAddress").agg(F.count("*").alias("n"))
    rank = F.struct(~F.col("PropertyAddress").contains(","), -F.col("n"), F.col("PropertyAddress").alias("best"))
    chosen = spellings.groupBy("ParcelID", "plain").agg(F.min(rank)["best"].alias("best"))
    return rows.join(chosen, ["ParcelID", "plain"], "left").select(
        "UniqueID", "ParcelID", "PropertyAddress", F.coalesce("best", "PropertyAddress").alias("StandardAddress")
    )


def run_price_index(spark: SparkSession, root: str) -> DataFrame:
    return price_index(cleaned_working(scan(spark, root, "parcel_sales")))


def run_fill_choices(spark: SparkSession, root: str) -> DataFrame:
    return fill_choices(scan(spark, root, "parcel_sales"))


def run_standard_addresses(spark: SparkSession, root: str) -> DataFrame:
    return standard_addresses(scan(spark, root, "parcel_sales"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MARKET_REPORT_SQL = f"""
WITH sales AS (
  SELECT upper(trim(PropertyCity)) AS city, CAST(year(SaleDate) AS INTEGER) AS sale_year, SalePrice
  FROM ({CLEANING_JOB_SQL}) WHERE SalePrice IS NOT NULL),
levels AS (
  SELECT 'city_year' AS level, city, sale_year, count(*) AS n, median(SalePrice) AS m FROM sales GROUP BY city, sale_year
  UNION ALL SELECT 'city', city, NULL, count(*), median(SalePrice) FROM sales GROUP BY city
  UNION ALL SELECT 'year', NULL, sale_year, count(*), median(SalePrice) FROM sales GROUP BY sale_year
  UNION ALL SELECT 'all', NULL, NULL, count(*), median(SalePrice) FROM sales HAVING count(*) > 0)
SELECT a.level, a.city, a.sale_year, a.n, a.m, CASE WHEN b.m <> 0 THEN (a.m / b.m - 1) * 100 END
FROM levels a LEFT JOIN levels b
  ON a.level = b.level AND a.city IS NOT DISTINCT FROM b.city AND b.sale_year = a.sale_year - 1
"""

FILL_CHOICES_SQL = """
SELECT ParcelID, PropertyAddress,
       (SELECT count(*) FROM parcel_sales m WHERE m.ParcelID = s.ParcelID AND m.PropertyAddress IS NULL) AS n_missing,
       count(*) AS n_donors,
       min(UniqueID) = (SELECT min(UniqueID) FROM parcel_sales k WHERE k.ParcelID = s.ParcelID AND k.PropertyAddress IS NOT NULL)
FROM parcel_sales s
WHERE PropertyAddress IS NOT NULL AND ParcelID IN (SELECT ParcelID FROM parcel_sales WHERE PropertyAddress IS NULL)
GROUP BY ParcelID, PropertyAddress
"""

STANDARD_ADDRESSES_SQL = """
WITH rows AS (
  SELECT UniqueID, ParcelID, PropertyAddress,
         trim(regexp_replace(replace(lower(PropertyAddress), ',', ' '), ' +', ' ', 'g')) AS plain FROM parcel_sales),
best AS (
  SELECT ParcelID, plain, PropertyAddress AS best FROM rows WHERE ParcelID IS NOT NULL AND plain IS NOT NULL
  GROUP BY ParcelID, plain, PropertyAddress
  QUALIFY row_number() OVER (PARTITION BY ParcelID, plain
                             ORDER BY contains(PropertyAddress, ',') DESC, count(*) DESC, PropertyAddress) = 1)
SELECT UniqueID, ParcelID, PropertyAddress, coalesce(best, PropertyAddress) FROM rows LEFT JOIN best USING (ParcelID, plain)
"""
