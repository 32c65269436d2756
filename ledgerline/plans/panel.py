"""Both daily tables side by side: a gapless panel per country, and fatality by vaccination coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.counts import count_value
from ledgerline.functions.ratios import percent_of
from ledgerline.plans.revisions import REPORT_KEY, latest_per_key
from ledgerline.plans.sqltext import count_sql
from ledgerline.session import run_folder
from ledgerline.sources.tables import scan, store_table

MEASURES = ("new_cases", "new_deaths", "new_vaccinations")


def daily_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and calendar day from its first to its last report, with 7-day means."""
    d, v = (latest_per_key(t, REPORT_KEY, "last_updated").filter("continent is not null") for t in (deaths, vaccinations))
    d = d.select(*REPORT_KEY, F.col("continent").alias("c1"), "population", "new_cases", count_value("new_deaths").alias("new_deaths"), F.lit(True).alias("r1"))
    v = v.select(*REPORT_KEY, F.col("continent").alias("c2"), count_value("new_vaccinations").alias("new_vaccinations"), F.lit(True).alias("r2"))
    reports = d.join(v, REPORT_KEY, "full_outer")
    span = reports.groupBy("location").agg(F.to_date(F.min("date")).alias("first"), F.to_date(F.max("date")).alias("last"))
    days = span.select("location", F.explode(F.sequence("first", "last")).alias("day"))
    days = days.select("location", F.col("day").cast("timestamp_ntz").alias("date"))
    week = Window.partitionBy("location").orderBy("date").rowsBetween(-6, 0)
    return days.join(reports, REPORT_KEY, "left").select(
        *REPORT_KEY,
        F.coalesce("c1", "c2").alias("continent"),
        "population",
        F.coalesce("r1", "r2", F.lit(False)).alias("reported"),
        *MEASURES,
        *(F.avg(m).over(week).alias(f"{m}_7d") for m in MEASURES),
    )


def daily_panel_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Store the panel under ``epi_daily_panel``, replacing an earlier one."""
    panel = daily_panel(scan(spark, root, "epi_deaths"), scan(spark, root, "epi_vaccinations"))
    return store_table(panel, out_folder or run_folder(spark, "epi_panel"), "epi_daily_panel")


def fatality_by_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cases and deaths of country days by continent and doses given so far, in bands of 20 per 100 people."""
    d = latest_per_key(deaths, REPORT_KEY, "last_updated").filter("continent is not null and population > 0")
    d = d.select(*REPORT_KEY, "continent", "population", "new_cases", count_value("new_deaths").alias("new_deaths"), F.lit(None).cast("long").alias("given"))
    v = latest_per_key(vaccinations, REPORT_KEY, "last_updated").select(*REPORT_KEY, count_value("new_vaccinations").alias("given"))
    so_far = F.coalesce(F.sum("given").over(Window.partitionBy("location").orderBy("date")), F.lit(0))
    days = d.unionByName(v, allowMissingColumns=True).withColumn("doses", so_far).filter("population is not null")
    band = (20 * F.floor(F.col("doses") * 5 / F.col("population"))).cast("long")
    bands = days.groupBy("continent", band.alias("coverage_band")).agg(
        F.count("*").alias("n_days"), F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )
    return bands.withColumn("PercentageCasesDeceased", percent_of("total_deaths", "total_cases"))


def run_fatality_by_coverage(spark: SparkSession, root: str) -> DataFrame:
    return fatality_by_coverage(scan(spark, root, "epi_deaths"), scan(spark, root, "epi_vaccinations"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = """
d AS (SELECT * FROM epi_deaths QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY last_updated DESC) = 1),
v AS (SELECT * FROM epi_vaccinations QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY last_updated DESC) = 1)
"""

DAILY_PANEL_SQL = f"""
WITH {_LATEST},
dc AS (SELECT * FROM d WHERE continent IS NOT NULL), vc AS (SELECT * FROM v WHERE continent IS NOT NULL),
span AS (SELECT location, min(date) AS a, max(date) AS b
         FROM (SELECT location, date FROM dc UNION ALL SELECT location, date FROM vc) GROUP BY location),
days AS (SELECT location, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS date FROM span),
rows AS (
  SELECT days.location, days.date, coalesce(dc.continent, vc.continent) AS continent, population,
         dc.location IS NOT NULL OR vc.location IS NOT NULL AS reported, new_cases,
         {count_sql('new_deaths')} AS new_deaths, {count_sql('new_vaccinations')} AS new_vaccinations
  FROM days LEFT JOIN dc ON dc.location = days.location AND dc.date = days.date
  LEFT JOIN vc ON vc.location = days.location AND vc.date = days.date)
SELECT *, avg(new_cases) OVER w, avg(new_deaths) OVER w, avg(new_vaccinations) OVER w
FROM rows WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

FATALITY_BY_COVERAGE_SQL = f"""
WITH {_LATEST},
days AS (
  SELECT continent, population, new_cases, {count_sql('new_deaths')} AS new_deaths,
         coalesce((SELECT sum({count_sql('v.new_vaccinations')}) FROM v WHERE v.location = d.location AND v.date <= d.date), 0) AS doses
  FROM d WHERE continent IS NOT NULL AND population > 0)
SELECT continent, CAST(20 * floor(doses * 5 / population) AS BIGINT) AS coverage_band, count(*), sum(new_cases), sum(new_deaths),
       CASE WHEN sum(new_cases) <> 0 THEN sum(new_deaths) / sum(new_cases) * 100 END
FROM days GROUP BY ALL
"""
