"""How the daily figures came to be: what was known of a day when, and what a new delivery changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.counts import count_value
from ledgerline.plans.revisions import REPORT_KEY
from ledgerline.plans.sqltext import count_sql
from ledgerline.session import run_folder
from ledgerline.sources.tables import scan, store_table

#: Days after a day at which its figures are looked at again.
DELAYS = (2, 7, 14, 28)
DAY_MICROS = 86_400_000_000


def newest(value: Column, version: str, at_most: Column | None = None) -> Column:
    """Within a group, a struct with the ``value`` of the newest row, or of the newest up to a version; NULL if there is none.

    The struct keeps a NULL value apart from no row at all.
    """
    row = F.struct(value.alias("value"))
    return F.max_by(row, F.col(version)) if at_most is None else F.max_by(row, F.when(at_most, F.col(version)))


def cases_as_known(deaths: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """For each country day and delay, the new cases known at midnight UTC that many days later, beside the latest figure.

    Such a join with the newest earlier version usually pairs each question with all
    versions of its day. Here the questions are the same for every day, so one grouped pass
    answers them all: it keeps one version for each delay and aggregates before its shuffle.
    """
    day = F.unix_date(F.to_date("date")).cast("long")
    known = [
        newest(F.col("new_cases"), "last_updated", F.unix_micros("last_updated") <= (day + delay) * DAY_MICROS).alias(f"__{delay}")
        for delay in delays
    ]
    countries = deaths.filter(F.col("continent").isNotNull())
    days = countries.groupBy(*REPORT_KEY).agg(*known, newest(F.col("new_cases"), "last_updated")["value"].alias("latest_cases"))
    answers = [
        F.struct(
            F.lit(delay).alias("delay_days"), F.col(f"__{delay}").isNotNull().alias("published"), F.col(f"__{delay}.value").alias("known_cases")
        )
        for delay in delays
    ]
    return days.select(*REPORT_KEY, F.inline(F.array(*answers)), "latest_cases")


def delivery_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The location days that a delivery adds, removes or changes, with the figures of both tables.

    The newest revision of each day counts in either table, and a missing figure equals 0.
    Finding that revision already brings a day's rows together. So both tables are
    grouped in one pass, which compares them too, without a join.
    """
    columns = [*REPORT_KEY, "last_updated", "new_cases", count_value("new_deaths").alias("new_deaths")]
    figures = F.struct("new_cases", "new_deaths")
    both = stored.select(*columns, F.lit(False).alias("new")).unionByName(delivered.select(*columns, F.lit(True).alias("new")))
    days = both.groupBy(*REPORT_KEY).agg(
        F.max_by(figures, F.when(~F.col("new"), F.col("last_updated"))).alias("old"),
        F.max_by(figures, F.when(F.col("new"), F.col("last_updated"))).alias("fresh"),
    )
    differs = [F.coalesce(f"old.{c}", F.lit(0)) != F.coalesce(f"fresh.{c}", F.lit(0)) for c in ("new_cases", "new_deaths")]
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("fresh").isNull(), "removed").when(differs[0] | differs[1], "changed")
    )
    return days.withColumn("change", change).filter("change is not null").select(
        *REPORT_KEY,
        "change",
        F.col("old.new_cases").alias("stored_cases"),
        F.col("fresh.new_cases").alias("delivered_cases"),
        F.col("old.new_deaths").alias("stored_deaths"),
        F.col("fresh.new_deaths").alias("delivered_deaths"),
    )


def delivery_changes_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Compare the wide source as newly delivered with the deaths table and store the list as ``delivery_changes``."""
    changes = delivery_changes(scan(spark, root, "epi_deaths"), scan(spark, root, "epi_source"))
    return store_table(changes, out_folder or run_folder(spark, "epi_delivery_changes"), "delivery_changes")


def run_cases_as_known(spark: SparkSession, root: str) -> DataFrame:
    return cases_as_known(scan(spark, root, "epi_deaths"))


# Reference SQL (DuckDB)
CASES_AS_KNOWN_SQL = f"""
WITH reports AS (SELECT *, last_updated AT TIME ZONE 'UTC' AS published_at FROM epi_deaths WHERE continent IS NOT NULL),
questions AS (
  SELECT location, date, delay_days, date + delay_days * INTERVAL 1 DAY AS cut_off
  FROM (SELECT DISTINCT location, date FROM reports), (SELECT unnest({list(DELAYS)}) AS delay_days)),
known AS (
  SELECT q.*, r.published_at IS NOT NULL AS published, r.new_cases AS known_cases
  FROM questions q LEFT JOIN reports r ON r.location = q.location AND r.date = q.date AND r.published_at <= q.cut_off
  QUALIFY row_number() OVER (PARTITION BY q.location, q.date, q.delay_days ORDER BY r.published_at DESC NULLS LAST) = 1),
latest AS (
  SELECT location, date, new_cases AS latest_cases FROM reports
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY published_at DESC) = 1)
SELECT location, date, delay_days, published, known_cases, latest_cases FROM known JOIN latest USING (location, date)
"""


def _latest_sql(table: str) -> str:
    return f"""(SELECT location, date, new_cases, {count_sql('new_deaths')} AS new_deaths FROM {table}
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY last_updated DESC) = 1)"""


DELIVERY_CHANGES_SQL = f"""
SELECT location, date,
       CASE WHEN s.location IS NULL THEN 'added' WHEN d.location IS NULL THEN 'removed' ELSE 'changed' END AS change,
       s.new_cases AS stored_cases, d.new_cases AS delivered_cases, s.new_deaths AS stored_deaths, d.new_deaths AS delivered_deaths
FROM {_latest_sql('epi_deaths')} s FULL JOIN {_latest_sql('epi_source')} d USING (location, date)
WHERE s.location IS NULL OR d.location IS NULL OR coalesce(s.new_cases, 0) <> coalesce(d.new_cases, 0)
   OR coalesce(s.new_deaths, 0) <> coalesce(d.new_deaths, 0)
"""
