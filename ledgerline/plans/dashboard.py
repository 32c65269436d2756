"""Dashboard extracts: four small result sets written as CSV files for a dashboard tool.

Each extract is computed with partial and final aggregation, sorted by a
distributed sort, and only then written as one CSV file with a header line.
The extract keeps an empty text distinguishable from NULL. A rerun replaces the
file at the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.counts import count_value
from ledgerline.operators.metrics import peak_rate
from ledgerline.operators.relational import excluding, missing, ranked
from ledgerline.plans.epidemic import global_totals
from ledgerline.plans.sqltext import count_sql, percent_sql
from ledgerline.session import run_folder
from ledgerline.sources.tables import export_extract, has_line_breaks, read_extract, scan

# Rollup locations that are not continents or income classes: the whole world and
# two groupings that overlap the continents. The continent extract leaves them out.
NON_CONTINENT_ROLLUPS = ["World", "European Union", "International"]


def global_numbers(deaths: DataFrame) -> DataFrame:
    """Extract 1: worldwide summed cases and deaths over country rows, and the death percentage."""
    return global_totals(deaths, "DeathPercentage")


def continent_deaths(deaths: DataFrame) -> DataFrame:
    """Extract 2: summed daily deaths per rollup location, world-level rollups excluded, highest first."""
    rollups = excluding(missing(deaths, "continent"), "location", NON_CONTINENT_ROLLUPS)
    out = rollups.groupBy("location").agg(F.sum(count_value("new_deaths")).alias("TotalDeathCount"))
    return ranked(out, "TotalDeathCount")


def infection_by_location(deaths: DataFrame) -> DataFrame:
    """Extract 3: peak cases and peak infected share per location, rollups included, by share."""
    out = deaths.groupBy(F.col("location").alias("Location"), F.col("population").alias("Population")).agg(
        F.max("total_cases").alias("HighestInfectionCount"),
        peak_rate("total_cases", "population").alias("PercentPopulationInfected"),
    )
    return ranked(out, "PercentPopulationInfected")


def infection_by_day(deaths: DataFrame) -> DataFrame:
    """Extract 4: extract 3 per day: a plain grouping by day, not a running maximum."""
    out = deaths.groupBy(
        F.col("location").alias("Location"), F.col("population").alias("Population"), "date"
    ).agg(
        F.max("total_cases").alias("HighestInfectionCount"),
        peak_rate("total_cases", "population").alias("PercentPopulationInfected"),
    )
    return ranked(out, "PercentPopulationInfected")


EXTRACTS = {
    "global_numbers": global_numbers,
    "continent_deaths": continent_deaths,
    "infection_by_location": infection_by_location,
    "infection_by_day": infection_by_day,
}

ORDERED_BY = {
    "continent_deaths": "TotalDeathCount",
    "infection_by_location": "PercentPopulationInfected",
    "infection_by_day": "PercentPopulationInfected",
}


def export_job(spark: SparkSession, root: str, name: str, out_folder: str | None = None) -> DataFrame:
    """Compute extract ``name`` over the deaths table, write it as one CSV file and return the file's rows."""
    folder = out_folder or run_folder(spark, "dashboard")
    rows = EXTRACTS[name](scan(spark, root, "epi_deaths"))
    order = [F.col(c).desc_nulls_last() for c in rows.columns if c == ORDERED_BY.get(name)]
    path = export_extract(rows, folder, name, order)
    return read_extract(spark, path, rows.schema, has_line_breaks(rows))


def run_global_numbers(spark: SparkSession, root: str) -> DataFrame:
    return export_job(spark, root, "global_numbers")


def run_continent_deaths(spark: SparkSession, root: str) -> DataFrame:
    return export_job(spark, root, "continent_deaths")


def run_infection_by_location(spark: SparkSession, root: str) -> DataFrame:
    return export_job(spark, root, "infection_by_location")


def run_infection_by_day(spark: SparkSession, root: str) -> DataFrame:
    return export_job(spark, root, "infection_by_day")


# ---------------------------------------------------------------- reference SQL (DuckDB)

GLOBAL_NUMBERS_SQL = f"""
SELECT SUM(new_cases) AS total_cases,
       CAST(SUM({count_sql('new_deaths')}) AS BIGINT) AS total_deaths,
       {percent_sql(f"SUM({count_sql('new_deaths')})", 'SUM(new_cases)')} AS DeathPercentage
FROM epi_deaths WHERE continent IS NOT NULL
"""

CONTINENT_DEATHS_SQL = f"""
SELECT location, CAST(SUM({count_sql('new_deaths')}) AS BIGINT) AS TotalDeathCount
FROM epi_deaths
WHERE continent IS NULL AND lower(rtrim(location)) NOT IN ('world', 'european union', 'international')
GROUP BY location ORDER BY TotalDeathCount DESC NULLS LAST
"""

INFECTION_BY_LOCATION_SQL = f"""
SELECT location AS Location, population AS Population, MAX(total_cases) AS HighestInfectionCount,
       MAX(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) * 100 AS PercentPopulationInfected
FROM epi_deaths GROUP BY location, population ORDER BY PercentPopulationInfected DESC NULLS LAST
"""

INFECTION_BY_DAY_SQL = f"""
SELECT location AS Location, population AS Population, date, MAX(total_cases) AS HighestInfectionCount,
       MAX(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0)) * 100 AS PercentPopulationInfected
FROM epi_deaths GROUP BY location, population, date ORDER BY PercentPopulationInfected DESC NULLS LAST
"""
