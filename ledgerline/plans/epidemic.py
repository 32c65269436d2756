"""Epidemic time-series analysis over the daily deaths and vaccinations tables.

"Countries" are rows with a non-NULL continent; rollup rows (continents, World,
income classes, ...) have a NULL continent and would count people several
times if summed with them. Each query is a function of DataFrames; the
``run_*`` functions read the tables under a root folder and call them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.counts import count_value
from ledgerline.functions.ratios import percent_of
from ledgerline.operators.metrics import running_total
from ledgerline.operators.relational import matching, present, ranked, top
from ledgerline.plans.sqltext import count_sql, percent_sql
from ledgerline.session import run_folder
from ledgerline.sources.schemas import EPI_DEATHS, EPI_VACCINATIONS
from ledgerline.sources.tables import publish_view, scan, store_table

DEFAULT_PATTERN = "united kingdom"


def _deaths(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "epi_deaths")


def _vaccinations(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "epi_vaccinations")


# ---------------------------------------------------------------- previews and series


def deaths_preview(deaths: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` country rows by location, then date."""
    return top(present(deaths, "continent"), n, "location", "date")


def vaccinations_preview(vaccinations: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` country rows of the vaccinations table by location, then date."""
    return top(present(vaccinations, "continent"), n, "location", "date")


def country_series(deaths: DataFrame) -> DataFrame:
    """The core daily series of every country row, by location and date."""
    return (
        present(deaths, "continent")
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def case_fatality_series(deaths: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Daily cumulative deaths as a percent of cumulative cases, for locations matching ``pattern``."""
    return (
        matching(deaths, "location", pattern)
        .select(
            "location",
            "date",
            "total_cases",
            "total_deaths",
            percent_of(count_value("total_deaths"), "total_cases").alias("PercentageCasesDeceased"),
        )
        .orderBy("location", "date")
    )


def infection_series(deaths: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Daily cumulative cases as a percent of population, for locations matching ``pattern``."""
    return (
        matching(deaths, "location", pattern)
        .select(
            "location",
            "date",
            "population",
            "total_cases",
            percent_of("total_cases", "population").alias("PercentPopulationInfected"),
        )
        .orderBy("location", "date")
    )


# ---------------------------------------------------------------- rankings


def infection_ranking(deaths: DataFrame) -> DataFrame:
    """Countries by peak cumulative cases as a percent of population, highest first."""
    out = (
        present(deaths, "continent")
        .groupBy("location", "population")
        .agg(F.max("total_cases").alias("HighestInfectionCount"))
        .withColumn("PercentPopulationInfected", percent_of("HighestInfectionCount", "population"))
    )
    return ranked(out, "PercentPopulationInfected")


def death_rate_ranking(deaths: DataFrame) -> DataFrame:
    """Countries by peak cumulative deaths as a percent of population, highest first."""
    out = (
        present(deaths, "continent")
        .groupBy("location", "population")
        .agg(F.max(count_value("total_deaths")).alias("HighestDeathCount"))
        .withColumn("PercentPopulationDeceased", percent_of("HighestDeathCount", "population"))
    )
    return ranked(out, "PercentPopulationDeceased")


def death_count_ranking(deaths: DataFrame) -> DataFrame:
    """Countries by peak cumulative death count (numeric, so '10' beats '9'), highest first."""
    out = present(deaths, "continent").groupBy("location").agg(
        F.max(count_value("total_deaths")).alias("TotalDeathCount")
    )
    return ranked(out, "TotalDeathCount")


def continent_peak_deaths(deaths: DataFrame) -> DataFrame:
    """Per continent, the death count of its worst-hit country (not a sum), highest first."""
    out = present(deaths, "continent").groupBy("continent").agg(
        F.max(count_value("total_deaths")).alias("TotalDeathCount")
    )
    return ranked(out, "TotalDeathCount")


def global_totals(deaths: DataFrame, percent_name: str = "PercentageCasesDeceased") -> DataFrame:
    """One row: daily cases and deaths summed over country rows, and deaths as a percent of cases."""
    return (
        present(deaths, "continent")
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(count_value("new_deaths")).alias("total_deaths"),
        )
        .withColumn(percent_name, percent_of("total_deaths", "total_cases"))
    )


# ---------------------------------------------------------------- joins and running totals

VACCINATION_RENAMES = ("iso_code", "continent", "location", "date", "last_updated")


def joined(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Both daily tables joined on location and date, rollups included, every column kept.

    The vaccinations side's key and bookkeeping columns get a ``vac_`` prefix.
    """
    v = vaccinations.select(
        [F.col(c).alias("vac_" + c) if c in VACCINATION_RENAMES else F.col(c) for c in vaccinations.columns]
    )
    return deaths.join(
        v, (deaths["location"] == v["vac_location"]) & (deaths["date"] == v["vac_date"]), "inner"
    )


def vaccination_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country days present in both tables with the running total of vaccinations per location.

    Pairs sharing a date share one total (RANGE frame). Days present only in
    the vaccinations table never count. A location's series is bounded by the
    reported date span, so one window partition per location stays small.
    """
    d = present(deaths, "continent").select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    pairs = d.join(v, ["location", "date"], "inner")
    rolled = running_total(pairs, count_value("new_vaccinations"), ["location"], "date", "RollingPeopleVaccinated")
    return rolled.select(
        F.col("continent").alias("Continent"),
        F.col("location").alias("Location"),
        F.col("date").alias("Date"),
        F.col("population").alias("Population"),
        F.col("new_vaccinations").alias("New_Vaccinations"),
        "RollingPeopleVaccinated",
    )


def vaccination_percent(rows: DataFrame) -> DataFrame:
    """Add the running total as a percent of population (it may pass 100: doses, not people)."""
    return rows.withColumn("PercentVaccinated", percent_of("RollingPeopleVaccinated", "Population"))


WHOLE = T.DecimalType(18, 0)


def vaccination_snapshot_rows(rows: DataFrame) -> DataFrame:
    """The six snapshot columns, with the three measures as whole-number decimals."""
    return rows.select(
        "Continent",
        "Location",
        "Date",
        F.col("Population").cast(WHOLE).alias("Population"),
        count_value("New_Vaccinations").cast(WHOLE).alias("New_vacinnations"),
        F.col("RollingPeopleVaccinated").cast(WHOLE).alias("RollingPeopleVac"),
    )


def staged_percent(snapshot: DataFrame) -> DataFrame:
    """Percent vaccinated computed from a stored snapshot's decimal measures."""
    return snapshot.withColumn("PercentVaccinated", percent_of("RollingPeopleVac", "Population"))


VACCINATION_VIEW = "PercentPopulationVaccinated"


def vaccination_progress_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """End-to-end vaccination progress.

    Reads both daily tables with declared types, stores the rows and their typed
    snapshot ``PercentPopulationVaccinated``, publishes the view of the same name
    without the percent column, and returns the rows with the percent. A rerun
    replaces all three.
    """
    folder = out_folder or run_folder(spark, "vaccination_progress")
    rows = vaccination_rows(_deaths(spark, root), _vaccinations(spark, root))
    stored = store_table(rows, folder, "vaccination_progress")
    store_table(vaccination_snapshot_rows(stored), folder, VACCINATION_VIEW)
    view = publish_view(stored, VACCINATION_VIEW)
    return vaccination_percent(view)


def vaccination_staged_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Vaccination progress read back from a stored typed snapshot, percent computed from it."""
    folder = out_folder or run_folder(spark, "vaccination_staged")
    rows = vaccination_rows(_deaths(spark, root), _vaccinations(spark, root))
    stored = store_table(vaccination_snapshot_rows(rows), folder, VACCINATION_VIEW)
    return staged_percent(stored)


# ---------------------------------------------------------------- summaries and audits


def country_summary(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country combining peak cases, peak deaths, their shares and the peak vaccination share."""
    keys = ["continent", "location", "population"]
    peaks = (
        present(deaths, "continent")
        .groupBy(*keys)
        .agg(
            F.max("total_cases").alias("HighestInfectionCount"),
            F.max(count_value("total_deaths")).alias("HighestDeathCount"),
        )
        .withColumn("PercentPopulationInfected", percent_of("HighestInfectionCount", "population"))
        .withColumn("PercentPopulationDeceased", percent_of("HighestDeathCount", "population"))
    )
    vac = (
        vaccination_percent(vaccination_rows(deaths, vaccinations))
        .groupBy("Continent", "Location", "Population")
        .agg(F.max("PercentVaccinated").alias("PeakPercentVaccinated"))
    )
    cond = (
        peaks["continent"].eqNullSafe(vac["Continent"])
        & peaks["location"].eqNullSafe(vac["Location"])
        & peaks["population"].eqNullSafe(vac["Population"])
    )
    return peaks.join(vac, cond, "left").select(
        peaks["continent"],
        peaks["location"],
        peaks["population"],
        "HighestInfectionCount",
        "PercentPopulationInfected",
        "HighestDeathCount",
        "PercentPopulationDeceased",
        "PeakPercentVaccinated",
    )


def continent_rollup_check(deaths: DataFrame) -> DataFrame:
    """Continent rollup rows' daily new cases beside the sum over that continent's countries."""
    continents = present(deaths, "continent").select(F.col("continent").alias("location")).distinct()
    reported = (
        deaths.filter(F.col("continent").isNull())
        .join(continents, "location", "left_semi")
        .groupBy("location", "date")
        .agg(F.sum("new_cases").alias("reported_new_cases"))
    )
    countries = (
        present(deaths, "continent")
        .groupBy(F.col("continent").alias("location"), "date")
        .agg(F.sum("new_cases").alias("country_new_cases"))
    )
    return (
        reported.join(countries, ["location", "date"], "left")
        .withColumn("difference", F.col("reported_new_cases") - F.col("country_new_cases"))
        .select("location", "date", "reported_new_cases", "country_new_cases", "difference")
    )


def duplicate_keys(deaths: DataFrame) -> DataFrame:
    """(location, date) keys delivered more than once: how many rows, how many distinct versions.

    Two partially aggregated groupings, never a per-key collection: first one
    row per distinct whole row, then one per key.
    """
    versions = deaths.groupBy(*deaths.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy("location", "date")
        .agg(
            F.sum("__n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("last_updated").alias("first_update"),
            F.max("last_updated").alias("last_update"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def text_count_audit(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """How many values of each text count column are NULL, blank, integer or invalid."""
    from ledgerline.functions.counts import integer_value, is_blank

    def audit(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        aggs = []
        for c in cols:
            blank = F.coalesce(is_blank(c), F.lit(False))
            value = integer_value(c)
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                F.count_if(blank).alias(f"{c}__blank"),
                F.count_if(value.isNotNull()).alias(f"{c}__integer"),
                F.count_if(F.col(c).isNotNull() & ~blank & value.isNull()).alias(f"{c}__invalid"),
                F.count_if(value < 0).alias(f"{c}__negative"),
            ]
        wide = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    *[F.col(f"{c}__{k}").alias(f"n_{k}") for k in ("null", "blank", "integer", "invalid", "negative")],
                )
                for c in cols
            ]
        )
        return wide.select(F.inline(rows))

    return audit(deaths, "epi_deaths", ["total_deaths", "new_deaths"]).unionByName(
        audit(vaccinations, "epi_vaccinations", ["new_vaccinations", "total_vaccinations"])
    )


def continent_daily_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Daily vaccinations per continent summed over its countries, with a running total.

    After the daily grouping a continent has one row per day, so its window
    partition is bounded by the date span.
    """
    daily = (
        present(vaccinations, "continent")
        .groupBy("continent", "date")
        .agg(F.sum(count_value("new_vaccinations")).alias("new_vaccinations"))
    )
    w = Window.partitionBy("continent").orderBy("date")
    return daily.withColumn("RollingVaccinations", F.sum("new_vaccinations").over(w))


# ---------------------------------------------------------------- runners over a root folder


def run_deaths_preview(spark: SparkSession, root: str) -> DataFrame:
    return deaths_preview(_deaths(spark, root))


def run_vaccinations_preview(spark: SparkSession, root: str) -> DataFrame:
    return vaccinations_preview(_vaccinations(spark, root))


def run_country_series(spark: SparkSession, root: str) -> DataFrame:
    return country_series(_deaths(spark, root))


def run_case_fatality_series(spark: SparkSession, root: str) -> DataFrame:
    return case_fatality_series(_deaths(spark, root))


def run_infection_series(spark: SparkSession, root: str) -> DataFrame:
    return infection_series(_deaths(spark, root))


def run_infection_ranking(spark: SparkSession, root: str) -> DataFrame:
    return infection_ranking(_deaths(spark, root))


def run_death_rate_ranking(spark: SparkSession, root: str) -> DataFrame:
    return death_rate_ranking(_deaths(spark, root))


def run_death_count_ranking(spark: SparkSession, root: str) -> DataFrame:
    return death_count_ranking(_deaths(spark, root))


def run_continent_peak_deaths(spark: SparkSession, root: str) -> DataFrame:
    return continent_peak_deaths(_deaths(spark, root))


def run_global_totals(spark: SparkSession, root: str) -> DataFrame:
    return global_totals(_deaths(spark, root))


def run_joined(spark: SparkSession, root: str) -> DataFrame:
    return joined(_deaths(spark, root), _vaccinations(spark, root))


def run_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return country_summary(_deaths(spark, root), _vaccinations(spark, root))


def run_continent_rollup_check(spark: SparkSession, root: str) -> DataFrame:
    return continent_rollup_check(_deaths(spark, root))


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(_deaths(spark, root))


def run_text_count_audit(spark: SparkSession, root: str) -> DataFrame:
    return text_count_audit(_deaths(spark, root), _vaccinations(spark, root))


def run_continent_daily_vaccinations(spark: SparkSession, root: str) -> DataFrame:
    return continent_daily_vaccinations(_vaccinations(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEATHS_PREVIEW_SQL = """
SELECT * FROM epi_deaths WHERE continent IS NOT NULL
ORDER BY location NULLS FIRST, date NULLS FIRST LIMIT 10
"""

VACCINATIONS_PREVIEW_SQL = """
SELECT * FROM epi_vaccinations WHERE continent IS NOT NULL
ORDER BY location NULLS FIRST, date NULLS FIRST LIMIT 10
"""

COUNTRY_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM epi_deaths WHERE continent IS NOT NULL
ORDER BY location NULLS FIRST, date NULLS FIRST
"""

CASE_FATALITY_SERIES_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {percent_sql(count_sql('total_deaths'), 'total_cases')} AS PercentageCasesDeceased
FROM epi_deaths WHERE contains(lower(location), lower('{DEFAULT_PATTERN}'))
ORDER BY location, date
"""

INFECTION_SERIES_SQL = f"""
SELECT location, date, population, total_cases,
       {percent_sql('total_cases', 'population')} AS PercentPopulationInfected
FROM epi_deaths WHERE contains(lower(location), lower('{DEFAULT_PATTERN}'))
ORDER BY location, date
"""

INFECTION_RANKING_SQL = f"""
SELECT location, population, MAX(total_cases) AS HighestInfectionCount,
       {percent_sql('MAX(total_cases)', 'population')} AS PercentPopulationInfected
FROM epi_deaths WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY PercentPopulationInfected DESC NULLS LAST
"""

DEATH_RATE_RANKING_SQL = f"""
SELECT location, population, MAX({count_sql('total_deaths')}) AS HighestDeathCount,
       {percent_sql(f"MAX({count_sql('total_deaths')})", 'population')} AS PercentPopulationDeceased
FROM epi_deaths WHERE continent IS NOT NULL
GROUP BY location, population ORDER BY PercentPopulationDeceased DESC NULLS LAST
"""

DEATH_COUNT_RANKING_SQL = f"""
SELECT location, MAX({count_sql('total_deaths')}) AS TotalDeathCount
FROM epi_deaths WHERE continent IS NOT NULL
GROUP BY location ORDER BY TotalDeathCount DESC NULLS LAST
"""

CONTINENT_PEAK_DEATHS_SQL = f"""
SELECT continent, MAX({count_sql('total_deaths')}) AS TotalDeathCount
FROM epi_deaths WHERE continent IS NOT NULL
GROUP BY continent ORDER BY TotalDeathCount DESC NULLS LAST
"""

GLOBAL_TOTALS_SQL = f"""
SELECT SUM(new_cases) AS total_cases,
       CAST(SUM({count_sql('new_deaths')}) AS BIGINT) AS total_deaths,
       {percent_sql(f"SUM({count_sql('new_deaths')})", 'SUM(new_cases)')} AS PercentageCasesDeceased
FROM epi_deaths WHERE continent IS NOT NULL
"""

JOINED_SQL = """
SELECT d.*, v.iso_code AS vac_iso_code, v.continent AS vac_continent, v.location AS vac_location,
       v.date AS vac_date, v.new_vaccinations, v.total_vaccinations, v.last_updated AS vac_last_updated
FROM epi_deaths d JOIN epi_vaccinations v ON d.location = v.location AND d.date = v.date
"""

_VACCINATION_ROWS_SQL = f"""
SELECT d.continent AS Continent, d.location AS Location, d.date AS Date, d.population AS Population,
       v.new_vaccinations AS New_Vaccinations,
       CAST(SUM({count_sql('v.new_vaccinations')}) OVER (PARTITION BY d.location ORDER BY d.date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS RollingPeopleVaccinated
FROM epi_deaths d JOIN epi_vaccinations v ON d.location = v.location AND d.date = v.date
WHERE d.continent IS NOT NULL
"""

VACCINATION_PROGRESS_SQL = f"""
WITH rows AS ({_VACCINATION_ROWS_SQL})
SELECT *, {percent_sql('RollingPeopleVaccinated', 'Population')} AS PercentVaccinated FROM rows
"""

VACCINATION_STAGED_SQL = f"""
WITH rows AS ({_VACCINATION_ROWS_SQL}),
snap AS (
  SELECT Continent, Location, Date, CAST(Population AS DECIMAL(18,0)) AS Population,
         CAST({count_sql('New_Vaccinations')} AS DECIMAL(18,0)) AS New_vacinnations,
         CAST(RollingPeopleVaccinated AS DECIMAL(18,0)) AS RollingPeopleVac
  FROM rows)
SELECT *, {percent_sql('RollingPeopleVac', 'Population')} AS PercentVaccinated FROM snap
"""

COUNTRY_SUMMARY_SQL = f"""
WITH rows AS ({_VACCINATION_ROWS_SQL}),
vac AS (
  SELECT Continent, Location, Population,
         MAX({percent_sql('RollingPeopleVaccinated', 'Population')}) AS PeakPercentVaccinated
  FROM rows GROUP BY Continent, Location, Population),
peaks AS (
  SELECT continent, location, population, MAX(total_cases) AS HighestInfectionCount,
         MAX({count_sql('total_deaths')}) AS HighestDeathCount
  FROM epi_deaths WHERE continent IS NOT NULL GROUP BY continent, location, population)
SELECT p.continent, p.location, p.population, p.HighestInfectionCount,
       {percent_sql('p.HighestInfectionCount', 'p.population')} AS PercentPopulationInfected,
       p.HighestDeathCount,
       {percent_sql('p.HighestDeathCount', 'p.population')} AS PercentPopulationDeceased,
       v.PeakPercentVaccinated
FROM peaks p LEFT JOIN vac v
  ON p.continent IS NOT DISTINCT FROM v.Continent AND p.location IS NOT DISTINCT FROM v.Location
 AND p.population IS NOT DISTINCT FROM v.Population
"""

CONTINENT_ROLLUP_CHECK_SQL = """
WITH reported AS (
  SELECT location, date, SUM(new_cases) AS reported_new_cases FROM epi_deaths
  WHERE continent IS NULL
    AND location IN (SELECT continent FROM epi_deaths WHERE continent IS NOT NULL)
  GROUP BY location, date),
countries AS (
  SELECT continent AS location, date, SUM(new_cases) AS country_new_cases FROM epi_deaths
  WHERE continent IS NOT NULL GROUP BY continent, date)
SELECT r.location, r.date, r.reported_new_cases, c.country_new_cases,
       r.reported_new_cases - c.country_new_cases AS difference
FROM reported r LEFT JOIN countries c ON r.location = c.location AND r.date = c.date
"""

DEATHS_COLUMNS_SQL = (
    "iso_code, continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths, last_updated"
)

DUPLICATE_KEYS_SQL = f"""
WITH versions AS (
  SELECT {DEATHS_COLUMNS_SQL}, COUNT(*) AS n FROM epi_deaths GROUP BY {DEATHS_COLUMNS_SQL})
SELECT location, date, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_versions,
       MIN(last_updated) AS first_update, MAX(last_updated) AS last_update
FROM versions GROUP BY location, date HAVING SUM(n) >= 2
"""


def _audit_sql(table: str, col: str) -> str:
    value = (
        f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END)"
    )
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name,
       COUNT(*) FILTER (WHERE {col} IS NULL) AS n_null,
       COUNT(*) FILTER (WHERE trim({col}) = '') AS n_blank,
       COUNT(*) FILTER (WHERE {value} IS NOT NULL) AS n_integer,
       COUNT(*) FILTER (WHERE {col} IS NOT NULL AND trim({col}) <> '' AND {value} IS NULL) AS n_invalid,
       COUNT(*) FILTER (WHERE {value} < 0) AS n_negative
FROM {table}"""


TEXT_COUNT_AUDIT_SQL = " UNION ALL ".join(
    [
        _audit_sql("epi_deaths", "total_deaths"),
        _audit_sql("epi_deaths", "new_deaths"),
        _audit_sql("epi_vaccinations", "new_vaccinations"),
        _audit_sql("epi_vaccinations", "total_vaccinations"),
    ]
)

CONTINENT_DAILY_VACCINATIONS_SQL = f"""
WITH daily AS (
  SELECT continent, date, CAST(SUM({count_sql('new_vaccinations')}) AS BIGINT) AS new_vaccinations
  FROM epi_vaccinations WHERE continent IS NOT NULL GROUP BY continent, date)
SELECT continent, date, new_vaccinations,
       CAST(SUM(new_vaccinations) OVER (PARTITION BY continent ORDER BY date) AS BIGINT) AS RollingVaccinations
FROM daily
"""


# ---------------------------------------------------------------- one wide source split in two

# The columns that each daily table takes from the wide source.
SPLIT_COLUMNS = {"deaths": EPI_DEATHS.fieldNames(), "vaccinations": EPI_VACCINATIONS.fieldNames()}


def split_source_job(spark: SparkSession, root: str, out_folder: str | None = None) -> DataFrame:
    """Split the wide daily source by columns and store both tables, replacing earlier ones.

    Every row goes to both, whether or not it holds a figure. What comes back shows the stored
    tables one under the other, told apart by ``table_name``.
    """
    folder, source = out_folder or run_folder(spark, "epi_source"), scan(spark, root, "epi_source")
    parts = [store_table(source.select(columns), folder, name).withColumn("table_name", F.lit(name)) for name, columns in SPLIT_COLUMNS.items()]
    shown = ["table_name", *dict.fromkeys(c for columns in SPLIT_COLUMNS.values() for c in columns if c != "last_updated"), "last_updated"]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select(shown)


# ---------------------------------------------------------------- reporting audits


def reporting_gaps(deaths: DataFrame) -> DataFrame:
    """Per location: its first and last reported day, days reported, days missing in between, longest gap.

    Repeats and revisions of a day count once. After the distinct step a
    location has one row per day, so its window partition is bounded by the
    date span.
    """
    days = deaths.filter(F.col("location").isNotNull() & F.col("date").isNotNull()).select(
        "location", F.to_date("date").alias("day")
    ).distinct()
    w = Window.partitionBy("location").orderBy("day")
    stepped = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)) - 1)
    return stepped.groupBy("location").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_reported"),
        (F.datediff(F.max("day"), F.min("day")) + 1 - F.count(F.lit(1))).cast("bigint").alias("days_missing"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )


def revision_impact(deaths: DataFrame) -> DataFrame:
    """Per location: new cases summed over every delivered row against the latest revision of each day.

    Counting every row, as the totals and rankings do, counts re-deliveries
    twice and keeps superseded revisions; the latest-revision sum is what the
    publisher last said. Both sums are grouped aggregates; the latest row per
    day is a grouped ``max_by``.
    """
    rows = deaths.filter(F.col("location").isNotNull())
    latest = (
        rows.groupBy("location", "date")
        .agg(F.max_by("new_cases", "last_updated").alias("new_cases"), F.count(F.lit(1)).alias("n"))
        .groupBy("location")
        .agg(
            F.sum("new_cases").alias("cases_latest"),
            F.count_if(F.col("n") > 1).alias("days_redelivered"),
        )
    )
    every = rows.groupBy("location").agg(F.sum("new_cases").alias("cases_all_rows"))
    return every.join(latest, "location").select(
        "location",
        "cases_all_rows",
        "cases_latest",
        (F.col("cases_all_rows") - F.col("cases_latest")).alias("overcount"),
        "days_redelivered",
    )


def run_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reporting_gaps(_deaths(spark, root))


def run_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    return revision_impact(_deaths(spark, root))


REPORTING_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT location, CAST(date AS DATE) AS day FROM epi_deaths
  WHERE location IS NOT NULL AND date IS NOT NULL),
stepped AS (
  SELECT location, day, datediff('day', lag(day) OVER (PARTITION BY location ORDER BY day), day) - 1 AS gap
  FROM days)
SELECT location, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS days_reported,
       CAST(datediff('day', MIN(day), MAX(day)) + 1 - COUNT(*) AS BIGINT) AS days_missing,
       CAST(coalesce(MAX(gap), 0) AS BIGINT) AS longest_gap
FROM stepped GROUP BY location
"""

REVISION_IMPACT_SQL = """
WITH per_day AS (
  SELECT location, date, arg_max_null(new_cases, last_updated) AS new_cases, COUNT(*) AS n
  FROM epi_deaths WHERE location IS NOT NULL GROUP BY location, date),
latest AS (
  SELECT location, SUM(new_cases) AS cases_latest, COUNT(*) FILTER (WHERE n > 1) AS days_redelivered
  FROM per_day GROUP BY location),
every AS (SELECT location, SUM(new_cases) AS cases_all_rows FROM epi_deaths WHERE location IS NOT NULL GROUP BY location)
SELECT e.location, e.cases_all_rows, l.cases_latest, e.cases_all_rows - l.cases_latest AS overcount, l.days_redelivered
FROM every e JOIN latest l ON e.location = l.location
"""
