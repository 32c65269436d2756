"""Typed loads of the daily tables, with a quarantine for rows whose counts are not integers.

The daily tables deliver death and dose counts as text. A load reads the raw
file with a declared schema, checks every count text, writes the rows with an
invalid count unchanged to a quarantine table, and writes the remaining rows
with the counts as 64-bit integers. Each run writes new folders, so a rerun
replaces what the table names show and never appends to an earlier load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.counts import is_valid_count, to_counts
from ledgerline.plans.sqltext import count_sql
from ledgerline.session import run_folder
from ledgerline.sources.tables import publish_view, scan, store_table

DEATH_COUNTS = ["total_deaths", "new_deaths"]
DOSE_COUNTS = ["new_vaccinations", "total_vaccinations"]


def all_valid(cols: Sequence[str]):
    """True when every count text in ``cols`` is NULL, blank or a 64-bit integer."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_valid_count(c)
    return cond


def split_valid(raw: DataFrame, counts: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined raw rows) of one table."""
    ok = all_valid(counts)
    return to_counts(raw.filter(ok), counts), raw.filter(~ok)


def load_job(spark: SparkSession, root: str, table: str, counts: Sequence[str], out_folder: str | None = None) -> DataFrame:
    """Load ``table`` under ``root`` into a typed table plus a quarantine; return the typed table.

    Both tables are named as views, ``<table>_typed`` and ``<table>_quarantine``,
    bound to this run's copies.
    """
    folder = out_folder or run_folder(spark, f"{table}_load")
    raw = scan(spark, root, table)
    typed, bad = split_valid(raw, counts)
    publish_view(store_table(bad, folder, f"{table}_quarantine"), f"{table}_quarantine")
    return publish_view(store_table(typed, folder, f"{table}_typed"), f"{table}_typed")


def run_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return load_job(spark, root, "epi_deaths", DEATH_COUNTS)


def run_vaccinations_load(spark: SparkSession, root: str) -> DataFrame:
    return load_job(spark, root, "epi_vaccinations", DOSE_COUNTS)


def _valid_sql(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '' OR {count_sql(col)} IS NOT NULL)"


DAILY_LOAD_SQL = f"""
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       {count_sql('total_deaths')} AS total_deaths, {count_sql('new_deaths')} AS new_deaths, last_updated
FROM epi_deaths WHERE {_valid_sql('total_deaths')} AND {_valid_sql('new_deaths')}
"""

VACCINATIONS_LOAD_SQL = f"""
SELECT iso_code, continent, location, date,
       {count_sql('new_vaccinations')} AS new_vaccinations, {count_sql('total_vaccinations')} AS total_vaccinations,
       last_updated
FROM epi_vaccinations WHERE {_valid_sql('new_vaccinations')} AND {_valid_sql('total_vaccinations')}
"""
