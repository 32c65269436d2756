"""Paired daily reports equal a join of each side's first report, however the streams arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.sources.tables import scan
from ledgerline.streaming import daily_pairs as P
from oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, data_root, folder):
    assert_same_rows(P.run_daily_pairs(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", P.DAILY_PAIRS_SQL)


def test_one_stream_runs_ahead_and_the_job_restarts(spark, data_root, tmp_path):
    root = f"{data_root}/odd"

    def deliver(name, number, of):
        rows = scan(spark, root, name)
        times = rows.withColumn("__at", F.unix_seconds("last_updated").cast("double"))
        edges = [0, *times.approxQuantile("__at", [i / of for i in range(1, of)], 0), 1e18]
        part = times.filter((F.col("__at") >= edges[number]) & (F.col("__at") < edges[number + 1])).drop("__at")
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run():
        return P.daily_pairs_job(spark, str(tmp_path / "epi_deaths"), str(tmp_path / "epi_vaccinations"), str(tmp_path / "out"))

    # Vaccinations of two thirds of the time come before the second half of the deaths.
    deliver("epi_deaths", 0, 2)
    deliver("epi_vaccinations", 0, 3)
    assert run().count() > 0
    deliver("epi_vaccinations", 1, 3)
    run()
    deliver("epi_deaths", 1, 2)
    deliver("epi_vaccinations", 2, 3)
    assert_same_rows(run(), root, P.DAILY_PAIRS_SQL)
    assert_same_rows(run(), root, P.DAILY_PAIRS_SQL)

    # Days of one side only are set aside once their time is up, each once.
    firsts = " UNION ALL ".join(f"SELECT location, date FROM {P._first_sql(t)}" for t in ("epi_deaths", "epi_vaccinations"))
    alone = {tuple(r) for r in duckdb_rows(root, f"SELECT location, date FROM ({firsts}) GROUP BY ALL HAVING COUNT(*) = 1").itertuples(index=False)}
    single = [(r.location, r.date) for r in spark.read.parquet(str(tmp_path / "out" / "single")).collect()]
    assert single and len(single) == len(set(single)) and set(single) <= alone
    last = max(d for _, d in alone)
    assert {x for x in alone if (last - x[1]).days > 60} <= set(single)
