"""Running a job again replaces what it stored, also for another session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import dashboard, epidemic, housing, loading, market, panel
from ledgerline.sources.tables import export_extract, read_extract, store_table, stored_table

JOBS = {
    "cleaned_sales": housing.cleaning_job,
    "staged_sales": housing.staging_job,
    "PercentPopulationVaccinated": epidemic.vaccination_progress_job,
    "deaths": epidemic.split_source_job,
    "vaccinations": epidemic.split_source_job,
    "epi_deaths_typed": lambda s, root, out: loading.load_job(s, root, "epi_deaths", loading.DEATH_COUNTS, out),
    "epi_daily_panel": panel.daily_panel_job,
    "housing_market_report": market.market_report_job,
}


@pytest.mark.parametrize("name", JOBS)
def test_rerun_replaces_the_table(spark, data_root, tmp_path, name):
    counts = []
    for folder in ("sf0.01", "sf0.001"):
        JOBS[name](spark, f"{data_root}/{folder}", str(tmp_path))
        plain = spark.newSession().read.parquet(f"{tmp_path}/{name}")
        counts.append(plain.count())
    assert counts[0] > counts[1] > 0
    fresh = tmp_path / "fresh"
    JOBS[name](spark, f"{data_root}/sf0.001", str(fresh))
    assert sorted(map(str, plain.collect())) == sorted(map(str, stored_table(spark, str(fresh), name).collect()))


@pytest.mark.parametrize("name", dashboard.EXTRACTS)
def test_rerun_replaces_the_extract_in_order(spark, data_root, tmp_path, name):
    for folder in ("sf0.01", "sf0.001"):
        last = dashboard.export_job(spark, f"{data_root}/{folder}", name, str(tmp_path)).collect()
    schema = dashboard.EXTRACTS[name](dashboard.scan(spark, f"{data_root}/sf0.001", "epi_deaths")).schema
    again = read_extract(spark.newSession(), f"{tmp_path}/{name}.csv", schema).collect()
    assert again == last
    with open(tmp_path / f"{name}.csv", encoding="utf-8", newline="") as file:
        assert file.readline().strip().split(",") == schema.names and sum(1 for _ in file) == len(last)
    if by := dashboard.ORDERED_BY.get(name):
        values = [r[by] for r in again]
        known = [v for v in values if v is not None]
        assert known == sorted(known, reverse=True) and values[len(known) :] == [None] * (len(values) - len(known))


def test_split_keeps_every_row(spark, data_root):
    source = epidemic.scan(spark, f"{data_root}/odd", "epi_source")
    both = epidemic.split_source_job(spark, f"{data_root}/odd")
    for name, columns in epidemic.SPLIT_COLUMNS.items():
        part = both.filter(F.col("table_name") == name).select(columns)
        assert sorted(map(str, part.collect())) == sorted(map(str, source.select(columns).collect()))


def test_an_empty_table_replaces_a_full_one(spark, tmp_path):
    for n in (3, 0):
        store_table(spark.range(n), str(tmp_path), "numbers")
    assert stored_table(spark, str(tmp_path), "numbers").count() == 0


def test_a_table_may_replace_itself(spark, tmp_path):
    numbers = store_table(spark.range(10), str(tmp_path), "numbers")
    assert store_table(numbers.filter("id > 6"), str(tmp_path), "numbers").count() == 3
    kept = list((tmp_path / "_replaced").glob("*/numbers"))
    assert len(kept) == 1 and spark.read.parquet(str(kept[0])).count() == 10


def test_extract_keeps_texts(spark, tmp_path):
    texts = ["a\nb", 'say "x"', "\\N", "", " ", None, "a,b", "\\", '"']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    back = read_extract(spark, export_extract(df, str(tmp_path), "texts", [F.col("id")]), df.schema)
    assert [r.text for r in back.collect()] == texts


def test_tasks_share_an_extract_without_line_breaks(spark, sf001, tmp_path):
    from ledgerline.plans.dashboard import export_job, run_infection_by_day

    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        found = run_infection_by_day(spark, sf001)
        assert found.rdd.getNumPartitions() > 4
        shares = [r.PercentPopulationInfected for r in found.collect()]
        assert shares == sorted(shares, key=lambda x: (x is None, -(x or 0)))
        # Made up for this test: a place whose name has a line break.
        day = found.limit(1).select(F.lit("Upper\nPlace").alias("location"), F.lit(5.0).alias("population"), "date", F.lit(1.0).alias("total_cases"))
        day.write.parquet(str(tmp_path / "epi_deaths.parquet"))
        assert [r.Location for r in export_job(spark, str(tmp_path), "infection_by_day").collect()] == ["Upper\nPlace"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
