"""One computation in several forms: the forms agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans import epidemic as E
from ledgerline.plans import housing as H
from ledgerline.sources.tables import scan


def test_vaccination_progress_forms_agree(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    job = E.vaccination_progress_job(spark, root, str(tmp_path / "job"))
    staged = E.vaccination_staged_job(spark, root, str(tmp_path / "staged"))
    view = spark.table(E.VACCINATION_VIEW)
    assert "PercentVaccinated" not in view.columns
    key = ["Location", "Date", "RollingPeopleVaccinated"]
    a = sorted(map(str, job.select(key).collect()))
    b = sorted(map(str, view.select(key).collect()))
    c = sorted(
        map(
            str,
            staged.select("Location", "Date", F.col("RollingPeopleVac").cast("bigint").alias("RollingPeopleVaccinated"))
            .collect(),
        )
    )
    assert a == b == c
    # Where the population is whole, the percent from the stored decimals is the same number.
    whole = job.filter(F.col("Population") == F.floor("Population"))
    joined = whole.alias("j").join(
        staged.alias("s"),
        (F.col("j.Location") == F.col("s.Location")) & (F.col("j.Date") == F.col("s.Date"))
        & (F.col("j.RollingPeopleVaccinated") == F.col("s.RollingPeopleVac")),
    )
    assert joined.filter(~F.col("j.PercentVaccinated").eqNullSafe(F.col("s.PercentVaccinated"))).count() == 0


def test_dedup_forms_keep_the_same_ids(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    working = H.cleaned_working(scan(spark, root, "parcel_sales"))
    def ids(df):
        return sorted(int(r[0]) for r in df.select("UniqueID").collect())

    dedup = ids(H.dedup(working))
    assert ids(H.cleaning_job(spark, root, str(tmp_path / "c"))) == dedup
    assert ids(H.staging_job(spark, root, str(tmp_path / "s"))) == dedup
    assert ids(H.cleaned_view_job(spark, root, str(tmp_path / "v"))) == dedup
    removed = ids(H.duplicate_rows(working))
    assert sorted(dedup + removed) == ids(working)


def test_recode_and_fill_are_idempotent(spark, data_root):
    raw = scan(spark, f"{data_root}/odd", "parcel_sales")
    once = H.recode_vacant(raw)
    assert sorted(map(str, H.recode_vacant(once).collect())) == sorted(map(str, once.collect()))
    left = once.filter(F.lower(F.rtrim("SoldAsVacant")).isin("y", "n")).count()
    assert left == 0
