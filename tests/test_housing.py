"""Property-sales cleaning steps against their reference SQL, on generated and on odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import housing as H
from ledgerline.sources.tables import scan
from oracle import assert_same_rows, duckdb_rows

CASES = [
    ("sale_date", lambda s: H.with_sale_date(s), H.SALE_DATE_SQL),
    ("missing_address", lambda s: H.missing_address(H.with_sale_date(s)), H.MISSING_ADDRESS_SQL),
    ("address_donors", lambda s: H.address_donors(H.with_sale_date(s)), H.ADDRESS_DONORS_SQL),
    ("fill_preview", lambda s: H.fill_preview(H.with_sale_date(s)), H.FILL_PREVIEW_SQL),
    ("fill_address", lambda s: H.fill_address(H.with_sale_date(s)), H.FILL_ADDRESS_SQL),
    ("unfilled_audit", lambda s: H.unfilled_audit(H.fill_address(H.with_sale_date(s))), H.UNFILLED_AUDIT_SQL),
    ("split_property", lambda s: H.split_property(H.fill_address(H.with_sale_date(s))), H.SPLIT_PROPERTY_SQL),
    (
        "split_owner",
        lambda s: H.split_owner(H.split_property(H.fill_address(H.with_sale_date(s)))),
        H.SPLIT_OWNER_SQL,
    ),
    ("vacant_preview", lambda s: H.vacant_preview(s), H.VACANT_PREVIEW_SQL),
    ("recode_vacant", lambda s: H.cleaned_working(s), H.RECODE_VACANT_SQL),
    ("vacant_values", lambda s: H.vacant_values(s), H.VACANT_VALUES_SQL),
    ("dedup", lambda s: H.dedup(H.cleaned_working(s)), H.DEDUP_SQL),
    ("duplicate_rows", lambda s: H.duplicate_rows(H.cleaned_working(s)), H.DUPLICATE_ROWS_SQL),
    ("address_conflicts", lambda s: H.address_conflicts(s), H.ADDRESS_CONFLICTS_SQL),
    ("cleaning_report", lambda s: H.cleaning_report(s), H.CLEANING_REPORT_SQL),
    ("cleaned_rows", lambda s: H.cleaned_rows(H.cleaned_working(s)), H.CLEANING_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, build, sql):
    root = f"{data_root}/{folder}"
    assert_same_rows(build(scan(spark, root, "parcel_sales")), root, sql)


@pytest.mark.parametrize("name,sql,key", [
    ("missing_address", H.MISSING_ADDRESS_SQL, "ParcelID"),
    ("address_donors", H.ADDRESS_DONORS_SQL, "ParcelID"),
    ("dedup", H.DEDUP_SQL, "PropertyAddress"),
])
def test_sorted_reports_come_in_order(spark, data_root, name, sql, key):
    root = f"{data_root}/odd"
    fn = getattr(H, f"run_{name}")
    got = [r[key] for r in fn(spark, root).collect()]
    want = [None if v is None or v != v else v for v in duckdb_rows(root, sql)[key].tolist()]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_store_the_expected_rows(spark, data_root, folder, tmp_path):
    root = f"{data_root}/{folder}"
    out = str(tmp_path)
    assert_same_rows(H.cleaning_job(spark, root, out + "/clean"), root, H.CLEANING_JOB_SQL)
    assert_same_rows(H.staging_job(spark, root, out + "/stage"), root, H.STAGING_JOB_SQL)
    assert_same_rows(H.staged_slim_job(spark, root, out + "/slim"), root, H.STAGED_SLIM_SQL)
    assert_same_rows(H.cleaned_view_job(spark, root, out + "/view"), root, H.CLEANED_VIEW_JOB_SQL)


def test_cleaning_job_rerun_gives_the_same_table(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    first = sorted(H.cleaning_job(spark, root, str(tmp_path)).collect())
    second = sorted(H.cleaning_job(spark, root, str(tmp_path)).collect())
    assert first == second


def test_fill_is_idempotent_and_keeps_rows(spark, data_root):
    raw = scan(spark, f"{data_root}/odd", "parcel_sales")
    once = H.fill_address(H.with_sale_date(raw))
    twice = H.fill_address(once)
    assert once.count() == raw.count()
    assert sorted(once.collect()) == sorted(twice.collect())


def test_split_examples(spark):
    rows = [
        ("1 MAIN ST, X", "2 ST. JOHN RD, X, TN"),
        (",X", "3 N. ST. JOHN RD, X, TN"),
        ("", "1 MAIN ST, X"),
        ("NO COMMA", "4 ELM ST,,TN"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "PropertyAddress string, OwnerAddress string")
    out = H.split_owner(H.split_property(df)).collect()
    got = [tuple(r)[2:] for r in out]
    assert got == [
        ("1 MAIN ST", " X", " JOHN RD", " X", " TN"),
        ("", "X", None, None, None),
        ("", None, None, "1 MAIN ST", " X"),
        ("NO COMMA", None, "4 ELM ST", None, "TN"),
        (None, None, None, None, None),
    ]


def test_recode_examples(spark):
    values = ["Y", "y", "Y ", "N", "n", " No", "Yes", "Maybe", None]
    df = spark.createDataFrame([(v,) for v in values], "SoldAsVacant string")
    got = [r[1] for r in H.vacant_preview(df).orderBy("SoldAsVacant").collect()]
    want = dict(zip(values, ["Yes", "Yes", "Yes", "No", "No", " No", "Yes", "Maybe", None]))
    assert sorted(got, key=str) == sorted([want[v] for v in values], key=str)


def test_repeated_sales_are_numbered_without_a_second_copy_of_the_input(spark, sf001, capsys):
    H.run_duplicate_rows(spark, sf001).explain()
    # Filling addresses reads the sales three times: known ones, missing ones and donors.
    assert 1 <= capsys.readouterr().out.count("FileScan parquet") <= 3
