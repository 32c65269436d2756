"""Approximate statistics within their error bounds; owner clusters equal a union-find answer."""

from __future__ import annotations

import datetime
import math

import pytest

from ledgerline.plans import exploration as X
from ledgerline.sources.tables import scan, stored_table
from oracle import assert_same_rows, duckdb_rows


def test_price_quantiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.LandUse: r for r in X.run_price_quantiles(spark, root).collect()}
    prices = duckdb_rows(root, "SELECT LandUse, SalePrice FROM parcel_sales WHERE SalePrice IS NOT NULL")
    groups = {}
    for lu, p in prices.itertuples(index=False):
        groups.setdefault(None if lu is None or lu != lu else lu, []).append(p)
    assert set(got) >= set(groups)
    for lu, values in groups.items():
        values.sort()
        n = len(values)
        row = got[lu]
        assert row.n_sales == n
        for q, name in zip(X.QUANTILES, ["p25", "p50", "p75", "p90"]):
            v = row[name]
            lo = values.index(v) + 1  # first rank holding v
            hi = n - values[::-1].index(v)  # last rank holding v
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (lu, name, v, target)


def test_distinct_parcels_within_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = {r.sale_year: r for r in X.run_distinct_parcels(spark, root).collect()}
    want = duckdb_rows(
        root,
        "SELECT CAST(year(SaleDate) AS INTEGER) AS y, COUNT(*) AS n, COUNT(DISTINCT ParcelID) AS d "
        "FROM parcel_sales GROUP BY 1",
    )
    assert len(got) == len(want)
    for y, n, d in want.itertuples(index=False):
        y = None if y is None or (isinstance(y, float) and math.isnan(y)) else int(y)
        row = got[y]
        assert row.n_sales == n
        assert abs(row.approx_parcels - d) <= (2 if d < 100 else 0.03 * d)


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for uid, name, addr in rows:
        parent.setdefault(uid, uid)
        for key in (("n", name), ("a", addr)):
            if key[1] is None:
                continue
            if key in first:
                union(uid, first[key])
            else:
                first[key] = uid
    roots = {u: find(u) for u in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {u: (r, sizes[r]) for u, r in roots.items()}


def test_owner_clusters_match_union_find(spark, data_root):
    sales = scan(spark, f"{data_root}/odd", "parcel_sales")
    rows = [(r.UniqueID, r.OwnerName, r.OwnerAddress) for r in sales.select("UniqueID", "OwnerName", "OwnerAddress").collect()]
    want = _union_find(rows)
    got = {r.UniqueID: (r.cluster_id, r.cluster_size) for r in X.owner_clusters(sales).collect()}
    assert got == want


def test_owner_clusters_follow_chains(spark):
    # Made-up owners: 1-2 share a name, 2-3 an address, 3-4 a name; 5 stands alone.
    rows = [(1, "A", "x"), (2, "A", "y"), (3, "B", "y"), (4, "B", "z"), (5, None, None)]
    df = spark.createDataFrame(rows, "UniqueID long, OwnerName string, OwnerAddress string")
    got = sorted(tuple(r) for r in X.owner_clusters(df).collect())
    assert got == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1)]


def test_owner_clusters_match_reference_sql(spark, data_root):
    root = f"{data_root}/sf0.01"
    assert_same_rows(X.run_owner_clusters(spark, root), root, X.OWNER_CLUSTERS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_parcels_of_any_range(spark, data_root, tmp_path, folder):
    sales = [(r.SaleDate.date(), r.ParcelID) for r in X.scan(spark, f"{data_root}/{folder}", "parcel_sales").filter("SaleDate is not null").collect()]

    def check(n_sales, approx, inside):
        parcels = len({p for d, p in inside if p is not None})
        assert n_sales == len(inside) and abs(approx - parcels) <= (2 if parcels < 100 else 0.03 * parcels)

    rows = X.parcels_any_range_job(spark, f"{data_root}/{folder}", str(tmp_path)).collect()
    assert {r.month for r in rows} == {d.replace(day=1) for d, _ in sales} and len(rows) == len({r.month for r in rows})
    for r in rows:
        months = r.month.year * 12 + r.month.month
        check(r.n_sales, r.approx_parcels, [(d, p) for d, p in sales if 0 <= months - d.year * 12 - d.month < 12])
    stored = stored_table(spark.newSession(), str(tmp_path), "parcel_summaries")
    for first, last in (((2013, 2, 3), (2018, 11, 7)), ((2015, 5, 5), (2015, 5, 20)), ((1990, 1, 1), (1990, 1, 2))):
        first, last = datetime.date(*first), datetime.date(*last)
        (r,) = X.parcels_between(stored, first, last).collect()
        check(r.n_sales, r.approx_parcels, [(d, p) for d, p in sales if first <= d <= last])


def test_sales_without_an_owner_take_no_part_in_the_join(spark, sf001):
    plan = X.run_owner_clusters(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "<=>" in line]
    assert joins and all("Join Inner" in line for line in joins)
