"""Market reports and address audits match their reference SQL, and the price index known answers."""

from __future__ import annotations

import math

import pytest

from ledgerline.plans import market as M
from ledgerline.plans import panel as P
from oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (M.market_report_job, M.MARKET_REPORT_SQL),
        (M.run_fill_choices, M.FILL_CHOICES_SQL),
        (M.run_standard_addresses, M.STANDARD_ADDRESSES_SQL),
        (P.daily_panel_job, P.DAILY_PANEL_SQL),
        (P.run_fatality_by_coverage, P.FATALITY_BY_COVERAGE_SQL),
    ],
)
def test_matches_reference(spark, data_root, folder, query, sql):
    assert_same_rows(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_price_levels_follow_chains_of_pairs():
    double, half = math.log(2), math.log(0.5)
    pairs = [(2013, 2014, 2, 2 * double), (2014, 2016, 1, half), (2017, 2018, 1, double)]
    got = M.price_levels(pairs)
    assert [(y, n) for y, n, _ in got] == [(2013, 2), (2014, 3), (2016, 1), (2017, 1), (2018, 1)]
    assert [x and round(x, 6) for _, _, x in got] == [100, 200, 100, None, None]
    assert M.price_levels([]) == []


def test_no_sales_give_no_report(spark, data_root):
    sales = M.scan(spark, f"{data_root}/sf0.01", "parcel_sales").limit(0)
    working = M.cleaned_working(sales)
    assert M.market_report(M.cleaned_rows(working)).isEmpty() and M.price_index(working).isEmpty()
