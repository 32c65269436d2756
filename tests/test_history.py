"""What was known when, changes between deliveries, and the lag of deaths: against reference SQL and by hand."""

from __future__ import annotations

import datetime

import pytest
from ledgerline.plans import history as H
from ledgerline.sources.schemas import EPI_DEATHS
from oracle import assert_same_rows

UTC = datetime.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (H.run_cases_as_known, H.CASES_AS_KNOWN_SQL),
        (H.delivery_changes_job, H.DELIVERY_CHANGES_SQL),
    ],
)
def test_matches_reference(spark, data_root, folder, query, sql):
    assert_same_rows(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def reports(spark, rows):
    """Made-up reports: location, day of March 2021, new cases, new deaths, and when published."""
    values = [
        {"continent": "Somewhere", "location": where, "date": datetime.datetime(2021, 3, day), "new_cases": cases, "new_deaths": deaths, "last_updated": at}
        for where, day, cases, deaths, at in rows
    ]
    return spark.createDataFrame([tuple(v.get(c) for c in EPI_DEATHS.names) for v in values], EPI_DEATHS)


def at(day, hour=0, second=0):
    return datetime.datetime(2021, 3, day, hour, 0, second, tzinfo=UTC)


def test_what_was_known_at_midnight(spark):
    rows = [("Here", 1, 5.0, "0", at(3)), ("Here", 1, None, "0", at(8)), ("Here", 1, 7.0, "0", at(8, 0, 1)), ("There", 1, 1.0, "0", at(3, 0, 1))]
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in H.cases_as_known(reports(spark, rows), [2, 7, 8]).collect())
    assert got == [
        ("Here", 2, True, 5.0, 7.0), ("Here", 7, True, None, 7.0), ("Here", 8, True, 7.0, 7.0),
        ("There", 2, False, None, 1.0), ("There", 7, True, 1.0, 1.0), ("There", 8, True, 1.0, 1.0),
    ]


def test_swapped_tables_give_swapped_changes(spark):
    old = reports(spark, [("A", 1, 1.0, "1", at(2)), ("A", 1, 2.0, "1", at(3)), ("A", 2, None, " ", at(3)), ("A", 3, 4.0, "x", at(4)), ("B", 1, 1.0, "1", at(2))])
    new = reports(spark, [("A", 1, 2.0, " 3", at(2)), ("A", 2, 0.0, None, at(3)), ("A", 3, 5.0, "0", at(4)), ("C", 1, None, None, at(2))])

    def told(stored, delivered):
        return sorted((r.location, r.date.day, *tuple(r)[2:]) for r in H.delivery_changes(stored, delivered).collect())

    assert told(old, new) == [
        ("A", 1, "changed", 2.0, 2.0, 1, 3), ("A", 3, "changed", 4.0, 5.0, None, 0),
        ("B", 1, "removed", 1.0, None, 1, None), ("C", 1, "added", None, None, None, None),
    ]
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert told(new, old) == [(w, d, swap[c], b, a, y, x) for w, d, c, a, b, x, y in told(old, new)]
