"""Epidemic queries against their reference SQL, on generated and on odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import epidemic as E
from ledgerline.sources.tables import scan
from oracle import assert_same_rows

CASES = [
    ("deaths_preview", lambda d, v: E.deaths_preview(d), E.DEATHS_PREVIEW_SQL),
    ("vaccinations_preview", lambda d, v: E.vaccinations_preview(v), E.VACCINATIONS_PREVIEW_SQL),
    ("country_series", lambda d, v: E.country_series(d), E.COUNTRY_SERIES_SQL),
    ("case_fatality_series", lambda d, v: E.case_fatality_series(d), E.CASE_FATALITY_SERIES_SQL),
    ("infection_series", lambda d, v: E.infection_series(d), E.INFECTION_SERIES_SQL),
    ("infection_ranking", lambda d, v: E.infection_ranking(d), E.INFECTION_RANKING_SQL),
    ("death_rate_ranking", lambda d, v: E.death_rate_ranking(d), E.DEATH_RATE_RANKING_SQL),
    ("death_count_ranking", lambda d, v: E.death_count_ranking(d), E.DEATH_COUNT_RANKING_SQL),
    ("continent_peak_deaths", lambda d, v: E.continent_peak_deaths(d), E.CONTINENT_PEAK_DEATHS_SQL),
    ("global_totals", lambda d, v: E.global_totals(d), E.GLOBAL_TOTALS_SQL),
    ("joined", lambda d, v: E.joined(d, v), E.JOINED_SQL),
    ("vaccination_progress", lambda d, v: E.vaccination_percent(E.vaccination_rows(d, v)), E.VACCINATION_PROGRESS_SQL),
    (
        "vaccination_staged",
        lambda d, v: E.staged_percent(E.vaccination_snapshot_rows(E.vaccination_rows(d, v))),
        E.VACCINATION_STAGED_SQL,
    ),
    ("country_summary", lambda d, v: E.country_summary(d, v), E.COUNTRY_SUMMARY_SQL),
    ("continent_rollup_check", lambda d, v: E.continent_rollup_check(d), E.CONTINENT_ROLLUP_CHECK_SQL),
    ("duplicate_keys", lambda d, v: E.duplicate_keys(d), E.DUPLICATE_KEYS_SQL),
    ("text_count_audit", lambda d, v: E.text_count_audit(d, v), E.TEXT_COUNT_AUDIT_SQL),
    (
        "continent_daily_vaccinations",
        lambda d, v: E.continent_daily_vaccinations(v),
        E.CONTINENT_DAILY_VACCINATIONS_SQL,
    ),
    ("reporting_gaps", lambda d, v: E.reporting_gaps(d), E.REPORTING_GAPS_SQL),
    ("revision_impact", lambda d, v: E.revision_impact(d), E.REVISION_IMPACT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, build, sql):
    root = f"{data_root}/{folder}"
    d, v = scan(spark, root, "epi_deaths"), scan(spark, root, "epi_vaccinations")
    df = build(d, v)
    if name.endswith("preview"):
        # Ties on (location, date) at the cut may be filled by either row, so
        # compare the sort keys in order rather than whole rows.
        got = [(r["location"], r["date"]) for r in df.collect()]
        from oracle import duckdb_rows

        want = [(r.location, r.date.to_pydatetime()) for r in duckdb_rows(root, sql).itertuples()]
        assert got == want
    else:
        assert_same_rows(df, root, sql)
