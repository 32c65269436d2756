"""Fragments of reference SQL (DuckDB dialect) shared by the queries' SQL constants."""

from __future__ import annotations


def count_sql(expr: str) -> str:
    """DuckDB form of :func:`ledgerline.functions.counts.count_value`."""
    return (
        f"(CASE WHEN trim({expr}) = '' THEN CAST(0 AS BIGINT) "
        f"WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') THEN TRY_CAST(trim({expr}) AS BIGINT) END)"
    )


def percent_sql(num: str, den: str) -> str:
    """DuckDB form of :func:`ledgerline.functions.ratios.percent_of`."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)"
