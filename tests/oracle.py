"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("epi_deaths", "epi_vaccinations", "parcel_sales", "epi_source", "assessed_sales")


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """One comparable Python value per cell: UTC-naive datetimes, floats for all numbers."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, int, np.integer, np.floating, float)):
        v = float(v)
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> None:
    """Spark's rows equal DuckDB's, as multisets (or in order when ``ordered``)."""
    got = spark_rows(spark_df)
    want = rows_of(duckdb_rows(root, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {len(g)} vs {len(w)} columns"
        for j, (x, y) in enumerate(zip(g, w)):
            assert same(x, y), f"row {i} column {j}: spark {x!r} duckdb {y!r}\n{g}\n{w}"
