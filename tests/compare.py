"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["cities", "wards", "rainfall_stations", "rainfall_observations", "flood_scores", "flood_events",
          "drainage_segments", "flood_alerts", "drain_reports", "feed_payloads", "dem_pixels",
          "rainfall_monthly_raw"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        # Structs come back as dicts in field order; Spark rows as tuples in the same order.
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(values, places: int) -> list:
    out = [tuple(_norm(x, places) for x in r) for r in values]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str, places: int = 6) -> int:
    cols = spark_df.columns
    got = rows_of(spark_df.collect(), places)
    rel = con.sql(sql)
    want_cols = rel.columns
    assert [c.lower() for c in cols] == [c.lower() for c in want_cols], (cols, want_cols)
    want = rows_of(rel.fetchall(), places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n  spark  {g}\n  duckdb {w}"
    return len(got)
