"""Comparing a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("sensor_messages", "device_locations", "sensor_readings")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6))
        if isinstance(v, datetime.datetime):
            return (1, v.isoformat())
        if isinstance(v, datetime.date):
            return (1, v.isoformat())
        return (1, v)
    return tuple(part(v) for v in row)


def assert_same_rows(spark_df, reference: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    want = sorted(rows_of(reference.rename(columns=str), cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, g, w)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (c, g, w)
            else:
                if isinstance(a, datetime.date) and not isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
                    b = b.date()
                assert a == b, (c, g, w)
