"""Run a query on Spark and the same result in SQL on DuckDB, and compare."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["bank_transactions", "user_profiles", "user_purchases", "colour_votes", "text_lines",
          "key_lookups", "events", "documents", "orders", "customer"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, date) or hasattr(v, "tzinfo"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            pass
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in exp.columns]
    if missing:
        return False, f"columns missing from SQL result: {missing}"
    g, e = rows(got, cols), rows(exp, cols)
    if g == e:
        return True, f"{len(g)} rows"
    gs, es = set(g), set(e)
    return False, (f"{len(g)} vs {len(e)} rows; only in Spark: {list(gs - es)[:3]}; "
                   f"only in SQL: {list(es - gs)[:3]}")
