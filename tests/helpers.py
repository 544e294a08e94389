"""Builders of small bar tables for hand-computed cases."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from marketbars.sources.tables import BAR_FEED_SCHEMA, CLEAN_BARS_SCHEMA

DAY0 = dt.datetime(2024, 1, 2, 5, 0, 0)
TABLES = ("bar_feed", "fetch_runs", "listings", "watchlists", "exchanges", "tape_bars", "fx_rates")


def bars(spark, ticker: str, closes, start: dt.datetime = DAY0, **columns):
    """Consecutive daily bars of one ticker; ``columns`` override per-bar values."""
    rows = []
    for i, c in enumerate(closes):
        values = {
            "ticker": ticker,
            "ts": start + dt.timedelta(days=i),
            "open": c,
            "high": c,
            "low": c,
            "close": c,
            "volume": 1000,
            "dividends": 0.0,
            "stock_splits": 0.0,
            "exchange_code": "XTST",
            "seq": i,
            "batch_id": 1,
        }
        for name, seq in columns.items():
            values[name] = seq[i]
        rows.append(tuple(values[f.name] for f in CLEAN_BARS_SCHEMA.fields))
    return spark.createDataFrame(rows, CLEAN_BARS_SCHEMA)


def feed(spark, rows):
    """Feed rows from dicts; missing columns are null."""
    data = [tuple(r.get(f.name) for f in BAR_FEED_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, BAR_FEED_SCHEMA)


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy(order).collect()]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    out = con.sql(sql).df()
    out = out.astype(object).where(pd.notnull(out), None)
    rows = sorted((tuple(_norm(v) for v in r) for r in out.itertuples(index=False, name=None)), key=_key)
    return list(out.columns), rows


def _agree(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_agree, a, b))
    return a == b or (isinstance(a, float) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def rows_agree(left: list[tuple], right: list[tuple]) -> bool:
    """Equal rows, with unrounded numbers equal to nine digits (sums may be taken in any order)."""
    return _agree(tuple(left), tuple(right))
