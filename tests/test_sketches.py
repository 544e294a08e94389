"""Approximate answers checked against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketbars.plans import jobs
from tests.helpers import duck


def _exact_values(df, value):
    out = {}
    for r in df.where(F.col(value).isNotNull()).select("ticker", value).collect():
        out.setdefault(r.ticker, []).append(r[value])
    return {t: sorted(v) for t, v in out.items()}


def _within_rank(values, got, q):
    n = len(values)
    exact = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= 0.01 * n for r in ranks)


def test_volume_quantiles(spark, sf001):
    exact = _exact_values(jobs.clean(spark, sf001), "volume")
    got = jobs.approx_volume_quantiles(spark, sf001).collect()
    assert {r.ticker for r in got} == set(exact)
    for r in got:
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _within_rank(exact[r.ticker], r[name], q), (r.ticker, name)


def test_return_quantiles(spark, sf001):
    exact = _exact_values(jobs.enrich_bars(spark, sf001), "daily_return_percent")
    got = jobs.approx_return_quantiles(spark, sf001).collect()
    assert {r.ticker for r in got} == set(exact)
    for r in got:
        for name, q in (("q01", 0.01), ("q05", 0.05), ("q95", 0.95), ("q99", 0.99)):
            assert _within_rank(exact[r.ticker], r[name], q), (r.ticker, name)


def test_distinct_tickers(spark, sf001):
    clean = jobs.clean(spark, sf001)
    exact = {
        (r.exchange_code, r.y): r.n
        for r in clean.groupBy("exchange_code", F.year("ts").alias("y")).agg(F.countDistinct("ticker").alias("n")).collect()
    }
    got = {(r.exchange_code, r.bar_year): r.tickers for r in jobs.approx_distinct_tickers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert got[key] == n if n <= 100 else abs(got[key] - n) <= 0.02 * n


def test_correlated_pairs_bounds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    sql = jobs.MOST_CORRELATED_PAIRS_SQL.replace("LIMIT 100", "")
    exact = {(r[0], r[1]): r[3] for r in duck(folder).sql(sql).fetchall()}
    exact_raw = {k: v for k, v in exact.items() if v is not None}
    got = {(r.ticker_a, r.ticker_b): r.correlation for r in jobs.approx_correlated_pairs(spark, folder).collect()}
    for pair, c in exact_raw.items():
        if c >= 0.9201:
            assert pair in got
    for pair, c in got.items():
        assert pair in exact_raw and exact_raw[pair] >= 0.8799
        assert abs(c - exact_raw[pair]) <= 0.02
