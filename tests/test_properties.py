"""Properties that hold for any input: ranges, symmetry, isolation, partition independence."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketbars.operators import indicators
from marketbars.plans import jobs
from tests.helpers import bars, spark_rows


def test_rsi_in_range(spark, sf001):
    out = jobs.enrich_bars(spark, sf001)
    bad = out.where((F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)).count()
    assert bad == 0


def test_correlation_symmetric_and_bounded(spark, sf001):
    pairs = jobs.return_correlation(spark, sf001)
    rows = {(r.ticker_a, r.ticker_b): r.correlation for r in pairs.collect()}
    for (a, b), c in rows.items():
        assert rows[(b, a)] == c
        assert c is None or -1.0 <= c <= 1.0


def test_partitioning_does_not_change_results(spark, sf001):
    bars_df = jobs.clean(spark, sf001)
    base = spark_rows(indicators.enrich_bars(bars_df))
    shuffled = bars_df.repartition(13).orderBy(F.rand(seed=7))
    assert spark_rows(indicators.enrich_bars(shuffled)) == base


def test_one_ticker_never_affects_another(spark):
    a = bars(spark, "A", [100.0 + i for i in range(40)])
    b = bars(spark, "B", [50.0 - (i % 3) for i in range(40)])
    alone = spark_rows(indicators.enrich_bars(a))
    together = spark_rows(indicators.enrich_bars(a.unionByName(b)).where("ticker = 'A'"))
    assert alone == together


def test_correlation_matrix_is_the_pivot_of_pairs(spark, sf001):
    tickers = jobs.chosen_tickers(spark, sf001)
    matrix = jobs.correlation_matrix(spark, sf001)
    assert matrix.columns == ["ticker", *tickers]
    rows = matrix.collect()
    assert [r.ticker for r in rows] == tickers
    pairs = {(r.ticker_a, r.ticker_b): r.correlation for r in jobs.return_correlation(spark, sf001).collect()}
    for r in rows:
        for t in tickers:
            assert r[t] == pairs[(r.ticker, t)]


def test_wide_prices_follow_list_order(spark, sf001):
    tickers = jobs.chosen_tickers(spark, sf001)
    wide = jobs.combined_prices_wide(spark, sf001)
    assert wide.columns == ["ts", *tickers]
    assert wide.count() == jobs.combined_prices(spark, sf001).select("ts").distinct().count()
