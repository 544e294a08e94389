"""Versions of bars, past reports, least-risk weights and volatility forecasts."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars.operators import allocation, forecast, history, indicators, versions
from marketbars.plans import history_jobs
from marketbars.sources.tables import WATCHLISTS_SCHEMA
from tests.helpers import DAY0, bars, duck, duck_rows, feed, rows_agree, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (history_jobs.bar_versions, history_jobs.BAR_VERSIONS_SQL),
    (history_jobs.report_history, history_jobs.REPORT_HISTORY_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb(spark, data_root, job, sql, name):
    folder = os.path.join(data_root, name)
    df = job(spark, folder)
    columns, expected = duck_rows(duck(folder), sql)
    assert df.columns == columns and rows_agree(spark_rows(df), expected)


def test_versions_of_one_bar(spark):
    # Made-up deliveries of one bar: a copy, a change, a repeat with NaN for null, and a return to the first value.
    closes = [(1, 10.0), (1, 10.0), (2, 10.0), (3, None), (4, float("nan")), (5, 10.0)]
    rows = [{"seq": s, "batch_id": 1, "ticker": " a", "exchange_code": "X", "bar_time": "2024-01-02T00:00:00Z", "close": c} for s, c in closes]
    out = versions.bar_versions(feed(spark, rows)).orderBy("version").collect()
    assert [(r.ticker, r.version, r.seq, r.next_seq, r.close) for r in out] == [("A", 1, 1, 3, 10.0), ("A", 2, 3, 5, None), ("A", 3, 5, None, 10.0)]


def test_versions_send_each_delivery_once(spark):
    plan = versions.bar_versions(feed(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_past_reports_cost_the_same_for_any_period(spark):
    plan = history.report_history(history.daily_closes(bars(spark, "A", [1.0, 2.0])), "1y")._jdf.queryExecution().executedPlan().toString()
    assert "specifiedwindowframe(RowFrame" in plan and "specifiedwindowframe(RangeFrame" not in plan


def test_past_reports_start_each_return_inside_the_period(spark):
    a = bars(spark, "A", [10.0, 20.0, None, 30.0]).withColumn("ts", F.expr("add_months(ts, int(seq)) - int(seq)").cast("timestamp_ntz"))
    b = bars(spark, "B", [5.0])
    out = {r.as_of: tuple(r)[1:] for r in history.report_history(history.daily_closes(a.union(b)), "1mo").collect()}
    first = DAY0.date()
    assert out[first] == (2, None, None, None, None)
    assert out[dt.date(2024, 2, 2)] == (2, "A", 100.0, "A", 100.0)
    assert out[dt.date(2024, 3, 2)] == (1, "A", 0.0, "A", 0.0)  # the close is carried
    assert out[dt.date(2024, 4, 2)] == (1, None, None, None, None)  # its only close in the period
    assert history.report_history(history.daily_closes(bars(spark, "A", [])), "1mo").count() == 0


def test_weights_give_the_smallest_variance():
    draw = np.random.default_rng(5)
    for n in (1, 2, 3, 4, 12):
        cov = np.atleast_2d(np.cov(draw.normal(size=(60, n)) + draw.normal(size=(60, 1)) * draw.uniform(0, 3, n), rowvar=False))
        w = allocation.least_variance(cov)
        assert w.min() >= 0 and w.sum() == pytest.approx(1)
        # At the minimum no ticker's share in the variance lies below the whole.
        assert (cov @ w).min() >= (w @ cov @ w) * (1 - 1e-9)
        if n <= 4:
            grid = (np.array(g) / 20 for g in itertools.product(range(21), repeat=n) if sum(g) == 20)
            assert w @ cov @ w <= min(g @ cov @ g for g in grid) + 1e-12


def test_weights_of_each_watchlist(spark):
    draw = np.random.default_rng(2)

    def walk(size):
        return (100 * np.exp(np.cumsum(draw.normal(0, size, 300)))).tolist()

    prices = bars(spark, "CALM", walk(0.01)).union(bars(spark, "WILD", walk(0.05))).union(bars(spark, "FLAT", [7.0] * 300)).union(bars(spark, "NEW", [1.0] * 20))
    entries = [("both", "calm "), ("both", "WILD"), ("both", "FLAT"), ("both", "NEW"), ("both", "NONE"), ("one", "WILD"), ("empty", "FLAT")]
    lists = spark.createDataFrame(
        pd.DataFrame([{"entry_id": i, "list_name": n, "ticker": t, "position": i} for i, (n, t) in enumerate(entries)])
    )
    lists = lists.select(*[F.col(f.name).cast(f.dataType) if f.name in lists.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WATCHLISTS_SCHEMA])
    out = {(r.list_name, r.ticker): r for r in allocation.least_risk_weights(prices, lists).collect()}
    assert set(out) == {("both", "CALM"), ("both", "WILD"), ("one", "WILD")}
    assert out["one", "WILD"].weight == 1.0
    calm = out["both", "CALM"]
    assert calm.weight > 0.8 and calm.volatility_percent < calm.equal_volatility_percent


def test_forecasts_beat_the_present_volatility(spark, sf001):
    rows = history_jobs.volatility_forecast(spark, sf001)
    assert rows.where("forecast_percent IS NULL OR isnan(forecast_percent) OR forecast_percent < 0").isEmpty()
    error = rows.agg(F.avg(F.abs(F.expr("forecast_percent - actual_percent"))), F.avg(F.abs(F.expr("volatility_30d_percent - actual_percent")))).first()
    assert error[0] <= 0.9 * error[1]


def test_forecast_without_a_past(spark):
    closes = [100.0 + i % 3 for i in range(40)]
    series = forecast.volatility_series(indicators.rolling_volatility(bars(spark, "A", closes)))
    out = sorted(forecast.volatility_forecast(series).collect(), key=lambda r: r.ts)
    assert len(out) == 10 and all(r.actual_percent is None for r in out)
    shown = [r.volatility_30d_percent for r in out]
    assert [r.forecast_percent for r in out] == pytest.approx([sum(shown[: i + 1]) / (i + 1) for i in range(10)])
    assert forecast.volatility_forecast(series.limit(0)).count() == 0
