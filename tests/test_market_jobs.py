"""Dollar returns, drawdowns, signal outcomes and trading calendars: DuckDB statements and hand-made cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketbars.operators import backtest, currency, drawdown, indicators, sessions
from marketbars.plans import market_jobs
from marketbars.sources.tables import FX_RATES_SCHEMA, LISTINGS_SCHEMA
from tests.helpers import DAY0, bars, duck, duck_rows, rows_agree, spark_rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (market_jobs.common_currency_performance, market_jobs.COMMON_CURRENCY_PERFORMANCE_SQL),
    (market_jobs.drawdown_summary, market_jobs.DRAWDOWN_SUMMARY_SQL),
    (market_jobs.signal_backtest, market_jobs.SIGNAL_BACKTEST_SQL),
    (market_jobs.venue_session_calendar, market_jobs.VENUE_SESSION_CALENDAR_SQL),
    (market_jobs.refetch_ranges, market_jobs.REFETCH_RANGES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_duckdb(spark, data_root, job, sql, name):
    folder = os.path.join(data_root, name)
    df = job(spark, folder)
    columns, expected = duck_rows(duck(folder), sql)
    assert df.columns == columns and rows_agree(spark_rows(df), expected)


def days_of(df, *columns):
    return [tuple((v - DAY0).days if isinstance(v, dt.datetime) else v for v in (r[c] for c in columns)) for r in df.collect()]


def test_rates_hold_until_the_next_quote(spark):
    day = DAY0.date()
    quotes = [(1, "EUR", 2, 2.0), (3, "EUR", 4, 4.0), (2, "EUR", 4, 3.0), (4, "EUR", 5, float("nan")), (5, "EUR", 5, None), (6, "EUR", 5, 0.0)]
    rates = spark.createDataFrame([(i, c, day + dt.timedelta(days=d), r) for i, c, d, r in quotes], FX_RATES_SCHEMA)
    listings = spark.createDataFrame([("A", "a", "X", "EUR", None, None, None), ("Z", "z", "X", "ZZZ", None, None, None)], LISTINGS_SCHEMA)
    # The first two bars come before any quote; the close of day 3 is carried over day 4.
    prices = bars(spark, "A", [10.0, 10.0, 10.0, 20.0, None, 20.0]).union(bars(spark, "Z", [1.0])).union(bars(spark, "NOT LISTED", [1.0]))
    out = {r.ticker: r for r in currency.common_currency_performance(prices, listings, rates, day + dt.timedelta(days=5)).collect()}
    assert set(out) == {"A", "Z"}
    assert out["A"].return_usd_percent == 200.0  # 10 * 2 to 20 * 3
    assert out["A"].avg_turnover_usd == pytest.approx((20 + 40 + 60) * 1000 / 3)
    assert (out["Z"].return_usd_percent, out["Z"].avg_turnover_usd) == (None, None)


def test_deepest_fall_from_the_running_peak(spark):
    prices = bars(spark, "A", [100.0, 120.0, None, 90.0, 0.0, 130.0, 110.0])
    prices = prices.union(bars(spark, "B", [None, 0.0, -1.0])).union(bars(spark, "C", [None, 1.0, 2.0])).union(bars(spark, "D", [4.0, 2.0, 4.0, 2.0]))
    out = {r.ticker: (r.max_drawdown_percent, *(d and (d - DAY0.date()).days for d in (r.peak_date, r.trough_date)))
           for r in drawdown.drawdown_summary(prices).collect()}
    assert out == {"A": (-25.0, 1, 3), "B": (None, None, None), "C": (0.0, 1, 1), "D": (-50.0, 0, 1)}


def test_outcomes_after_each_signal(spark):
    # Falls for 40 bars, then rises: the averages cross once, and the index turns from oversold to overbought.
    closes = [100.0 - i for i in range(40)] + [61.0 + 2 * i for i in range(40)]
    out = {(r.signal, r.horizon): r for r in backtest.signal_backtest(indicators.enrich_bars(bars(spark, "A", closes))).collect()}
    assert (out["All bars", 7].events, out["All bars", 7].measured, out["All bars", 30].measured) == (80, 73, 50)
    [crossed] = [i for i in range(31, 80) if sum(closes[i - 6 : i + 1]) / 7 > sum(closes[i - 29 : i + 1]) / 30
                 and sum(closes[i - 7 : i]) / 7 <= sum(closes[i - 30 : i]) / 30]
    bullish = out["Bullish (MA7 > MA30)", 7]
    assert (bullish.events, bullish.up_share) == (1, 1.0)
    assert bullish.mean_return_percent == pytest.approx((closes[crossed + 7] / closes[crossed] - 1) * 100)
    oversold, overbought = (next(r for (name, h), r in out.items() if name.startswith(kind) and h == 7) for kind in ("Oversold", "Overbought"))
    assert (oversold.events, overbought.events) == (1, 1) and oversold.mean_return_percent < 0 < overbought.mean_return_percent


def only_days(spark, ticker, days, **values):
    return bars(spark, ticker, [1.0] * 6, **values).where(f"seq in ({','.join(map(str, days))})")


def test_missed_days_lie_between_a_tickers_own_bars(spark):
    prices = only_days(spark, "A", [1, 2, 4]).union(only_days(spark, "B", [2, 3]))
    out = days_of(sessions.venue_session_calendar(prices).orderBy("ts"), "ts", "tickers_expected", "tickers_traded", "missing_tickers")
    assert out == [(1, 1, 1, []), (2, 2, 2, []), (3, 2, 1, ["A"]), (4, 1, 1, [])]


def test_stretches_to_fetch_again(spark):
    prices = bars(spark, "A", [1.0, 1.0, None, 1.0, 1.0, 1.0], volume=[1, 1, 1, 1, 0, 1]).where("seq <> 1").union(bars(spark, "B", [1.0] * 6))
    out = days_of(sessions.refetch_ranges(prices).orderBy("first_ts"), "ticker", "first_ts", "last_ts", "missing", "faulty")
    assert out == [("A", 1, 2, 1, 1), ("A", 4, 4, 0, 1)]


def test_no_bars(spark):
    none = bars(spark, "A", [])
    assert sessions.venue_session_calendar(none).count() == sessions.refetch_ranges(none).count() == drawdown.drawdown_summary(none).count() == 0
