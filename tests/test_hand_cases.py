"""Hand-computed cases: small series whose expected values are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.functions.numeric import round_half_even, round_half_up
from marketbars.operators import cleaning, indicators, signals
from marketbars.sources.tables import BAR_FEED_SCHEMA
from tests.helpers import DAY0, bars, column, feed


def test_returns(spark):
    out = indicators.enrich_bars(bars(spark, "A", [100.0, 110.0, 99.0]))
    assert column(out, "daily_return_percent") == [None, 10.0, -10.0]
    assert column(out, "cumulative_return_percent") == [None, 10.0, -1.0]


def test_null_close_is_carried(spark):
    out = indicators.enrich_bars(bars(spark, "A", [100.0, None, 110.0]))
    assert column(out, "daily_return_percent") == [None, 0.0, 10.0]
    assert column(out, "cumulative_return_percent") == [None, 0.0, 10.0]


def test_null_close_without_carry(spark):
    out = indicators.daily_return_unfilled(bars(spark, "A", [100.0, None, 110.0]))
    assert column(out, "daily_return_percent") == [None, None, None]


def test_zero_close(spark):
    out = indicators.enrich_bars(bars(spark, "A", [100.0, 0.0, 50.0]))
    assert column(out, "daily_return_percent") == [None, -100.0, None]
    assert column(out, "cumulative_return_percent") == [None, -100.0, None]


def test_ramp_windows_start_on_time(spark):
    out = indicators.enrich_bars(bars(spark, "A", [float(i) for i in range(1, 32)]))
    ma7 = column(out, "ma_7")
    ma30 = column(out, "ma_30")
    rsi = column(out, "rsi_14")
    vol = column(out, "volatility_30d_percent")
    assert ma7[:6] == [None] * 6 and ma7[6] == 4.0
    assert ma30[:29] == [None] * 29 and ma30[29] == 15.5
    assert rsi[:14] == [None] * 14 and rsi[14] == 100.0
    assert vol[:30] == [None] * 30 and vol[30] is not None


def test_duplicates_keep_first_arrival(spark):
    rows = [
        {"seq": 5, "batch_id": 1, "ticker": " abc ", "exchange_code": "X", "bar_time": "2024-01-02T00:00:00-05:00", "close": 10.0},
        {"seq": 6, "batch_id": 2, "ticker": "ABC", "exchange_code": "X", "bar_time": "2024-01-02T05:00:00Z", "close": 9.0},
        {"seq": 6, "batch_id": 2, "ticker": "ABC", "exchange_code": "X", "bar_time": "2024-01-02T05:00:00Z", "close": 9.0},
    ]
    clean = cleaning.clean_bars(feed(spark, rows)).collect()
    assert len(clean) == 1
    assert clean[0].ticker == "ABC" and clean[0].close == 10.0 and clean[0].seq == 5
    conflicts = cleaning.duplicate_bar_conflicts(feed(spark, rows)).first()
    assert conflicts.copies == 2 and conflicts.kept_seq == 5 and conflicts.values_differ


def test_duplicate_copies_that_agree(spark):
    # Two deliveries with equal values, nulls included, do not disagree.
    base = {"batch_id": 1, "ticker": "ABC", "exchange_code": "X", "bar_time": "2024-01-02T05:00:00Z", "close": 9.0}
    rows = [dict(base, seq=1), dict(base, seq=2, high=float("nan"))]
    conflicts = cleaning.duplicate_bar_conflicts(feed(spark, rows)).first()
    assert conflicts.copies == 2 and not conflicts.values_differ


def test_clean_bars_is_idempotent(spark):
    rows = [
        {"seq": i, "batch_id": 1, "ticker": "abc", "exchange_code": "X",
         "bar_time": f"2024-01-0{d}T00:00:00+09:00", "close": float(d)}
        for i, d in enumerate([2, 3, 3, 4])
    ]
    once = cleaning.clean_bars(feed(spark, rows))
    as_feed = once.select(*[
        (F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'") if f.name == "bar_time"
         else F.col(f.name) if f.name in once.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in BAR_FEED_SCHEMA.fields
    ])
    twice = cleaning.clean_bars(as_feed)
    assert once.count() == 3
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02T00:00:00-05:00", dt.datetime(2024, 1, 2, 5)),
        ("2024-01-02T00:00:00+09:00", dt.datetime(2024, 1, 1, 15)),
        ("2024-01-02T05:00:00Z", dt.datetime(2024, 1, 2, 5)),
        ("2024-01-02T00:00:00+05:30", dt.datetime(2024, 1, 1, 18, 30)),
        ("2024-01-02T00:00:00+18:00", dt.datetime(2024, 1, 1, 6)),
    ],
)
def test_time_zones(spark, text, expected):
    rows = [{"seq": 1, "batch_id": 1, "ticker": "A", "exchange_code": "X", "bar_time": text}]
    assert cleaning.normalize_timestamps(feed(spark, rows)).first().ts == expected


def test_session_time_zone_does_not_matter(spark):
    rows = [{"seq": 1, "batch_id": 1, "ticker": "A", "exchange_code": "X", "bar_time": "2024-03-10T02:30:00-05:00"}]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = cleaning.normalize_timestamps(feed(spark, rows)).first().ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 7, 30)


def test_quarantine_reasons(spark):
    # Made-up broken bar times, as a vendor feed can deliver them.
    texts = [None, "", "  ", "N/A", "yesterday", "2023-02-30T00:00:00+01:00",
             "1970-01-01T00:00:00+25:00", "2024-01-01T00:00:60Z", "0000-00-00T00:00:00"]
    rows = [{"seq": i, "batch_id": 1, "ticker": "A", "exchange_code": "X", "bar_time": t} for i, t in enumerate(texts)]
    rows.append(dict(rows[3]))
    out = {r.seq: r.reason for r in cleaning.quarantine_bar_rows(feed(spark, rows)).collect()}
    assert len(out) == len(texts)
    assert [out[i] for i in range(3)] == ["missing_time"] * 3
    assert all(out[i] == "bad_time" for i in range(3, len(texts)))


def test_nan_becomes_null(spark):
    rows = [{"seq": 1, "batch_id": 1, "ticker": "A", "exchange_code": "X",
             "bar_time": "2024-01-02T05:00:00Z", "close": float("nan"), "high": float("nan"), "open": 1.0}]
    bar = cleaning.clean_bars(feed(spark, rows)).first()
    assert bar.close is None and bar.high is None and bar.open == 1.0


def test_rounding_modes(spark):
    row = spark.range(1).select(
        round_half_even(F.lit(0.125), 2).alias("even"), round_half_up(F.lit(0.125), 2).alias("up"),
        round_half_even(F.lit(-0.001), 2).alias("neg"),
    ).first()
    assert (row.even, row.up) == (0.12, 0.13)
    assert str(row.neg) == "0.0"


def test_label_boundaries(spark):
    perf = spark.createDataFrame(
        [("A", 1.0, 20.0, 70.0), ("B", -1.0, 5.0, 30.0), ("C", None, None, None)],
        "ticker string, cumulative_return_percent double, volatility_30d_percent double, rsi_14 double",
    )
    labels = {r.ticker: r.rsi_signal for r in signals.rsi_signals(perf).collect()}
    assert labels == {"A": "Neutral", "B": "Neutral", "C": "Neutral"}
    risk = {r.ticker: r.risk_category for r in signals.risk_return(perf).collect()}
    assert risk == {"A": "High Risk / High Return", "B": "Low Risk / Low Return", "C": "High Risk / Low Return"}
    flat = indicators.enrich_bars(bars(spark, "A", [100.0, 100.0]))
    assert signals.top_movers_direction(flat).orderBy("date").collect()[1].direction == "Loss"


def test_monthly_sum(spark):
    out = signals.monthly_returns(indicators.enrich_bars(bars(spark, "A", [100.0, 110.0, 99.0]))).first()
    assert (out.monthly_return_percent, out.trading_days) == (0.0, 3)


def test_crossovers_skip_equal_averages(spark):
    enriched = spark.createDataFrame(
        [("A", DAY0 + dt.timedelta(days=i), 1.0, s, 10.0) for i, s in enumerate([11.0, 10.0, 12.0, 9.0, 9.5, 10.0, 11.0])],
        "ticker string, ts timestamp_ntz, close double, ma_7 double, ma_30 double",
    )
    got = [(r.ma_7, r.trend_signal) for r in signals.ma_crossovers(enriched).orderBy("ts").collect()]
    assert got == [(9.0, "Bearish (MA7 < MA30)"), (11.0, "Bullish (MA7 > MA30)")]


def test_top_movers_order_and_nulls(spark):
    rows = bars(spark, "B", [100.0, 150.0, 75.0]).unionByName(bars(spark, "A", [100.0, 150.0]))
    movers = signals.top_movers(indicators.enrich_bars(rows), 5).collect()
    assert [(m.ticker, m.daily_return_percent) for m in movers] == [
        ("A", 50.0), ("B", 50.0), ("B", -50.0), ("A", None), ("B", None)]
    per = signals.top_movers_per_ticker(indicators.enrich_bars(rows), 2).where("ticker = 'B'").orderBy("move_rank")
    assert [r.daily_return_percent for r in per.collect()] == [50.0, -50.0]


def test_lookback_ignores_session_time_zone(spark):
    from marketbars.operators import selection

    times = [dt.datetime(2024, 6, 24, 23), dt.datetime(2024, 6, 25, 0), dt.datetime(2024, 7, 25, 23),
             dt.datetime(2024, 7, 26, 0)]
    rows = bars(spark, "A", [1.0] * 4, ts=times)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = sorted(r.ts for r in selection.lookback_bars(rows, "1mo", dt.date(2024, 7, 25)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo == times[1:3]
    assert selection.period_start(dt.date(2024, 3, 31), "1mo") == dt.date(2024, 2, 29)
