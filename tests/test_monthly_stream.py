"""The stream of closed months on small made-up feeds."""

from __future__ import annotations

import os

from marketbars.operators import cleaning, indicators, signals
from marketbars.streaming.monthly_returns import stream_monthly_returns
from tests.helpers import feed, spark_rows


def land(spark, landing, rows):
    """One file of made-up bars: (seq, ticker, day, close)."""
    data = [{"seq": s, "batch_id": 1, "ticker": t, "exchange_code": "X", "bar_time": f"{d}T00:00:00Z", "close": c, "volume": 2_000_000} for s, t, d, c in rows]
    feed(spark, data).coalesce(1).write.mode("append").parquet(landing)


FIRST = [(1, "A", "2024-01-02", 100.0), (2, "A", "2024-01-31", 110.0), (3, "A", "2024-02-01", 99.0), (4, "B", "2024-01-05", None),
         (5, "B", "2024-02-05", 0.0), (6, "B", "2024-02-06", 5.0)]
SECOND = [(7, "A", "2024-01-15", 105.0), (8, "A", "2024-01-31", 1.0), (9, "A", "2024-03-01", None), (10, "B", "2024-03-04", 6.0)]
THIRD = [(11, "A", "2024-07-01", 50.0)]
TOO_LATE = [(12, "A", "2024-01-03", 1.0), (13, "A", "2024-11-01", 55.0)]


def test_closed_months_carry_the_close_and_drop_late_bars(spark, scratch):
    landing, sink, progress = (os.path.join(scratch, name) for name in ("landing", "sink", "progress"))

    def run():
        stream_monthly_returns(spark, landing, progress, sink).awaitTermination()
        return spark_rows(spark.read.parquet(sink))

    land(spark, landing, FIRST)
    run()
    land(spark, landing, SECOND)  # late bars of months that are still open, after a restart
    assert run() == []
    land(spark, landing, THIRD)
    closed = run()
    land(spark, landing, TOO_LATE)
    final = run()
    everything = spark.read.parquet(landing).where("seq < 12")
    batch = spark_rows(signals.monthly_returns(indicators.enrich_bars(cleaning.clean_bars(everything))))
    assert closed == [r for r in batch if r[1] < "2024-04"]
    assert final == batch
