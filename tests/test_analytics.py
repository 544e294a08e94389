"""The eight answers from a run's written files, and the stream of recent correlations."""

from __future__ import annotations

import os
from marketbars.plans import analytics
from marketbars.streaming import recent_correlation
from tests.helpers import feed


def test_no_tickers_no_answers(spark, sf0001, scratch):
    assert analytics.analytics_report(spark, sf0001, scratch, tickers=["NO SUCH TICKER"]).count() == 0


def land(spark, landing, rows):
    """One file of made-up bars: (seq, ticker, day of January, close)."""
    data = [{"seq": s, "batch_id": 1, "ticker": t, "exchange_code": "X", "bar_time": f"2024-01-{d:02d}T00:00:00Z", "close": c} for s, t, d, c in rows]
    feed(spark, data).coalesce(1).write.mode("append").parquet(landing)
