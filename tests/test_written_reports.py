"""Reports that are kept: what their jobs return is what they wrote, in the promised order."""

from __future__ import annotations

import glob
import os

import pytest

from marketbars.plans import jobs

WRITTEN = {
    "clean_bars": (jobs.clean_bars, ["clean_bars", "quarantine"]),
    "enrich_bars": (jobs.enrich_bars, ["enriched"]),
    "quality_report": (jobs.quality_report, ["quality_report"]),
    "performance_summary": (jobs.performance_summary, ["performance_summary"]),
    "top_movers": (jobs.top_movers, ["top_movers"]),
    "combined_prices": (jobs.combined_prices, ["combined_prices"]),
    "correlation_matrix": (jobs.correlation_matrix, ["correlation_matrix"]),
}


@pytest.mark.parametrize("name", WRITTEN)
def test_reports_are_written(spark, sf0001, scratch, name):
    job, folders = WRITTEN[name]
    assert job(spark, sf0001, out_dir=scratch).count() > 0
    assert all(glob.glob(os.path.join(scratch, folder, "**", "part-*"), recursive=True) for folder in folders)


def test_ranked_reports_keep_their_order(spark, sf001, scratch):
    def falling(rows, value):
        keys = [(r[value] is None, -(r[value] or 0), r.ticker) for r in rows]
        return keys == sorted(keys)

    assert falling(jobs.performance_summary(spark, sf001).collect(), "cumulative_return_percent")
    assert falling(jobs.performance_ranking(spark, sf001).collect(), "cumulative_return_percent")
    assert falling(jobs.risk_return(spark, sf001).collect(), "sharpe_proxy")
    assert falling(jobs.rsi_signals(spark, sf001).collect(), "rsi_14")
    assert falling(jobs.liquidity_ranking(spark, sf001).collect(), "avg_volume")
    moves = [abs(r.daily_return_percent) for r in jobs.top_movers(spark, sf001).collect()]
    assert moves == sorted(moves, reverse=True) and len(moves) == 20
    assert jobs.top_mover(spark, sf001).first().daily_return_percent in (moves[0], -moves[0])
    months = [(r.ticker, r.month) for r in jobs.monthly_returns(spark, sf001).collect()]
    assert months == sorted(months)
    trends = [(r.ticker, -r.date.toordinal()) for r in jobs.trend_signals(spark, sf001).collect()]
    assert trends == sorted(trends)
    matrix = jobs.correlation_matrix(spark, sf001, out_dir=scratch)
    assert [r.ticker for r in matrix.collect()] == matrix.columns[1:]
