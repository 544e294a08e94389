"""Each job against an independent DuckDB statement of the same result."""

from __future__ import annotations

import os

import pytest

from marketbars.plans import jobs
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    (jobs.clean_bars, jobs.CLEAN_BARS_JOB_SQL),
    (jobs.quarantine_bar_rows, jobs.QUARANTINE_BAR_ROWS_SQL),
    (jobs.normalize_timestamps, jobs.NORMALIZE_TIMESTAMPS_SQL),
    (jobs.duplicate_bar_conflicts, jobs.DUPLICATE_BAR_CONFLICTS_SQL),
    (jobs.late_bars, jobs.LATE_BARS_SQL),
    (jobs.daily_return_unfilled, jobs.DAILY_RETURN_UNFILLED_SQL),
    (jobs.enrich_bars, jobs.ENRICH_BARS_SQL),
    (jobs.rolling_volatility, jobs.ROLLING_VOLATILITY_SQL),
    (jobs.rsi, jobs.RSI_SQL),
    (jobs.latest_indicators, jobs.LATEST_INDICATORS_SQL),
    (jobs.quality_report, jobs.QUALITY_REPORT_SQL),
    (jobs.quality_total, jobs.QUALITY_TOTAL_SQL),
    (jobs.date_gaps, jobs.DATE_GAPS_SQL),
    (jobs.coverage, jobs.COVERAGE_SQL),
    (jobs.performance_summary, jobs.PERFORMANCE_SUMMARY_JOB_SQL),
    (jobs.risk_return, jobs.RISK_RETURN_SQL),
    (jobs.liquidity_ranking, jobs.LIQUIDITY_RANKING_SQL),
    (jobs.top_movers, jobs.TOP_MOVERS_SQL),
    (jobs.top_movers_direction, jobs.TOP_MOVERS_DIRECTION_SQL),
    (jobs.top_movers_per_ticker, jobs.TOP_MOVERS_PER_TICKER_SQL),
    (jobs.trend_signals, jobs.TREND_SIGNALS_SQL),
    (jobs.ma_crossovers, jobs.MA_CROSSOVERS_SQL),
    (jobs.monthly_returns, jobs.MONTHLY_RETURNS_SQL),
    (jobs.exchange_daily_breadth, jobs.EXCHANGE_DAILY_BREADTH_SQL),
    (jobs.select_tickers, jobs.SELECT_TICKERS_SQL),
    (jobs.lookback_bars, jobs.LOOKBACK_BARS_SQL),
    (jobs.period_performance, jobs.PERIOD_PERFORMANCE_SQL),
    (jobs.combined_prices, jobs.COMBINED_PRICES_SQL),
    (jobs.return_correlation, jobs.RETURN_CORRELATION_SQL),
    (jobs.recent_correlation, jobs.RECENT_CORRELATION_SQL),
    (jobs.correlation_clusters, jobs.CORRELATION_CLUSTERS_SQL),
    (jobs.most_correlated_pairs, jobs.MOST_CORRELATED_PAIRS_SQL),
    (jobs.ingest_status, jobs.INGEST_STATUS_SQL),
    (jobs.listing_mismatches, jobs.LISTING_MISMATCHES_SQL),
    (jobs.venue_coverage, jobs.VENUE_COVERAGE_SQL),
    (jobs.sector_performance, jobs.SECTOR_PERFORMANCE_SQL),
    (jobs.watchlist_performance, jobs.WATCHLIST_PERFORMANCE_SQL),
    (jobs.batch_reconciliation, jobs.BATCH_RECONCILIATION_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, con, job, sql):
    df = job(spark, sf001)
    columns, expected = duck_rows(con, sql)
    assert df.columns == columns
    assert spark_rows(df) == expected


def test_odd_tables(spark, data_root):
    """The copy with extra nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    con = duck(folder)
    for job, sql in [(jobs.clean_bars, jobs.CLEAN_BARS_JOB_SQL), (jobs.enrich_bars, jobs.ENRICH_BARS_SQL),
                     (jobs.quality_report, jobs.QUALITY_REPORT_SQL), (jobs.batch_reconciliation, jobs.BATCH_RECONCILIATION_SQL)]:
        assert spark_rows(job(spark, folder)) == duck_rows(con, sql)[1], job.__name__
