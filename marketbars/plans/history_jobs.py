"""Batch jobs over the history of the feed: versions of bars, past reports, weights and forecasts.

As in ``jobs``, each takes ``(spark, folder)``, and has a DuckDB statement of its
result beside it where one can state it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import allocation, forecast, history, indicators, selection, versions
from marketbars.operators.cleaning import CLEAN_BARS_SQL, VALID_FEED_SQL
from marketbars.plans.jobs import clean
from marketbars.session import work_dir
from marketbars.sources.exports import store
from marketbars.sources.tables import read_bar_feed, read_watchlists


def bar_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each bar, so that what was known at any past moment can be read back."""
    out_dir = out_dir or work_dir(spark, "reports")
    return store(versions.bar_versions(read_bar_feed(spark, folder)), os.path.join(out_dir, "bar_versions"))


BAR_VERSIONS_SQL = f"WITH deliveries AS ({VALID_FEED_SQL})" + versions.BAR_VERSIONS_SQL


def report_history(
    spark: SparkSession, folder: str, list_name: str | None = None, period: str = selection.DEFAULT_PERIOD
) -> DataFrame:
    """What the run report would have said on every past trading day, for all tickers or one watchlist."""
    bars = clean(spark, folder)
    if list_name is not None:
        bars = selection.select_tickers(bars, read_watchlists(spark, folder), list_name)
    days = store(history.daily_closes(bars), work_dir(spark, "daily-closes"))
    return history.report_history(days, period)


REPORT_HISTORY_SQL = f"WITH bars AS ({CLEAN_BARS_SQL})" + history.REPORT_HISTORY_SQL


def least_risk_weights(spark: SparkSession, folder: str) -> DataFrame:
    """For every watchlist, the split over its tickers that fluctuates least."""
    return allocation.least_risk_weights(clean(spark, folder), read_watchlists(spark, folder))


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility over the next 30 bars, for every bar of the last year."""
    series = forecast.volatility_series(indicators.rolling_volatility(clean(spark, folder)))
    return forecast.volatility_forecast(store(series, work_dir(spark, "volatility")))
