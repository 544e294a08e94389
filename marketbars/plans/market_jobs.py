"""Batch jobs that compare tickers across currencies and venues, and judge falls and signals.

As in ``jobs``, each takes ``(spark, folder)`` and has a DuckDB statement of
its result beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import backtest, cleaning, currency, drawdown, sessions, signals
from marketbars.operators.cleaning import CLEAN_BARS_SQL
from marketbars.operators.indicators import ENRICH_TEMPLATE_SQL
from marketbars.plans.jobs import clean, enriched
from marketbars.session import work_dir
from marketbars.sources.exports import store
from marketbars.sources.tables import read_bar_feed, read_fx_rates, read_listings

_BARS_SQL = f"WITH bars AS ({CLEAN_BARS_SQL})"


def common_currency_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return and mean turnover of every listed ticker in US dollars."""
    until = cleaning.latest_bar_date(read_bar_feed(spark, folder))
    bars = clean(spark, folder)
    return currency.common_currency_performance(bars, read_listings(spark, folder), read_fx_rates(spark, folder), until)


COMMON_CURRENCY_PERFORMANCE_SQL = _BARS_SQL + currency.COMMON_CURRENCY_SQL


def drawdown_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The deepest fall of every ticker from its running peak."""
    return drawdown.drawdown_summary(clean(spark, folder))


DRAWDOWN_SUMMARY_SQL = f"{_BARS_SQL}, priced AS ({drawdown.PRICED_SQL}) {drawdown.DRAWDOWN_SQL}"


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes 7 and 30 bars after each kind of signal."""
    return backtest.signal_backtest(enriched(spark, folder))


SIGNAL_BACKTEST_SQL = (
    f"{_BARS_SQL}, enriched AS ({ENRICH_TEMPLATE_SQL.format(keys='ticker')}) "
    + backtest.SIGNAL_BACKTEST_TEMPLATE_SQL.format(crossovers=signals.MA_CROSSOVERS_SQL)
)


def _stored_bars(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Clean bars written once, for jobs that read them for the calendar and again for the tickers."""
    bars = clean(spark, folder).select("ticker", "exchange_code", "ts", *columns)
    return store(bars, work_dir(spark, "session-bars"))


def venue_session_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days of each venue and the tickers that missed them."""
    return sessions.venue_session_calendar(_stored_bars(spark, folder))


VENUE_SESSION_CALENDAR_SQL = _BARS_SQL + sessions.VENUE_SESSION_CALENDAR_SQL


def refetch_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of trading days whose bars have to be fetched again."""
    return sessions.refetch_ranges(_stored_bars(spark, folder, *sessions.REQUIRED_VALUES))


REFETCH_RANGES_SQL = _BARS_SQL + sessions.REFETCH_RANGES_SQL
