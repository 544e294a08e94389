"""Batch jobs over a folder of landed tables, one function per report.

Every job takes ``(spark, folder)``: ``folder`` holds ``bar_feed.parquet`` and
the small lookup tables. Jobs whose result is kept write it, to ``out_dir`` or a new
folder, and return the written rows; the others return lazy DataFrames. Nothing is
collected except bounded configuration (a watchlist's tickers, one as-of
date). Each job has a DuckDB statement of the same result next to it
(``*_SQL``), over the same tables registered as views, used as an
independent check of the Spark plan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import (
    catalog,
    cleaning,
    clusters,
    cross_section,
    indicators,
    quality,
    selection,
    signals,
    sketches,
    summary,
)
from marketbars.operators.cleaning import CLEAN_BARS_SQL
from marketbars.operators.indicators import ENRICH_TEMPLATE_SQL
from marketbars.operators.summary import PERFORMANCE_SUMMARY_SQL
from marketbars.plans import bar_store, daily_etl
from marketbars.session import work_dir
from marketbars.sources import exports
from marketbars.sources.exports import store
from marketbars.sources.tables import (
    read_bar_feed,
    read_exchanges,
    read_fetch_runs,
    read_listings,
    read_watchlists,
)

# Shared DuckDB prefix: clean bars, enriched bars and the summary as CTEs.
_BASE_SQL = (
    f"WITH bars AS ({CLEAN_BARS_SQL}), "
    f"enriched AS ({ENRICH_TEMPLATE_SQL.format(keys='ticker')}), "
    f"summary AS ({PERFORMANCE_SUMMARY_SQL}) "
)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars of the landed feed."""
    return cleaning.clean_bars(read_bar_feed(spark, folder))


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars with every indicator."""
    return indicators.enrich_bars(clean(spark, folder))


def summarized(spark: SparkSession, folder: str) -> DataFrame:
    """Performance summary over all bars (unordered, for reuse)."""
    return summary.summary_table(enriched(spark, folder))


# -- ingestion -----------------------------------------------------------------

def clean_bars(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean bars, and the records that can't be read to the quarantine beside them."""
    out_dir = out_dir or work_dir(spark, "reports")
    quarantine_bar_rows(spark, folder, out_dir)
    return store(clean(spark, folder), os.path.join(out_dir, "clean_bars"))


CLEAN_BARS_JOB_SQL = CLEAN_BARS_SQL


def quarantine_bar_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the feed's unreadable records with the reason."""
    out_dir = out_dir or work_dir(spark, "reports")
    return store(cleaning.quarantine_bar_rows(read_bar_feed(spark, folder)), os.path.join(out_dir, "quarantine"))


QUARANTINE_BAR_ROWS_SQL = cleaning.QUARANTINE_BAR_ROWS_SQL


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_timestamps(read_bar_feed(spark, folder))


NORMALIZE_TIMESTAMPS_SQL = cleaning.NORMALIZE_TIMESTAMPS_SQL


def duplicate_bar_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_bar_conflicts(read_bar_feed(spark, folder))


DUPLICATE_BAR_CONFLICTS_SQL = cleaning.DUPLICATE_BAR_CONFLICTS_SQL


def late_bars(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.late_bars(read_bar_feed(spark, folder))


LATE_BARS_SQL = cleaning.LATE_BARS_SQL


# -- indicators ----------------------------------------------------------------

def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.daily_return(clean(spark, folder))


DAILY_RETURN_SQL = _BASE_SQL + "SELECT ticker, ts, daily_return_percent FROM enriched"


def daily_return_unfilled(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.daily_return_unfilled(clean(spark, folder))


DAILY_RETURN_UNFILLED_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL})
SELECT ticker, ts,
  round_even((CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w END - 1) * 100 * 1e4, 0) / 1e4 + 0.0
    AS daily_return_percent
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY ts)
"""


def cumulative_return(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.cumulative_return(clean(spark, folder))


CUMULATIVE_RETURN_SQL = _BASE_SQL + "SELECT ticker, ts, cumulative_return_percent FROM enriched"


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.moving_averages(clean(spark, folder))


MOVING_AVERAGES_SQL = _BASE_SQL + "SELECT ticker, ts, ma_7, ma_30 FROM enriched"


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.rolling_volatility(clean(spark, folder))


ROLLING_VOLATILITY_SQL = _BASE_SQL + "SELECT ticker, ts, volatility_30d_percent FROM enriched"


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.rsi(clean(spark, folder))


RSI_SQL = _BASE_SQL + "SELECT ticker, ts, rsi_14 FROM enriched"


def trading_range(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.trading_range(clean(spark, folder))


TRADING_RANGE_SQL = _BASE_SQL + "SELECT ticker, ts, trading_range FROM enriched"


def enrich_bars(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched bars as CSV, one folder per ticker in time order."""
    path = os.path.join(out_dir or work_dir(spark, "reports"), "enriched")
    exports.write_enriched_csv(enriched(spark, folder), path)
    return exports.read_enriched_csv(spark, path)


ENRICH_BARS_SQL = _BASE_SQL + "SELECT * FROM enriched"


def latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return summary.latest_indicators(enriched(spark, folder))


LATEST_INDICATORS_SQL = _BASE_SQL + summary.LATEST_INDICATORS_SQL


# -- quality -------------------------------------------------------------------

def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(clean(spark, folder))


NULL_COUNTS_SQL = _BASE_SQL + quality.NULL_COUNTS_SQL


def invalid_prices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_prices(clean(spark, folder))


INVALID_PRICES_SQL = _BASE_SQL + quality.INVALID_PRICES_SQL


def zero_volume_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.zero_volume_days(clean(spark, folder))


ZERO_VOLUME_DAYS_SQL = _BASE_SQL + quality.ZERO_VOLUME_DAYS_SQL


def date_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_gaps(clean(spark, folder))


DATE_GAPS_SQL = _BASE_SQL + quality.DATE_GAPS_SQL


def quality_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the quality report; the bars themselves are left as they are."""
    path = os.path.join(out_dir or work_dir(spark, "reports"), "quality_report")
    return store(quality.quality_report(clean(spark, folder)), path)


QUALITY_REPORT_SQL = _BASE_SQL + quality.QUALITY_REPORT_SQL


def quality_total(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_total(quality.quality_report(clean(spark, folder)))


QUALITY_TOTAL_SQL = _BASE_SQL + quality.QUALITY_TOTAL_SQL


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coverage(clean(spark, folder))


COVERAGE_SQL = _BASE_SQL + quality.COVERAGE_SQL


# -- summary and analytic views --------------------------------------------------

def performance_summary(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary of all tickers as CSV, the best first."""
    path = os.path.join(out_dir or work_dir(spark, "reports"), "performance_summary")
    written = exports.store_csv(summary.performance_summary(enriched(spark, folder)), path)
    return written.orderBy(*summary.summary_order())


PERFORMANCE_SUMMARY_JOB_SQL = _BASE_SQL + "SELECT * FROM summary"


def performance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return signals.performance_ranking(summarized(spark, folder))


PERFORMANCE_RANKING_SQL = _BASE_SQL + signals.PERFORMANCE_RANKING_SQL


def risk_return(spark: SparkSession, folder: str) -> DataFrame:
    return signals.risk_return(summarized(spark, folder))


RISK_RETURN_SQL = _BASE_SQL + signals.RISK_RETURN_SQL


def rsi_signals(spark: SparkSession, folder: str) -> DataFrame:
    return signals.rsi_signals(summarized(spark, folder))


RSI_SIGNALS_SQL = _BASE_SQL + signals.RSI_SIGNALS_SQL


def liquidity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return signals.liquidity_ranking(summarized(spark, folder))


LIQUIDITY_RANKING_SQL = _BASE_SQL + signals.LIQUIDITY_RANKING_SQL


def top_movers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the 20 largest daily moves as CSV."""
    path = os.path.join(out_dir or work_dir(spark, "reports"), "top_movers")
    return signals.top_movers(exports.store_csv(signals.top_movers(enriched(spark, folder)), path))


TOP_MOVERS_SQL = _BASE_SQL + signals.TOP_MOVERS_TEMPLATE_SQL.format(k=20)


def top_mover(spark: SparkSession, folder: str) -> DataFrame:
    return signals.top_mover(enriched(spark, folder))


TOP_MOVER_SQL = _BASE_SQL + signals.TOP_MOVERS_TEMPLATE_SQL.format(k=1)


def top_movers_direction(spark: SparkSession, folder: str) -> DataFrame:
    return signals.top_movers_direction(enriched(spark, folder))


TOP_MOVERS_DIRECTION_SQL = _BASE_SQL + signals.TOP_MOVERS_DIRECTION_SQL


def top_movers_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return signals.top_movers_per_ticker(enriched(spark, folder))


TOP_MOVERS_PER_TICKER_SQL = _BASE_SQL + signals.TOP_MOVERS_PER_TICKER_SQL


def trend_signals(spark: SparkSession, folder: str) -> DataFrame:
    return signals.trend_signals(enriched(spark, folder))


TREND_SIGNALS_SQL = _BASE_SQL + signals.TREND_SIGNALS_SQL


def ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    return signals.ma_crossovers(enriched(spark, folder))


MA_CROSSOVERS_SQL = _BASE_SQL + signals.MA_CROSSOVERS_SQL


def monthly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return signals.monthly_returns(enriched(spark, folder))


MONTHLY_RETURNS_SQL = _BASE_SQL + signals.MONTHLY_RETURNS_SQL


def exchange_daily_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return signals.exchange_daily_breadth(enriched(spark, folder))


EXCHANGE_DAILY_BREADTH_SQL = _BASE_SQL + signals.EXCHANGE_DAILY_BREADTH_SQL


# -- selection -----------------------------------------------------------------

def first_list_name(spark: SparkSession, folder: str) -> str | None:
    """The alphabetically first watchlist name (the default list of a job)."""
    row = read_watchlists(spark, folder).agg(F.min("list_name").alias("n")).first()
    return row.n if row else None


def select_tickers(spark: SparkSession, folder: str, list_name: str | None = None) -> DataFrame:
    name = list_name if list_name is not None else first_list_name(spark, folder)
    return selection.select_tickers(clean(spark, folder), read_watchlists(spark, folder), name)


SELECT_TICKERS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL})
SELECT * FROM bars WHERE ticker IN (
  SELECT upper(trim(ticker, ' ')) FROM watchlists WHERE list_name = (SELECT min(list_name) FROM watchlists))
"""


def lookback_bars(
    spark: SparkSession, folder: str, period: str = "6mo", as_of: dt.date | None = None
) -> DataFrame:
    feed = read_bar_feed(spark, folder)
    as_of = as_of or cleaning.latest_bar_date(feed)
    return cleaning.clean_bars(feed, only=selection.in_period(as_of, period) if as_of else None)


LOOKBACK_BARS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
a AS (SELECT CAST(max(ts) AS DATE) AS as_of FROM bars)
SELECT bars.* FROM bars, a
WHERE CAST(ts AS DATE) BETWEEN CAST(a.as_of - INTERVAL 6 MONTH AS DATE) AND a.as_of
"""


def period_performance(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """The summary recomputed for each look-back period ending at ``as_of``."""
    feed = read_bar_feed(spark, folder)
    as_of = as_of or cleaning.latest_bar_date(feed)
    longest = max(selection.PERIOD_MONTHS, key=selection.PERIOD_MONTHS.get)
    bars = cleaning.clean_bars(feed, only=selection.in_period(as_of, longest) if as_of else None)
    return summary.period_performance(bars, as_of)


PERIOD_PERFORMANCE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
a AS (SELECT CAST(max(ts) AS DATE) AS as_of FROM clean),
p AS (SELECT * FROM (VALUES ('1mo', 1), ('3mo', 3), ('6mo', 6), ('1y', 12), ('2y', 24)) t(period, months)),
bars AS (
  SELECT p.period, clean.* FROM clean, a, p
  WHERE CAST(ts AS DATE) BETWEEN CAST(a.as_of - to_months(p.months) AS DATE) AND a.as_of),
enriched AS ({ENRICH_TEMPLATE_SQL.format(keys='period, ticker')})
{summary.PERFORMANCE_SUMMARY_TEMPLATE_SQL.format(keys='period, ticker')}
"""


# -- chosen tickers and correlations ---------------------------------------------

def chosen_tickers(spark: SparkSession, folder: str, list_name: str | None = None) -> list[str]:
    """The tickers of one watchlist that have bars, in list order."""
    name = list_name if list_name is not None else first_list_name(spark, folder)
    return selection.watchlist_tickers(cleaning.readable_bars(read_bar_feed(spark, folder)), read_watchlists(spark, folder), name)


def chosen_prices(spark: SparkSession, folder: str, list_name: str | None = None) -> tuple[DataFrame, list[str]]:
    """Closes of a watchlist's tickers on their shared calendar, and the tickers in list order."""
    tickers = chosen_tickers(spark, folder, list_name)
    return cross_section.combined_prices(clean(spark, folder), tickers), tickers


def combined_prices(spark: SparkSession, folder: str, list_name: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The chosen closes in long form; writes them side by side as CSV, one column per ticker."""
    out_dir = out_dir or work_dir(spark, "reports")
    prices, tickers = chosen_prices(spark, folder, list_name)
    prices = store(prices, os.path.join(out_dir, "chosen_prices"))
    exports.write_csv(cross_section.combined_prices_wide(prices, tickers), os.path.join(out_dir, "combined_prices"))
    return prices


def combined_prices_wide(spark: SparkSession, folder: str, list_name: str | None = None) -> DataFrame:
    """The chosen closes side by side, one column per ticker in list order."""
    return cross_section.combined_prices_wide(*chosen_prices(spark, folder, list_name))


def aligned_returns(spark: SparkSession, folder: str, list_name: str | None = None) -> DataFrame:
    return cross_section.aligned_returns(chosen_prices(spark, folder, list_name)[0])


def return_correlation(spark: SparkSession, folder: str, list_name: str | None = None) -> DataFrame:
    tickers = chosen_tickers(spark, folder, list_name)
    returns = cross_section.aligned_returns(cross_section.combined_prices(clean(spark, folder), tickers))
    return cross_section.return_correlation(returns, n_tickers=len(tickers))


def correlation_matrix(spark: SparkSession, folder: str, list_name: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the chosen tickers' correlations as CSV, a row and a column for each in list order."""
    path = os.path.join(out_dir or work_dir(spark, "reports"), "correlation_matrix")
    tickers = chosen_tickers(spark, folder, list_name)
    returns = cross_section.aligned_returns(cross_section.combined_prices(clean(spark, folder), tickers))
    pairs = cross_section.return_correlation(returns, n_tickers=len(tickers))
    written = exports.store_csv(cross_section.correlation_matrix(pairs, tickers), path)
    return written.orderBy(F.array_position(F.array(*map(F.lit, tickers)).cast("array<string>"), F.col("ticker")))


def recent_correlation(spark: SparkSession, folder: str, list_name: str | None = None) -> DataFrame:
    tickers = chosen_tickers(spark, folder, list_name)
    returns = cross_section.aligned_returns(cross_section.combined_prices(clean(spark, folder), tickers))
    return cross_section.return_correlation(cross_section.latest_calendar(returns, 30), n_tickers=len(tickers))


def correlation_clusters(spark: SparkSession, folder: str, list_name: str | None = None) -> DataFrame:
    tickers = chosen_tickers(spark, folder, list_name)
    returns = cross_section.aligned_returns(cross_section.combined_prices(clean(spark, folder), tickers))
    pairs = cross_section.return_correlation(returns, n_tickers=len(tickers))
    return clusters.correlation_clusters(pairs, threshold=0.9)


def venue_closes(spark: SparkSession, folder: str, exchange_code: str | None = None) -> tuple[DataFrame, int]:
    """Closes of one venue (default: the one with the most clean bars, ties by code), and how many tickers it has.

    The clean closes are written once; the choice of the venue and the bars both read them there.
    """
    bars = store(clean(spark, folder).select("ticker", "ts", "close", "exchange_code"), work_dir(spark, "closes"))
    counts = bars.groupBy("exchange_code").agg(F.count("*").alias("n"), F.countDistinct("ticker").alias("tickers"))
    if exchange_code is not None:
        counts = counts.where(F.col("exchange_code") == exchange_code)
    row = counts.orderBy(F.col("n").desc(), "exchange_code").first()
    code, tickers = (row.exchange_code, row.tickers) if row else (exchange_code, 0)
    return bars.where(F.col("exchange_code") == code), tickers


def most_correlated_pairs(spark: SparkSession, folder: str, exchange_code: str | None = None) -> DataFrame:
    bars, n = venue_closes(spark, folder, exchange_code)
    return cross_section.most_correlated_pairs(bars, k=100, min_overlap=60, n_tickers=n)


def approx_correlated_pairs(spark: SparkSession, folder: str, exchange_code: str | None = None) -> DataFrame:
    """Pairs of one venue correlated at 0.9 or more (reported exactly, so within every bound)."""
    bars, n = venue_closes(spark, folder, exchange_code)
    return cross_section.correlated_pairs_above(bars, threshold=0.9, min_overlap=60, n_tickers=n)


_CHOSEN_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
t AS (
  SELECT ticker, min(position) AS pos FROM (
    SELECT upper(trim(ticker, ' ')) AS ticker, position FROM watchlists
    WHERE list_name = (SELECT min(list_name) FROM watchlists)) w
  WHERE ticker IN (SELECT ticker FROM bars) GROUP BY ticker),
chosen AS (SELECT ticker, ts, close FROM bars WHERE ticker IN (SELECT ticker FROM t)),
cal AS (SELECT DISTINCT ts FROM chosen),
grid AS (
  SELECT cal.ts, t.ticker, c.close FROM cal CROSS JOIN t
  LEFT JOIN chosen c ON c.ts = cal.ts AND c.ticker = t.ticker),
ar AS (
  SELECT ts, ticker,
    CASE WHEN lag(f) OVER w <> 0 THEN f / lag(f) OVER w END - 1 AS aligned_return
  FROM (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM grid) g
  WINDOW w AS (PARTITION BY ticker ORDER BY ts))
"""

_PAIR_CORR_TEMPLATE_SQL = """
SELECT t1.ticker AS ticker_a, t2.ticker AS ticker_b,
  CASE WHEN s.n >= 2 AND s.va > 0 AND s.vb > 0 THEN round_even(s.c * 1e4, 0) / 1e4 + 0.0 END AS correlation
FROM t t1 CROSS JOIN t t2
LEFT JOIN (
  SELECT a.ticker AS ta, b.ticker AS tb, count(*) AS n, corr(b.aligned_return, a.aligned_return) AS c,
    var_samp(a.aligned_return) AS va, var_samp(b.aligned_return) AS vb
  FROM {src} a JOIN {src} b ON a.ts = b.ts
  WHERE a.aligned_return IS NOT NULL AND b.aligned_return IS NOT NULL
  GROUP BY a.ticker, b.ticker) s ON s.ta = t1.ticker AND s.tb = t2.ticker
"""

COMBINED_PRICES_SQL = _CHOSEN_SQL + "SELECT ts, ticker, close FROM grid"

ALIGNED_RETURNS_SQL = _CHOSEN_SQL + "SELECT ts, ticker, aligned_return FROM ar"

RETURN_CORRELATION_SQL = _CHOSEN_SQL + _PAIR_CORR_TEMPLATE_SQL.format(src="ar")

RECENT_CORRELATION_SQL = (
    _CHOSEN_SQL
    + ", recent AS (SELECT * FROM ar WHERE ts IN (SELECT ts FROM cal ORDER BY ts DESC LIMIT 30)) "
    + _PAIR_CORR_TEMPLATE_SQL.format(src="recent")
)

CORRELATION_CLUSTERS_SQL = (
    _CHOSEN_SQL.replace("WITH bars AS", "WITH RECURSIVE bars AS", 1)
    + ", rc AS ("
    + _PAIR_CORR_TEMPLATE_SQL.format(src="ar")
    + """),
links AS (SELECT ticker_a AS a, ticker_b AS b FROM rc WHERE ticker_a <> ticker_b AND correlation >= 0.9),
reach(tk, r) AS (
  SELECT ticker, ticker FROM t
  UNION
  SELECT reach.tk, links.b FROM reach JOIN links ON links.a = reach.r),
comp AS (SELECT tk AS ticker, min(r) AS cluster_id FROM reach GROUP BY tk)
SELECT ticker, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp
"""
)

MOST_CORRELATED_PAIRS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
v AS (
  SELECT ticker, ts, close FROM bars WHERE exchange_code = (
    SELECT exchange_code FROM bars GROUP BY exchange_code ORDER BY count(*) DESC, exchange_code LIMIT 1)),
tk AS (SELECT DISTINCT ticker FROM v),
pr AS (SELECT a.ticker AS ta, b.ticker AS tb FROM tk a JOIN tk b ON a.ticker < b.ticker),
cal AS (SELECT DISTINCT pr.ta, pr.tb, v.ts FROM pr JOIN v ON v.ticker = pr.ta OR v.ticker = pr.tb),
g AS (
  SELECT c.ta, c.tb, c.ts, s.side, CASE WHEN s.side = 0 THEN c.ta ELSE c.tb END AS tkr
  FROM cal c CROSS JOIN (VALUES (0), (1)) s(side)),
g2 AS (SELECT g.*, v.close FROM g LEFT JOIN v ON v.ticker = g.tkr AND v.ts = g.ts),
f AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ta, tb, side ORDER BY ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f FROM g2),
r AS (
  SELECT ta, tb, ts, side,
    CASE WHEN lag(f) OVER w <> 0 THEN f / lag(f) OVER w END - 1 AS r
  FROM f WINDOW w AS (PARTITION BY ta, tb, side ORDER BY ts)),
x AS (
  SELECT ta, tb, ts, max(r) FILTER (WHERE side = 0) AS xa, max(r) FILTER (WHERE side = 1) AS xb
  FROM r GROUP BY ta, tb, ts),
s AS (
  SELECT ta, tb, count(*) AS n, corr(xb, xa) AS c, var_samp(xa) AS va, var_samp(xb) AS vb
  FROM x WHERE xa IS NOT NULL AND xb IS NOT NULL GROUP BY ta, tb)
SELECT ta AS ticker_a, tb AS ticker_b, n AS overlap, round_even(c * 1e4, 0) / 1e4 + 0.0 AS correlation
FROM s WHERE n >= 60 AND va > 0 AND vb > 0
ORDER BY c DESC, ta, tb LIMIT 100
"""


# -- sketches ------------------------------------------------------------------

def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_volume_quantiles(clean(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_return_quantiles(enriched(spark, folder))


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_tickers(clean(spark, folder))


# -- lookup tables --------------------------------------------------------------

def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.ingest_status(clean(spark, folder), read_watchlists(spark, folder))


INGEST_STATUS_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}), cov AS ({quality.COVERAGE_SQL})
SELECT e.list_name, e.ticker, CASE WHEN cov.bars IS NULL THEN 'missing' ELSE 'loaded' END AS status,
  coalesce(cov.bars, 0) AS bars, cov.first_date, cov.last_date
FROM (SELECT DISTINCT list_name, upper(trim(ticker, ' ')) AS ticker FROM watchlists) e
LEFT JOIN cov USING (ticker)
"""


def listing_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.listing_mismatches(clean(spark, folder), read_listings(spark, folder))


LISTING_MISMATCHES_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
traded AS (SELECT ticker, count(*) AS n FROM bars GROUP BY ticker)
SELECT ticker, 'no_listing' AS issue, n AS bars FROM traded WHERE ticker NOT IN (SELECT ticker FROM listings)
UNION ALL
SELECT DISTINCT ticker, 'no_bars' AS issue, CAST(0 AS BIGINT) AS bars FROM listings
WHERE ticker NOT IN (SELECT ticker FROM traded)
"""


def venue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.venue_coverage(clean(spark, folder), read_exchanges(spark, folder))


VENUE_COVERAGE_SQL = f"""
WITH bars AS ({CLEAN_BARS_SQL}),
v AS (SELECT exchange_code, count(DISTINCT ticker) AS tickers, count(*) AS bars, min(ts) AS first_ts,
        max(ts) AS last_ts FROM bars GROUP BY exchange_code)
SELECT x.exchange_code, x.exchange_name, coalesce(v.tickers, 0) AS tickers, coalesce(v.bars, 0) AS bars,
  v.first_ts, v.last_ts
FROM exchanges x LEFT JOIN v USING (exchange_code)
"""


def sector_performance(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.sector_performance(summarized(spark, folder), read_listings(spark, folder))


SECTOR_PERFORMANCE_SQL = (
    _BASE_SQL
    + """
SELECT l.sector, count(*) AS tickers, avg(s.cumulative_return_percent) AS mean_return_percent,
  arg_min(s.ticker, (-s.cumulative_return_percent, s.ticker)) FILTER (WHERE s.cumulative_return_percent IS NOT NULL)
    AS best_ticker,
  arg_min(s.ticker, (s.cumulative_return_percent, s.ticker)) FILTER (WHERE s.cumulative_return_percent IS NOT NULL)
    AS worst_ticker
FROM summary s JOIN listings l ON l.ticker = s.ticker
GROUP BY l.sector
"""
)


def watchlist_performance(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.watchlist_performance(summarized(spark, folder), read_watchlists(spark, folder))


WATCHLIST_PERFORMANCE_SQL = (
    _BASE_SQL
    + f"""
SELECT e.list_name,
  count(*) FILTER (WHERE s.ticker IS NOT NULL) AS members,
  count(*) FILTER (WHERE s.ticker IS NULL) AS missing,
  avg(s.cumulative_return_percent) AS mean_return_percent,
  arg_min(e.ticker, (-s.cumulative_return_percent, e.ticker)) FILTER (WHERE s.cumulative_return_percent IS NOT NULL)
    AS best_ticker,
  arg_min(e.ticker, (s.cumulative_return_percent, e.ticker)) FILTER (WHERE s.cumulative_return_percent IS NOT NULL)
    AS worst_ticker
FROM (SELECT DISTINCT list_name, upper(trim(ticker, ' ')) AS ticker FROM watchlists) e
LEFT JOIN summary s ON s.ticker = e.ticker
GROUP BY e.list_name
"""
)


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.batch_reconciliation(read_bar_feed(spark, folder), read_fetch_runs(spark, folder))


BATCH_RECONCILIATION_SQL = f"""
WITH p AS ({cleaning.PARSED_FEED_SQL}),
v AS (SELECT seq, batch_id, seq > min(seq) OVER (PARTITION BY upper(trim(ticker, ' ')), ts_utc) AS sup
      FROM p WHERE ts_utc IS NOT NULL),
b AS (
  SELECT batch_id, count(*) AS rows_landed, count(DISTINCT seq) AS distinct_records,
    count(DISTINCT seq) FILTER (WHERE ts_utc IS NULL) AS quarantined
  FROM p GROUP BY batch_id),
s AS (SELECT batch_id, count(DISTINCT seq) FILTER (WHERE sup) AS superseded FROM v GROUP BY batch_id)
SELECT r.run_id, r.status, r.rows_claimed, coalesce(b.rows_landed, 0) AS rows_landed,
  coalesce(b.distinct_records, 0) AS distinct_records, coalesce(b.quarantined, 0) AS quarantined,
  coalesce(s.superseded, 0) AS superseded, coalesce(b.rows_landed, 0) >= r.rows_claimed AS complete
FROM fetch_runs r LEFT JOIN b ON b.batch_id = r.run_id LEFT JOIN s ON s.batch_id = r.run_id
"""


# -- whole runs and stored tables -------------------------------------------------

def daily_bar_etl(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The daily run with its defaults (all tickers, 6 months); returns the run report."""
    out_dir = out_dir or work_dir(spark, "daily-run")
    return daily_etl.daily_bar_etl(spark, folder, out_dir)


def audit_trail(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Audit rows appended by a daily run (the run's own rows)."""
    out_dir = out_dir or work_dir(spark, "daily-run")
    report = daily_etl.daily_bar_etl(spark, folder, out_dir, run_label=None)
    label = daily_etl.latest_completed_run(spark, out_dir)
    report.count()
    return daily_etl.audit_trail(spark, out_dir, label)


def reload_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily job, then read its outputs back and register them as views."""
    out_dir = out_dir or work_dir(spark, "daily-run")
    daily_etl.daily_bar_etl(spark, folder, out_dir)
    return daily_etl.register_views(spark, out_dir)


def incremental_bar_upsert(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Merge every landing batch into a stored clean-bars table, in two runs.

    The first run stops halfway through the run ids; the second resumes after
    its commit. The result equals the clean bars of the whole feed.
    """
    store_root = store_root or work_dir(spark, "bar-store")
    ids = [r.run_id for r in read_fetch_runs(spark, folder).select("run_id").orderBy("run_id").collect()]
    if ids:
        bar_store.incremental_bar_upsert(spark, folder, store_root, upto_run_id=ids[len(ids) // 2])
    return bar_store.incremental_bar_upsert(spark, folder, store_root)
