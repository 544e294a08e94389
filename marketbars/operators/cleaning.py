"""Ingestion: normalise the landed feed and keep the first delivery of each bar.

The feed repeats rows (exact copies share ``seq``), re-delivers bars later
under a larger ``seq``, mixes local and UTC bar times, pads and lower-cases
tickers, and writes NaN for missing prices. ``clean_bars`` turns it into one
row per ``(ticker, ts)``; rows whose bar time cannot be read go to
``quarantine_bar_rows`` instead.

Any record may be repeated any number of times, so copies are collapsed
first, in a partial aggregation keyed by the record (its ``seq`` and text
columns): each task reduces its own copies before the exchange, which hashes
on a per-record key and so cannot skew. Bar times are parsed after that
exchange, in parallel. What is left is bounded by the deliveries of each
bar, and a window hashed on ticker and ordered by ``(ts, seq)`` keeps the
first delivery of each instant; it sorts on ``(ticker, ts, seq)``, exactly the distribution and
order the indicator windows need next, so the indicators add no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.bar_time import bar_time_reason, elapsed_micros, parse_bar_time
from marketbars.functions.numeric import nan_to_null
from marketbars.sources.tables import CLEAN_BAR_COLUMNS

MICROS_PER_HOUR = 3_600_000_000
PRICE_COLUMNS = ("open", "high", "low", "close")


def normalize_ticker(col):
    """Delivered symbol without leading or trailing ASCII spaces, upper-cased."""
    return F.upper(F.trim(col))


def with_bar_instant(feed: DataFrame) -> DataFrame:
    """Add ``ts`` (UTC, no zone; null when the bar time is invalid)."""
    return feed.withColumn("ts", parse_bar_time(F.col("bar_time")))


def _normalized(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Feed columns with the ticker and the prices normalised; bar time still raw."""
    return feed.select(
        normalize_ticker(F.col("ticker")).alias("ticker"),
        "bar_time",
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "volume",
        "dividends",
        "stock_splits",
        "exchange_code",
        "seq",
        "batch_id",
        *extra,
    )


def collapse_copies(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per record: repeated deliveries of one ``seq`` collapse to one.

    Copies of a record are identical in every column, so grouping by the
    record's ``seq`` with its text columns and taking the first of the others
    merges them exactly. The aggregation is partial and hash-based: every task
    first reduces its own rows, so a record delivered any number of times
    leaves a task as one row, and the exchange after it hashes on a key that
    is unique per record, which cannot skew. Bar times are parsed after it.
    """
    rows = _normalized(feed, extra)
    keys = ["seq", "ticker", "bar_time", "exchange_code"]
    others = [c for c in rows.columns if c not in keys]
    reduced = rows.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others])
    return reduced.select(*rows.columns)


def delivered_rows(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every delivery with a readable bar time, copies included, ticker and prices normalised."""
    return with_bar_instant(_normalized(feed, extra)).where(F.col("ts").isNotNull())


def valid_feed_rows(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct deliveries with a readable bar time, ticker and prices normalised."""
    rows = collapse_copies(feed, extra).withColumn("ts", parse_bar_time(F.col("bar_time")))
    return rows.where(F.col("ts").isNotNull()).select(
        "ticker", "ts", *PRICE_COLUMNS, "volume", "dividends", "stock_splits",
        "exchange_code", "seq", "batch_id", *extra,
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Keep the smallest-``seq`` row of every ``(ticker, ts)``.

    Exact copies share ``seq`` and are identical, so whichever copy survives
    is the same record.
    """
    w = Window.partitionBy("ticker").orderBy("ts", "seq")
    prev_ts = F.lag("ts").over(w)
    return (
        rows.withColumn("_starts_bar", prev_ts.isNull() | (prev_ts != F.col("ts")))
        .where("_starts_bar")
        .drop("_starts_bar")
    )


def clean_bars(feed: DataFrame, extra: Sequence[str] = (), only: Column | None = None) -> DataFrame:
    """One row per ``(ticker, ts)``: the first-arriving valid delivery.

    ``extra`` names feed columns to carry along (``received_at`` for the
    latency report). ``only`` is a condition on ``ticker`` and ``ts`` that
    restricts the bars before the first arrivals are sought; both make up a
    bar's key, so the result is the same as that of a later filter, without
    sorting the bars it drops. Running the job on its own output changes nothing.

    Copies are collapsed first (``collapse_copies``). The distinct records
    left are bounded by the deliveries of each trading day, so they are then
    hashed on ticker: one window ordered by ``(ts, seq)`` keeps the first delivery of
    each instant (a bar re-sent under the other time form has the same
    ``ts``), and every indicator window downstream reuses that partitioning
    and sort.
    """
    rows = valid_feed_rows(feed, extra)
    return first_arrivals(rows if only is None else rows.where(only)).select(*CLEAN_BAR_COLUMNS, *extra)


def quarantine_bar_rows(feed: DataFrame) -> DataFrame:
    """Feed records whose bar time is missing or unreadable, once per ``seq``."""
    bad = with_bar_instant(feed).where(F.col("ts").isNull())
    return bad.select(
        "seq",
        "batch_id",
        "ticker",
        "bar_time",
        bar_time_reason(F.col("bar_time")).alias("reason"),
    ).dropDuplicates(["seq"])


def normalize_timestamps(feed: DataFrame) -> DataFrame:
    """Each valid delivery's raw bar time and its UTC instant, once per ``seq``."""
    records = feed.select("seq", "bar_time").dropDuplicates(["seq"])
    parsed = records.withColumn("ts", parse_bar_time(F.col("bar_time")))
    return parsed.where(F.col("ts").isNotNull())


def readable_bars(feed: DataFrame) -> DataFrame:
    """Normalised ``ticker`` and ``ts`` of every valid delivery, copies included: enough to tell who has bars."""
    return with_bar_instant(feed).where(F.col("ts").isNotNull()).select(normalize_ticker(F.col("ticker")).alias("ticker"), "ts")


def duplicate_bar_conflicts(feed: DataFrame) -> DataFrame:
    """Bars delivered under two or more ``seq``: copies, kept seq, disagreement.

    Repeats of one ``seq`` collapse in a partial aggregation before any
    shuffle; the distinct records left are grouped by bar. Two records
    disagree when the smallest and largest value tuples differ; tuple
    comparison treats two nulls as equal.
    """
    value_columns = (*PRICE_COLUMNS, "volume")
    rows = _normalized(feed)
    records = rows.groupBy("seq", "ticker", "bar_time").agg(*[F.first(c).alias(c) for c in value_columns])
    parsed = (
        records.withColumn("ts", parse_bar_time(F.col("bar_time")))
        .where(F.col("ts").isNotNull())
        .withColumn("v", F.struct(*[F.col(c) for c in value_columns]))
    )
    grouped = parsed.groupBy("ticker", "ts").agg(
        F.count("*").alias("copies"),
        F.min("seq").alias("kept_seq"),
        F.min("v").alias("_lo"),
        F.max("v").alias("_hi"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "ticker",
        "ts",
        "copies",
        "kept_seq",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_differ"),
    )


def latest_bar_date(feed: DataFrame):
    """UTC date of the latest valid bar time, straight from the feed.

    The latest instant is the same before and after deduplication, so this is
    one partial aggregate over the scan, with no exchange.
    """
    row = with_bar_instant(feed).agg(F.to_date(F.max("ts")).alias("d")).first()
    return row.d if row else None


def late_bars(feed: DataFrame, hours: int = 48) -> DataFrame:
    """Clean bars whose kept delivery landed more than ``hours`` after the bar."""
    bars = clean_bars(feed, extra=("received_at",))
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(hours=F.lit(hours))
    return bars.where(late).select(
        "ticker",
        "ts",
        "seq",
        "batch_id",
        "received_at",
        F.floor(elapsed_micros(F.col("ts"), F.col("received_at")) / MICROS_PER_HOUR).cast("long").alias("delay_hours"),
    )


# DuckDB statement of the same cleaning rules, used to test the Spark plan.
PARSED_FEED_SQL = r"""
SELECT *,
  CASE WHEN regexp_full_match(bar_time,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
        AND TRY_CAST(substr(bar_time, 18, 2) AS INT) < 60
        AND (substr(bar_time, 20) = 'Z'
             OR (TRY_CAST(substr(bar_time, 24, 2) AS INT) < 60
                 AND TRY_CAST(substr(bar_time, 21, 2) AS INT) * 60
                     + TRY_CAST(substr(bar_time, 24, 2) AS INT) <= 1080))
       THEN try_strptime(substr(bar_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
            - to_minutes(CASE WHEN substr(bar_time, 20) = 'Z' THEN 0
                              WHEN substr(bar_time, 20, 1) = '-'
                                THEN -(TRY_CAST(substr(bar_time, 21, 2) AS INT) * 60
                                       + TRY_CAST(substr(bar_time, 24, 2) AS INT))
                              ELSE TRY_CAST(substr(bar_time, 21, 2) AS INT) * 60
                                   + TRY_CAST(substr(bar_time, 24, 2) AS INT) END)
  END AS ts_utc
FROM bar_feed
"""

VALID_FEED_SQL = f"""
SELECT upper(trim(ticker, ' ')) AS ticker, ts_utc AS ts,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  volume, dividends, stock_splits, exchange_code, seq, batch_id, received_at
FROM ({PARSED_FEED_SQL}) p
WHERE ts_utc IS NOT NULL
"""

CLEAN_BARS_WITH_RECEIPT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY seq) AS rn
  FROM ({VALID_FEED_SQL}) v
) WHERE rn = 1
"""

CLEAN_BARS_SQL = f"""
SELECT ticker, ts, open, high, low, close, volume, dividends, stock_splits,
       exchange_code, seq, batch_id
FROM ({CLEAN_BARS_WITH_RECEIPT_SQL}) c
"""

QUARANTINE_BAR_ROWS_SQL = f"""
SELECT DISTINCT seq, batch_id, ticker, bar_time,
  CASE WHEN bar_time IS NULL OR trim(bar_time, ' ') = '' THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM ({PARSED_FEED_SQL}) p
WHERE ts_utc IS NULL
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT DISTINCT seq, bar_time, ts_utc AS ts FROM ({PARSED_FEED_SQL}) p WHERE ts_utc IS NOT NULL
"""

DUPLICATE_BAR_CONFLICTS_SQL = f"""
WITH per_seq AS (
  SELECT DISTINCT ticker, ts, seq, open, high, low, close, volume FROM ({VALID_FEED_SQL}) v
)
SELECT ticker, ts, count(DISTINCT seq) AS copies, min(seq) AS kept_seq,
  count(DISTINCT (open, high, low, close, volume)) > 1 AS values_differ
FROM per_seq
GROUP BY ticker, ts
HAVING count(DISTINCT seq) >= 2
"""

LATE_BARS_SQL = f"""
SELECT ticker, ts, seq, batch_id, received_at,
  (epoch_us(received_at) - epoch_us(ts)) // 3600000000 AS delay_hours
FROM ({CLEAN_BARS_WITH_RECEIPT_SQL}) c
WHERE received_at > ts + INTERVAL 48 HOUR
"""
