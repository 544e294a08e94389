"""Each venue's trading days, who missed them, and what to fetch again.

A day counts as a trading day of a venue if any of its tickers has a bar. The
days are numbered per venue. Between two bars of a ticker lie exactly the days
that it missed, so they come from the gap between two numbers; no ticker is
ever paired with the whole calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.selection import guarded_broadcast

VENUE = "exchange_code"
# Venues times trading days: 100 venues over 25 years stay below this.
MAX_BROADCAST_DAYS = 1_000_000
REQUIRED_VALUES = ("open", "high", "low", "close", "volume")


def trading_calendar(bars: DataFrame) -> DataFrame:
    """The trading days of every venue, numbered in order."""
    day = F.row_number().over(Window.partitionBy(VENUE).orderBy("ts"))
    return bars.select(VENUE, "ts").distinct().withColumn("day", day)


def expected_days(bars: DataFrame, calendar: DataFrame, *state: Column) -> DataFrame:
    """A row for each ticker, venue and trading day from the ticker's first bar there to its last.

    Has ``traded``, and the columns in ``state`` of the bar, null on missed days.
    """
    placed = bars.select("ticker", VENUE, "ts", *state).join(guarded_broadcast(calendar, MAX_BROADCAST_DAYS), [VENUE, "ts"])
    following = F.lead("day", 1).over(Window.partitionBy("ticker", VENUE).orderBy("day"))
    until = F.coalesce(following - 1, F.col("day"))
    days = placed.withColumn("until", until).withColumn("expected", F.explode(F.sequence("day", "until")))
    traded = F.col("expected") == F.col("day")
    carried = [c for c in placed.columns if c not in ("ticker", VENUE, "ts", "day")]
    return days.select(
        "ticker", VENUE, F.col("expected").alias("day"), traded.alias("traded"), *(F.when(traded, F.col(c)).alias(c) for c in carried)
    )


def venue_session_calendar(bars: DataFrame) -> DataFrame:
    """Per venue and trading day, how many tickers should have traded, how many did, and which didn't."""
    calendar = trading_calendar(bars)
    missed = F.collect_list(F.when(~F.col("traded"), F.col("ticker")))
    days = expected_days(bars, calendar).groupBy(VENUE, "day").agg(
        F.count("*").alias("tickers_expected"),
        F.count_if("traded").alias("tickers_traded"),
        F.sort_array(missed).alias("missing_tickers"),
    )
    return days.join(guarded_broadcast(calendar, MAX_BROADCAST_DAYS), [VENUE, "day"]).select(
        VENUE, "ts", "tickers_expected", "tickers_traded", "missing_tickers"
    )


def refetch_ranges(bars: DataFrame) -> DataFrame:
    """Per ticker, each unbroken stretch of trading days with a missing or a faulty bar.

    A bar is faulty if a price or the volume is missing, open or close is not
    above 0, or the volume is 0.
    """
    incomplete = F.greatest(*(F.col(c).isNull() for c in REQUIRED_VALUES))
    worthless = (F.col("open") <= 0) | (F.col("close") <= 0) | (F.col("volume") == 0)
    calendar = trading_calendar(bars)
    days = expected_days(bars, calendar, (incomplete | F.coalesce(worthless, F.lit(False))).alias("faulty"))
    bad = days.where(~F.col("traded") | F.col("faulty"))
    # Days in a row keep the same distance to their own number among the bad days.
    stretch = F.col("day") - F.row_number().over(Window.partitionBy("ticker", VENUE).orderBy("day"))
    ranges = bad.withColumn("stretch", stretch).groupBy("ticker", VENUE, "stretch").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count_if(~F.col("traded")).alias("missing"), F.count_if("faulty").alias("faulty")
    )
    first, last = (guarded_broadcast(calendar.select(VENUE, F.col("ts").alias(f"{end}_ts"), F.col("day").alias(end)), MAX_BROADCAST_DAYS) for end in ("first", "last"))
    return ranges.join(first, [VENUE, "first"]).join(last, [VENUE, "last"]).select(
        "ticker", VENUE, "first_ts", "last_ts", "missing", "faulty"
    )


# DuckDB statements over clean bars in a CTE named ``bars``.
EXPECTED_DAYS_SQL = """
SELECT s.ticker, c.exchange_code, c.ts, c.day, b.ticker IS NOT NULL AS traded,
  b.ticker IS NOT NULL AND (b.open IS NULL OR b.high IS NULL OR b.low IS NULL OR b.close IS NULL OR b.volume IS NULL
    OR b.open <= 0 OR b.close <= 0 OR b.volume = 0) AS faulty
FROM (SELECT ticker, exchange_code, min(ts) AS first_ts, max(ts) AS last_ts FROM bars GROUP BY ALL) s
JOIN (SELECT exchange_code, ts, row_number() OVER (PARTITION BY exchange_code ORDER BY ts) AS day
      FROM (SELECT DISTINCT exchange_code, ts FROM bars)) c
  ON c.exchange_code = s.exchange_code AND c.ts BETWEEN s.first_ts AND s.last_ts
LEFT JOIN bars b ON b.ticker = s.ticker AND b.exchange_code = s.exchange_code AND b.ts = c.ts
"""

VENUE_SESSION_CALENDAR_SQL = f"""
SELECT exchange_code, ts, count(*) AS tickers_expected, count(*) FILTER (WHERE traded) AS tickers_traded,
  coalesce(list(ticker ORDER BY ticker) FILTER (WHERE NOT traded), []) AS missing_tickers
FROM ({EXPECTED_DAYS_SQL}) GROUP BY exchange_code, ts
"""

REFETCH_RANGES_SQL = f"""
SELECT ticker, exchange_code, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE NOT traded) AS missing,
  count(*) FILTER (WHERE faulty) AS faulty
FROM (SELECT *, day - row_number() OVER (PARTITION BY ticker, exchange_code ORDER BY day) AS stretch
      FROM ({EXPECTED_DAYS_SQL}) WHERE NOT traded OR faulty)
GROUP BY ticker, exchange_code, stretch
"""
