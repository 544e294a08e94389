"""Every version of a bar that the vendor delivered, in the order in which they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import nan_to_null
from marketbars.operators.cleaning import PRICE_COLUMNS, delivered_rows

BAR_VALUES = (*PRICE_COLUMNS, "volume", "dividends", "stock_splits")


def bar_versions(feed: DataFrame) -> DataFrame:
    """One row per version of each bar; a delivery that repeats the values before it makes none.

    ``next_seq`` is the arrival that replaced the version, null for the latest.
    What was known when arrival N came in is thus ``seq <= N`` with
    ``next_seq`` null or above N. Windows are keyed by the single bar, so a
    ticker with many bars is spread over all tasks. Rows are sent once:
    a bar's deliveries meet in one task, which drops copies as they come in.
    """
    rows = delivered_rows(feed, extra=("received_at",)).select("ticker", "ts", "seq", "received_at", *BAR_VALUES).repartition("ticker", "ts")
    rows = rows.groupBy("ticker", "ts", "seq").agg(*[F.first(c).alias(c) for c in ("received_at", *BAR_VALUES)])
    rows = rows.withColumns({c: nan_to_null(F.col(c)) for c in ("dividends", "stock_splits")})
    arrivals = Window.partitionBy("ticker", "ts").orderBy("seq")
    values = F.struct(*BAR_VALUES)
    changed = rows.withColumn("_changed", ~F.lag(values).over(arrivals).eqNullSafe(values)).where("_changed")
    return changed.select(
        "ticker",
        "ts",
        F.row_number().over(arrivals).cast("bigint").alias("version"),
        "seq",
        F.lead("seq").over(arrivals).alias("next_seq"),
        "received_at",
        *BAR_VALUES,
    )


# DuckDB statement over the valid deliveries in a CTE named ``deliveries``.
BAR_VERSIONS_SQL = """
, arrived AS (
  SELECT DISTINCT ticker, ts, seq, received_at, open, high, low, close, volume,
    CASE WHEN NOT isnan(dividends) THEN dividends END AS dividends,
    CASE WHEN NOT isnan(stock_splits) THEN stock_splits END AS stock_splits
  FROM deliveries),
compared AS (
  SELECT *, lag(seq) OVER w IS NULL
    OR lag(open) OVER w IS DISTINCT FROM open OR lag(high) OVER w IS DISTINCT FROM high
    OR lag(low) OVER w IS DISTINCT FROM low OR lag(close) OVER w IS DISTINCT FROM close
    OR lag(volume) OVER w IS DISTINCT FROM volume OR lag(dividends) OVER w IS DISTINCT FROM dividends
    OR lag(stock_splits) OVER w IS DISTINCT FROM stock_splits AS changed
  FROM arrived WINDOW w AS (PARTITION BY ticker, ts ORDER BY seq))
SELECT ticker, ts, row_number() OVER v AS version, seq, lead(seq) OVER v AS next_seq, received_at,
  open, high, low, close, volume, dividends, stock_splits
FROM compared WHERE changed WINDOW v AS (PARTITION BY ticker, ts ORDER BY seq)
"""
