"""The deepest fall of each ticker from a running peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import round_half_even


def drawdown_summary(bars: DataFrame) -> DataFrame:
    """Per ticker, its deepest fall in percent, and the dates of the peak before it and of its lowest point.

    Closes that are missing or not above 0 are faults; the last good one is
    carried over them. All windows run over one exchange by ticker, and each
    bar knows its peak and when that was reached, so one aggregate finds the
    fall. The earliest of equally deep falls counts.
    """
    by_time = Window.partitionBy("ticker").orderBy("ts")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    good = F.when(F.col("close") > 0, F.col("close"))
    price = bars.select("ticker", "ts", F.last(good, ignorenulls=True).over(so_far).alias("price"))
    peak = price.withColumn("peak", F.max("price").over(so_far))
    before = F.lag("peak").over(by_time)
    risen = peak.withColumn("risen_at", F.when(before.isNull() | (F.col("peak") > before), F.col("ts")))
    dated = risen.withColumn("peak_at", F.last(F.when(F.col("peak").isNotNull(), F.col("risen_at")), ignorenulls=True).over(so_far))
    fall = F.struct((F.col("price") / F.col("peak")).alias("left"), F.col("ts").alias("at"), "peak_at")
    deepest = dated.groupBy("ticker").agg(F.min(F.when(F.col("price").isNotNull(), fall)).alias("deepest"))
    return deepest.select(
        "ticker",
        round_half_even((F.col("deepest.left") - 1) * 100, 4).alias("max_drawdown_percent"),
        F.to_date("deepest.peak_at").alias("peak_date"),
        F.to_date("deepest.at").alias("trough_date"),
    )


# DuckDB statement over clean bars in a CTE named ``bars``.
DRAWDOWN_SQL = """
SELECT t.ticker, round_even((d.f / d.peak - 1) * 100 * 1e4, 0) / 1e4 + 0.0 AS max_drawdown_percent,
  (SELECT CAST(min(p.ts) AS DATE) FROM priced p WHERE p.ticker = d.ticker AND p.f = d.peak) AS peak_date,
  CAST(d.ts AS DATE) AS trough_date
FROM (SELECT DISTINCT ticker FROM bars) t
LEFT JOIN (
  SELECT * FROM (SELECT *, max(f) OVER (PARTITION BY ticker ORDER BY ts) AS peak FROM priced) x
  WHERE f IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY f / peak, ts) = 1) d ON d.ticker = t.ticker
"""

PRICED_SQL = """
SELECT ticker, ts, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts) AS f FROM bars
"""
