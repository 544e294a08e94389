"""What prices did after the trend and RSI signals, against what they do after any bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.signals import RSI_NEUTRAL, rsi_signal_label, trend_label

HORIZONS = (7, 30)
ALL_BARS = "All bars"


def signal_backtest(enriched: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per signal and horizon (in bars), how many signals there were and how the price changed after them.

    A trend signal is a crossing of the two averages. An RSI signal is a bar that turns
    overbought or oversold. Every bar is an event of ``All bars``. Signals and
    outcomes are windows over one exchange by ticker. Only the sums of each task leave it.
    """
    by_time = Window.partitionBy("ticker").orderBy("ts")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    sided = F.when(F.col("ma_7") != F.col("ma_30"), trend_label(F.col("ma_7"), F.col("ma_30")))
    labelled = enriched.select(
        "ticker",
        "ts",
        sided.alias("trend"),
        rsi_signal_label(F.col("rsi_14")).alias("rsi"),
        F.last("close", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("carried"),
    )
    crossed = F.col("trend") != F.last("trend", ignorenulls=True).over(earlier)
    turned = (F.col("rsi") != RSI_NEUTRAL) & (F.col("rsi") != F.lag("rsi", 1, RSI_NEUTRAL).over(by_time))
    outcomes = [
        F.struct(
            F.lit(bars).alias("horizon"),
            ((F.try_divide(F.lead("carried", bars).over(by_time), F.col("carried")) - 1) * 100).alias("change"),
        )
        for bars in horizons
    ]
    signals = F.array_compact(F.array(F.lit(ALL_BARS), F.when(crossed, F.col("trend")), F.when(turned, F.col("rsi"))))
    events = labelled.select(signals.alias("signals"), F.array(*outcomes).alias("outcomes"))
    single = events.select(F.explode("signals").alias("signal"), "outcomes").select("signal", F.inline("outcomes"))
    return single.groupBy("signal", "horizon").agg(
        F.count("*").alias("events"),
        F.count("change").alias("measured"),
        F.avg("change").alias("mean_return_percent"),
        F.avg((F.col("change") > 0).cast("double")).alias("up_share"),
    )


# DuckDB statement over enriched bars in a CTE named ``enriched``; {crossovers} is the statement of the crossings.
SIGNAL_BACKTEST_TEMPLATE_SQL = """
SELECT signal, horizon, count(*) AS events, count(change) AS measured, avg(change) AS mean_return_percent,
  avg(CASE WHEN change IS NOT NULL THEN CASE WHEN change > 0 THEN 1.0 ELSE 0.0 END END) AS up_share
FROM (
  SELECT e.signal, h.horizon,
    (CASE WHEN h.horizon = 7 THEN o.f7 ELSE o.f30 END / nullif(o.f, 0) - 1) * 100 AS change
  FROM (
    SELECT ticker, ts, trend_signal AS signal FROM ({crossovers})
    UNION ALL
    SELECT ticker, ts, label FROM (
      SELECT ticker, ts, label, lag(label, 1, 'Neutral') OVER (PARTITION BY ticker ORDER BY ts) AS before
      FROM (SELECT ticker, ts, CASE WHEN rsi_14 > 70 THEN 'Overbought - Possible Sell Signal'
              WHEN rsi_14 < 30 THEN 'Oversold - Possible Buy Signal' ELSE 'Neutral' END AS label FROM enriched))
    WHERE label <> 'Neutral' AND label <> before
    UNION ALL
    SELECT ticker, ts, 'All bars' FROM enriched) e
  JOIN (
    SELECT ticker, ts, f, lead(f, 7) OVER w AS f7, lead(f, 30) OVER w AS f30
    FROM (SELECT ticker, ts, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts) AS f FROM enriched)
    WINDOW w AS (PARTITION BY ticker ORDER BY ts)) o ON o.ticker = e.ticker AND o.ts = e.ts
  CROSS JOIN (VALUES (7), (30)) h(horizon))
GROUP BY signal, horizon
"""
