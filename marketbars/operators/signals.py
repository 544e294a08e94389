"""Analytic views over the summary and the enriched bars: rankings, labels, movers.

Labels are searched ``CASE`` chains; a null input falls through to the last
branch. Global top-k views use ``orderBy(...).limit(k)``, which Spark plans as
a per-partition top-k merged on the driver (``TakeOrderedAndProject``), so no
full sort of the bars happens. Per-ticker top-k uses ``row_number`` with a
``<= k`` filter, planned with a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import RETURN_DECIMAL, round_half_up
from marketbars.functions.ordering import ordered

# Labels of the analytic views, as they appear in the output.
RISK_LOW_HIGH = "Low Risk / High Return"
RISK_HIGH_HIGH = "High Risk / High Return"
RISK_LOW_LOW = "Low Risk / Low Return"
RISK_HIGH_LOW = "High Risk / Low Return"
RSI_OVERBOUGHT = "Overbought - Possible Sell Signal"
RSI_OVERSOLD = "Oversold - Possible Buy Signal"
RSI_NEUTRAL = "Neutral"
TREND_BULLISH = "Bullish (MA7 > MA30)"
TREND_BEARISH = "Bearish (MA7 < MA30)"
TREND_NEUTRAL = "Neutral"

MOVER_COLUMNS = ("ticker", "ts", "daily_return_percent", "close", "volume")


def performance_ranking(summary: DataFrame) -> DataFrame:
    """Tickers by cumulative return, best first, nulls last, ties by ticker."""
    out = summary.select(
        "ticker",
        "start_price",
        "end_price",
        "cumulative_return_percent",
        "volatility_30d_percent",
        "rsi_14",
        "trading_days",
    )
    return ordered(out, F.col("cumulative_return_percent").desc_nulls_last(), "ticker")


def risk_return(summary: DataFrame, vol_threshold: float = 20.0) -> DataFrame:
    """Return over volatility (2 places, half up) and a four-way risk category."""
    r = F.col("cumulative_return_percent")
    v = F.col("volatility_30d_percent")
    category = (
        F.when((r > 0) & (v < vol_threshold), RISK_LOW_HIGH)
        .when((r > 0) & (v >= vol_threshold), RISK_HIGH_HIGH)
        .when((r <= 0) & (v < vol_threshold), RISK_LOW_LOW)
        .otherwise(RISK_HIGH_LOW)
    )
    out = summary.select(
        "ticker",
        r.alias("cumulative_return_percent"),
        v.alias("volatility_30d_percent"),
        round_half_up(F.try_divide(r, v), 2).alias("sharpe_proxy"),
        category.alias("risk_category"),
    )
    return ordered(out, F.col("sharpe_proxy").desc_nulls_last(), "ticker")


def rsi_signal_label(rsi_col, high: float = 70.0, low: float = 30.0):
    return F.when(rsi_col > high, RSI_OVERBOUGHT).when(rsi_col < low, RSI_OVERSOLD).otherwise(RSI_NEUTRAL)


def rsi_signals(summary: DataFrame) -> DataFrame:
    """Each ticker labelled overbought, oversold or neutral from its latest RSI."""
    out = summary.select(
        "ticker",
        "rsi_14",
        "cumulative_return_percent",
        rsi_signal_label(F.col("rsi_14")).alias("rsi_signal"),
    )
    return ordered(out, F.col("rsi_14").desc_nulls_last(), "ticker")


def liquidity_ranking(summary: DataFrame) -> DataFrame:
    """Tickers by average daily volume, also in millions (2 places, half up)."""
    out = summary.select(
        "ticker",
        "avg_volume",
        "trading_days",
        round_half_up(F.col("avg_volume") / F.lit(1e6), 2).alias("avg_volume_millions"),
    )
    return ordered(out, F.col("avg_volume").desc_nulls_last(), "ticker")


def _mover_order():
    return [F.abs(F.col("daily_return_percent")).desc_nulls_last(), F.col("ticker"), F.col("ts")]


def top_movers(enriched: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` bars with the largest absolute daily return; null returns last."""
    return enriched.select(*MOVER_COLUMNS).orderBy(*_mover_order()).limit(k)


def top_mover(enriched: DataFrame) -> DataFrame:
    """The single largest daily move (no row without bars)."""
    return top_movers(enriched, 1)


def top_movers_direction(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest moves marked 'Gain' (return > 0) or 'Loss' (anything else)."""
    movers = top_movers(enriched, k)
    return movers.select(
        "ticker",
        F.col("ts").alias("date"),
        "daily_return_percent",
        "close",
        "volume",
        F.when(F.col("daily_return_percent") > 0, "Gain").otherwise("Loss").alias("direction"),
    ).orderBy(F.abs(F.col("daily_return_percent")).desc_nulls_last(), "ticker", "date")


def top_movers_per_ticker(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Per ticker, its ``k`` largest absolute daily moves, ranked from 1."""
    w = Window.partitionBy("ticker").orderBy(
        F.abs(F.col("daily_return_percent")).desc_nulls_last(), F.col("ts")
    )
    ranked = enriched.withColumn("move_rank", F.row_number().over(w))
    return ranked.where(F.col("move_rank") <= k).select(
        "ticker", "move_rank", "ts", "daily_return_percent", "close", "volume"
    )


def trend_label(short, long):
    return F.when(short > long, TREND_BULLISH).when(short < long, TREND_BEARISH).otherwise(TREND_NEUTRAL)


def trend_signals(enriched: DataFrame, k: int = 30) -> DataFrame:
    """Per ticker, the latest ``k`` bars having both averages, labelled by trend."""
    both = enriched.where(F.col("ma_7").isNotNull() & F.col("ma_30").isNotNull())
    w = Window.partitionBy("ticker").orderBy(F.col("ts").desc())
    latest = both.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    latest = latest.select(
        "ticker",
        F.col("ts").alias("date"),
        "close",
        "ma_7",
        "ma_30",
        trend_label(F.col("ma_7"), F.col("ma_30")).alias("trend_signal"),
    )
    return ordered(latest, "ticker", F.col("date").desc())


def ma_crossovers(enriched: DataFrame) -> DataFrame:
    """Bars where the short average crosses the long one, with the new label.

    Only bars with two unequal averages take part; a bar is a crossing when
    its label differs from the previous such bar of the ticker.
    """
    sided = enriched.where(
        F.col("ma_7").isNotNull() & F.col("ma_30").isNotNull() & (F.col("ma_7") != F.col("ma_30"))
    ).withColumn("trend_signal", trend_label(F.col("ma_7"), F.col("ma_30")))
    w = Window.partitionBy("ticker").orderBy("ts")
    sided = sided.withColumn("_prev", F.lag("trend_signal").over(w))
    crossing = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("trend_signal"))
    return sided.where(crossing).select(
        "ticker", "ts", "close", "ma_7", "ma_30", "trend_signal"
    )


def monthly_returns(enriched: DataFrame) -> DataFrame:
    """Per ticker and month: summed daily returns, bar count, mean volume in millions."""
    ret = F.col("daily_return_percent")
    month_sum = F.sum(ret.cast(RETURN_DECIMAL)).cast("double")
    mean_volume = F.sum("volume").cast("double") / F.count("volume")
    out = enriched.groupBy("ticker", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        round_half_up(month_sum, 2).alias("monthly_return_percent"),
        F.count("*").alias("trading_days"),
        round_half_up(mean_volume / F.lit(1e6), 2).alias("avg_daily_volume_millions"),
    )
    return ordered(out, "ticker", "month")


def exchange_daily_breadth(enriched: DataFrame) -> DataFrame:
    """Per venue and bar time: advancers, decliners, unchanged, no return, ratio.

    A hot venue is handled by the partial aggregation before the shuffle:
    each task sends one row per (venue, ts) it holds, not its bars.
    """
    ret = F.col("daily_return_percent")
    out = enriched.groupBy("exchange_code", "ts").agg(
        F.count_if(ret > 0).alias("advancers"),
        F.count_if(ret < 0).alias("decliners"),
        F.count_if(ret == 0).alias("unchanged"),
        F.count_if(ret.isNull()).alias("no_return"),
        F.count("*").alias("bars"),
    )
    moved = F.col("advancers") + F.col("decliners")
    return out.withColumn("advance_ratio", F.try_divide(F.col("advancers").cast("double"), moved))


# DuckDB statements over ``summary`` (performance summary) or ``enriched``.
PERFORMANCE_RANKING_SQL = """
SELECT ticker, start_price, end_price, cumulative_return_percent, volatility_30d_percent, rsi_14, trading_days
FROM summary
"""

RISK_RETURN_SQL = """
SELECT ticker, cumulative_return_percent, volatility_30d_percent,
  round(cumulative_return_percent / NULLIF(volatility_30d_percent, 0) * 1e2, 0) / 1e2 + 0.0 AS sharpe_proxy,
  CASE WHEN cumulative_return_percent > 0 AND volatility_30d_percent < 20 THEN 'Low Risk / High Return'
       WHEN cumulative_return_percent > 0 AND volatility_30d_percent >= 20 THEN 'High Risk / High Return'
       WHEN cumulative_return_percent <= 0 AND volatility_30d_percent < 20 THEN 'Low Risk / Low Return'
       ELSE 'High Risk / Low Return' END AS risk_category
FROM summary
"""

RSI_SIGNALS_SQL = """
SELECT ticker, rsi_14, cumulative_return_percent,
  CASE WHEN rsi_14 > 70 THEN 'Overbought - Possible Sell Signal'
       WHEN rsi_14 < 30 THEN 'Oversold - Possible Buy Signal'
       ELSE 'Neutral' END AS rsi_signal
FROM summary
"""

LIQUIDITY_RANKING_SQL = """
SELECT ticker, avg_volume, trading_days, round(avg_volume / 1e6 * 1e2, 0) / 1e2 + 0.0 AS avg_volume_millions
FROM summary
"""

TOP_MOVERS_TEMPLATE_SQL = """
SELECT ticker, ts, daily_return_percent, close, volume FROM enriched
ORDER BY abs(daily_return_percent) DESC NULLS LAST, ticker, ts LIMIT {k}
"""

TOP_MOVERS_DIRECTION_SQL = f"""
SELECT ticker, ts AS date, daily_return_percent, close, volume,
  CASE WHEN daily_return_percent > 0 THEN 'Gain' ELSE 'Loss' END AS direction
FROM ({TOP_MOVERS_TEMPLATE_SQL.format(k=10)}) t
"""

TOP_MOVERS_PER_TICKER_SQL = """
SELECT ticker, CAST(move_rank AS INTEGER) AS move_rank, ts, daily_return_percent, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY abs(daily_return_percent) DESC NULLS LAST, ts) AS move_rank
  FROM enriched) r
WHERE move_rank <= 5
"""

TREND_SIGNALS_SQL = """
SELECT ticker, ts AS date, close, ma_7, ma_30,
  CASE WHEN ma_7 > ma_30 THEN 'Bullish (MA7 > MA30)' WHEN ma_7 < ma_30 THEN 'Bearish (MA7 < MA30)'
       ELSE 'Neutral' END AS trend_signal
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS rk
      FROM enriched WHERE ma_7 IS NOT NULL AND ma_30 IS NOT NULL) t
WHERE rk <= 30
"""

MA_CROSSOVERS_SQL = """
SELECT ticker, ts, close, ma_7, ma_30, trend_signal FROM (
  SELECT *, lag(trend_signal) OVER (PARTITION BY ticker ORDER BY ts) AS prev_signal FROM (
    SELECT *, CASE WHEN ma_7 > ma_30 THEN 'Bullish (MA7 > MA30)' ELSE 'Bearish (MA7 < MA30)' END AS trend_signal
    FROM enriched WHERE ma_7 IS NOT NULL AND ma_30 IS NOT NULL AND ma_7 <> ma_30) s) c
WHERE prev_signal IS NOT NULL AND prev_signal <> trend_signal
"""

MONTHLY_RETURNS_SQL = """
SELECT ticker, strftime(ts, '%Y-%m') AS month,
  round(sum(daily_return_percent::DECIMAL(28,4))::DOUBLE * 1e2, 0) / 1e2 + 0.0 AS monthly_return_percent,
  count(*) AS trading_days,
  round(sum(volume)::DOUBLE / count(volume) / 1e6 * 1e2, 0) / 1e2 + 0.0 AS avg_daily_volume_millions
FROM enriched GROUP BY ticker, month
"""

EXCHANGE_DAILY_BREADTH_SQL = """
SELECT exchange_code, ts,
  count(*) FILTER (WHERE daily_return_percent > 0) AS advancers,
  count(*) FILTER (WHERE daily_return_percent < 0) AS decliners,
  count(*) FILTER (WHERE daily_return_percent = 0) AS unchanged,
  count(*) FILTER (WHERE daily_return_percent IS NULL) AS no_return,
  count(*) AS bars,
  CASE WHEN count(*) FILTER (WHERE daily_return_percent <> 0) > 0 THEN
    (count(*) FILTER (WHERE daily_return_percent > 0))::DOUBLE
    / (count(*) FILTER (WHERE daily_return_percent <> 0)) END AS advance_ratio
FROM enriched GROUP BY exchange_code, ts
"""
