"""Per-bar indicators: returns, moving averages, volatility, RSI, trading range.

All indicators are window expressions over one specification, bars of a
series ordered by ``ts``. Spark evaluates every frame of that specification
in the window operators that follow one hash exchange on the series key, so
adding an indicator adds no shuffle. Frames count bars, not calendar days.

Rolling sums over the last N bars are differences of running sums,
``total(t) - total(t - N)``, which cost one step per bar where a sliding
frame would re-aggregate N rows per bar. Prices are summed in decimal and the
volatility uses integer sums of the 4-place returns, so every rolling sum is
exact: the value of a bar does not depend on summation order or on how the
input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import PRICE_DECIMAL, round_half_even

SERIES_KEY = ("ticker",)

# Default windows and constants of the indicator set.
SHORT_MA = 7
LONG_MA = 30
VOLATILITY_WINDOW = 30
RSI_WINDOW = 14
PERIODS_PER_YEAR = 252

INDICATOR_COLUMNS = (
    "daily_return_percent",
    "cumulative_return_percent",
    "ma_7",
    "ma_30",
    "volatility_30d_percent",
    "rsi_14",
    "trading_range",
)


def _series_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("ts")


def _running(keys: Sequence[str], end: int = 0):
    return _series_window(keys).rowsBetween(Window.unboundedPreceding, end)


def _percent_change(curr: Column, prev: Column) -> Column:
    """(curr / prev - 1) * 100; null when either is null or prev is 0."""
    return (F.try_divide(curr, prev) - F.lit(1.0)) * F.lit(100.0)


def _total(running_sum: Column) -> Column:
    """A running sum that is 0, not null, before the first non-null value."""
    return F.coalesce(running_sum, F.lit(0))


def _indicator_levels(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All indicators in four window levels over one partitioning and order.

    Each level is a single ``select`` whose window expressions depend only on
    the level before, so Spark plans one window operator per level (frames may
    differ within one operator) on top of one exchange and one sort. Rolling
    sums are differences of running sums, exact in decimal. Column pruning
    drops the expressions a caller does not select.
    """
    w = _series_window(keys)
    run = _running(keys)
    before = _running(keys, -1)
    price = F.col("close").cast(PRICE_DECIMAL)

    level1 = bars.select(
        "*",
        F.last("close", ignorenulls=True).over(run).alias("_f"),
        F.first("close", ignorenulls=True).over(run).alias("_c0"),
        F.count("close").over(before).alias("_known_before"),
        F.max(F.col("close") == 0).over(before).alias("_zero_before"),
        F.lag("close").over(w).alias("_pc"),
        _total(F.sum(price).over(run)).alias("_ps"),
        F.count("close").over(run).alias("_pn"),
    )
    d = price - F.col("_pc").cast(PRICE_DECIMAL)
    gain = F.when(d > 0, d).when(d.isNotNull(), F.lit(0))
    loss = F.when(d < 0, -d).when(d.isNotNull(), F.lit(0))
    level2 = level1.select(
        "*",
        F.lag("_f").over(w).alias("_pf"),
        *[F.lag(c, n, 0).over(w).alias(f"{c}{n}") for c in ("_ps", "_pn") for n in (SHORT_MA, LONG_MA)],
        _total(F.sum(gain).over(run)).alias("_sg"),
        _total(F.sum(loss).over(run)).alias("_sl"),
        F.count(d).over(run).alias("_nd"),
    )
    daily = round_half_even(_percent_change(F.col("_f"), F.col("_pf")), 4)
    k = F.rint(daily * F.lit(1e4)).cast("decimal(38,0)")
    level3 = level2.withColumn("daily_return_percent", daily).select(
        "*",
        *[F.lag(c, RSI_WINDOW, 0).over(w).alias(f"{c}_lag") for c in ("_sg", "_sl", "_nd")],
        _total(F.sum(k).over(run)).alias("_s1"),
        _total(F.sum(k * k).over(run)).alias("_s2"),
        F.count(k).over(run).alias("_nk"),
    )
    level4 = level3.select(
        "*", *[F.lag(c, VOLATILITY_WINDOW, 0).over(w).alias(f"{c}_lag") for c in ("_s1", "_s2", "_nk")]
    )

    def moving_average(size: int) -> Column:
        total = (F.col("_ps") - F.col(f"_ps{size}")).cast("double") / F.lit(float(size))
        return F.when(F.col("_pn") - F.col(f"_pn{size}") == size, round_half_even(total, 2))

    cumulative = round_half_even(_percent_change(F.col("_f"), F.col("_c0")), 4)
    zero_before = F.coalesce(F.col("_zero_before"), F.lit(False))
    s1 = F.col("_s1") - F.col("_s1_lag")
    s2 = F.col("_s2") - F.col("_s2_lag")
    n_vol = VOLATILITY_WINDOW
    numerator = (F.lit(n_vol).cast("decimal(38,0)") * s2 - s1 * s1).cast("double")
    vol = F.sqrt(numerator / F.lit(float(n_vol * (n_vol - 1)))) / F.lit(1e4) * F.sqrt(F.lit(float(PERIODS_PER_YEAR)))
    g = (F.col("_sg") - F.col("_sg_lag")).cast("double") / F.lit(float(RSI_WINDOW))
    lo = (F.col("_sl") - F.col("_sl_lag")).cast("double") / F.lit(float(RSI_WINDOW))
    rsi_value = F.when(lo == 0, F.when(g > 0, F.lit(100.0))).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)
    )
    return level4.select(
        *bars.columns,
        "daily_return_percent",
        F.when((F.col("_known_before") > 0) & ~zero_before & (F.col("_c0") != 0), cumulative).alias(
            "cumulative_return_percent"
        ),
        moving_average(SHORT_MA).alias("ma_7"),
        moving_average(LONG_MA).alias("ma_30"),
        F.when(F.col("_nk") - F.col("_nk_lag") == n_vol, round_half_even(vol, 2)).alias("volatility_30d_percent"),
        F.when(F.col("_nd") - F.col("_nd_lag") == RSI_WINDOW, round_half_even(rsi_value, 2)).alias("rsi_14"),
        round_half_even(F.col("high") - F.col("low"), 2).alias("trading_range"),
        round_half_even(_percent_change(F.col("close"), F.col("_pc")), 4).alias("_unfilled_return"),
    )


def enrich_bars(bars: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Every bar with all indicators; the bar's own columns are unchanged.

    One series never affects another: every window is partitioned by
    ``keys`` (normally the ticker).
    """
    return _indicator_levels(bars, keys).select(*bars.columns, *INDICATOR_COLUMNS)


def _only(bars: DataFrame, *columns: str) -> DataFrame:
    return _indicator_levels(bars, SERIES_KEY).select("ticker", "ts", *columns)


def daily_return(bars: DataFrame) -> DataFrame:
    return _only(bars, "daily_return_percent")


def daily_return_unfilled(bars: DataFrame) -> DataFrame:
    return _only(bars, "_unfilled_return").withColumnRenamed("_unfilled_return", "daily_return_percent")


def cumulative_return(bars: DataFrame) -> DataFrame:
    return _only(bars, "cumulative_return_percent")


def returns(bars: DataFrame) -> DataFrame:
    """The bars with their daily and cumulative returns."""
    names = ("daily_return_percent", "cumulative_return_percent")
    return _indicator_levels(bars, SERIES_KEY).select(*bars.columns, *names)


def moving_averages(bars: DataFrame) -> DataFrame:
    return _only(bars, "ma_7", "ma_30")


def rolling_volatility(bars: DataFrame) -> DataFrame:
    return _only(bars, "volatility_30d_percent")


def rsi(bars: DataFrame) -> DataFrame:
    return _only(bars, "rsi_14")


def trading_range(bars: DataFrame) -> DataFrame:
    return _only(bars, "trading_range")


# DuckDB statement of the indicator set over clean bars held in a view or
# subquery named ``bars``; ``{keys}`` is the series key list.
ENRICH_TEMPLATE_SQL = """
WITH s1 AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f,
    first_value(close IGNORE NULLS) OVER (PARTITION BY {keys} ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c0,
    count(close) OVER (PARTITION BY {keys} ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_before,
    coalesce(bool_or(close = 0) OVER (PARTITION BY {keys} ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS zero_before,
    close::DECIMAL(28,8) - lag(close::DECIMAL(28,8)) OVER (PARTITION BY {keys} ORDER BY ts) AS d,
    count(close) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(close::DECIMAL(28,8)) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
    count(close) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
    sum(close::DECIMAL(28,8)) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30
  FROM bars
), s2 AS (
  SELECT *,
    round_even((CASE WHEN lag(f) OVER (PARTITION BY {keys} ORDER BY ts) <> 0
                     THEN f / lag(f) OVER (PARTITION BY {keys} ORDER BY ts) END - 1) * 100 * 1e4, 0) / 1e4 + 0.0
      AS daily_return_percent,
    CASE WHEN known_before > 0 AND NOT zero_before AND c0 <> 0
         THEN round_even((f / c0 - 1) * 100 * 1e4, 0) / 1e4 + 0.0 END AS cumulative_return_percent,
    CASE WHEN n7 = 7 THEN round_even(s7::DOUBLE / 7.0 * 1e2, 0) / 1e2 + 0.0 END AS ma_7,
    CASE WHEN n30 = 30 THEN round_even(s30::DOUBLE / 30.0 * 1e2, 0) / 1e2 + 0.0 END AS ma_30,
    CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0 END AS gain,
    CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0 END AS loss,
    round_even((high - low) * 1e2, 0) / 1e2 + 0.0 AS trading_range
  FROM s1
), s3 AS (
  SELECT *,
    CAST(round_even(daily_return_percent * 1e4, 0) AS HUGEINT) AS k,
    count(d) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS nd,
    sum(gain) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)::DOUBLE / 14.0 AS g,
    sum(loss) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)::DOUBLE / 14.0 AS lo
  FROM s2
), s4 AS (
  SELECT *,
    count(k) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS nk,
    sum(k) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sk,
    sum(k * k) OVER (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS skk
  FROM s3
)
SELECT * EXCLUDE (f, c0, known_before, zero_before, d, n7, s7, n30, s30, gain, loss, k, nd, g, lo, nk, sk, skk,
                  daily_return_percent, cumulative_return_percent, ma_7, ma_30, trading_range),
  daily_return_percent, cumulative_return_percent, ma_7, ma_30,
  CASE WHEN nk = 30 THEN round_even(sqrt((30 * skk - sk * sk)::DOUBLE / 870.0) / 1e4 * sqrt(252.0) * 1e2, 0) / 1e2 + 0.0
  END AS volatility_30d_percent,
  CASE WHEN nd = 14 THEN
    CASE WHEN lo = 0 THEN CASE WHEN g > 0 THEN 100.0 END
         ELSE round_even((100.0 - 100.0 / (1.0 + g / lo)) * 1e2, 0) / 1e2 + 0.0 END
  END AS rsi_14,
  trading_range
FROM s4
"""


