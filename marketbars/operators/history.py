"""The best and the worst ticker of a trailing period, for every past trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import round_half_even
from marketbars.operators.selection import DEFAULT_PERIOD, PERIOD_MONTHS


def daily_closes(bars: DataFrame) -> DataFrame:
    """Per ticker and date: what a return over any period needs to know of the date's bars."""
    known = F.when(F.col("close").isNotNull(), F.col("ts"))
    return bars.groupBy("ticker", F.to_date("ts").alias("day")).agg(
        F.min_by("close", known).alias("first_close"),
        F.max_by("close", known).alias("last_close"),
        F.count("close").alias("closes"),
        F.count_if(F.col("close") == 0).alias("zeros"),
        F.max_by(F.struct(F.col("close").isNotNull().alias("known"), (F.coalesce("close", F.lit(1.0)) == 0).alias("zero")), "ts").alias("last_bar"),
    )


def _days_to_report(days: DataFrame, months: int) -> DataFrame:
    """Each ticker with every trading day on which the period behind it can hold one of the ticker's bars.

    A ticker's day stands for the trading days up to its next one, or until
    the period has passed it.
    """
    following = F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))
    # A few days more, since months differ in length; days without a bar in the period drop out later.
    passed = F.date_add(F.add_months("day", months), 3)
    until = F.least(F.coalesce(F.date_sub(following, 1), passed), passed)
    spread = days.select("ticker", "day", until.alias("until")).select("ticker", F.explode(F.sequence("day", "until")).alias("day"))
    # One row per date at most, however many bars there are.
    return spread.join(F.broadcast(days.select("day").distinct()), "day", "left_semi")


def report_history(days: DataFrame, period: str = DEFAULT_PERIOD) -> DataFrame:
    """One row per trading day: how many tickers had bars in the period up to it, and which did best and worst.

    ``days`` comes from ``daily_closes``. Each ticker's return starts anew at
    its first close inside the period. What a period holds is the difference
    of running values between its two ends, so a row costs the same number
    of steps however long the period is.
    """
    months = PERIOD_MONTHS[period]
    reports = _days_to_report(days, months).withColumn("as_of", F.col("day"))
    # Of rows with one date, the start of a period comes first and its end last.
    series = (
        days.withColumn("_at", F.lit(1))
        .unionByName(reports.select("ticker", F.add_months("day", -months).alias("day"), "as_of", F.lit(0).alias("_at")), allowMissingColumns=True)
        .unionByName(reports.withColumn("_at", F.lit(2)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("ticker").orderBy("day", "_at").rowsBetween(Window.unboundedPreceding, 0)
    backwards = Window.partitionBy("ticker").orderBy(F.desc("day"), F.desc("_at")).rowsBetween(Window.unboundedPreceding, 0)
    running = series.select(
        "ticker",
        "day",
        "as_of",
        "_at",
        F.coalesce(F.sum("closes").over(so_far), F.lit(0)).alias("closes"),
        F.coalesce(F.sum("zeros").over(so_far), F.lit(0)).alias("zeros"),
        F.last("last_close", ignorenulls=True).over(so_far).alias("last"),
        F.last("last_bar", ignorenulls=True).over(so_far).alias("last_bar"),
        F.last(F.when(F.col("_at") == 1, F.col("day")), ignorenulls=True).over(so_far).alias("last_day"),
        F.last("first_close", ignorenulls=True).over(backwards).alias("first"),
    ).where(F.col("as_of").isNotNull())
    starts, ends = F.col("_at") == 0, F.col("_at") == 2
    framed = (
        running.groupBy("ticker", "as_of")
        .agg(
            F.max(F.when(starts, F.col("day"))).alias("start"),
            F.max(F.when(starts, F.col("first"))).alias("first"),
            F.max(F.when(ends, F.col("last"))).alias("last"),
            F.max(F.when(ends, F.col("last_bar"))).alias("last_bar"),
            F.max(F.when(ends, F.col("last_day"))).alias("last_day"),
            *[F.sum(F.when(ends, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("closes", "zeros")],
        )
        .where(F.col("last_day") >= F.col("start"))
    )
    # As for a bar's cumulative return: an earlier close must be known, and none of the earlier ones may be 0.
    closes_before = F.col("closes") - F.col("last_bar.known").cast("int")
    zeros_before = F.col("zeros") - F.col("last_bar.zero").cast("int")
    change = round_half_even((F.try_divide("last", "first") - 1) * 100, 4)
    returns = framed.select(
        "as_of",
        "ticker",
        F.when((closes_before > 0) & (zeros_before == 0), round_half_even(change, 2)).alias("cumulative_return_percent"),
    )
    return best_and_worst(returns, "as_of")


def best_and_worst(returns: DataFrame, key: str) -> DataFrame:
    """Per ``key``: the number of tickers, and those with the highest and the lowest return (ties: first by name)."""
    ret = F.col("cumulative_return_percent")
    highest = F.when(ret.isNotNull(), F.struct((-ret).alias("r"), "ticker"))
    lowest = F.when(ret.isNotNull(), F.struct(ret.alias("r"), "ticker"))
    return returns.groupBy(key).agg(
        F.count("*").alias("tickers"),
        F.min_by("ticker", highest).alias("top_performer"),
        F.max(ret).alias("top_return_percent"),
        F.min_by("ticker", lowest).alias("worst_performer"),
        F.min(ret).alias("worst_return_percent"),
    )


# DuckDB statement over clean bars in a CTE named ``bars``: every period is laid out in full.
REPORT_HISTORY_SQL = """
, dates AS (SELECT DISTINCT CAST(ts AS DATE) AS as_of FROM bars),
held AS (
  SELECT as_of, ticker, count(close) AS closes, count(*) FILTER (WHERE close = 0) AS zeros,
    arg_min(close, ts) AS c0, arg_max(close, ts) AS f, arg_max_null(close, ts) AS at_end
  FROM dates JOIN bars ON CAST(ts AS DATE) BETWEEN CAST(as_of - INTERVAL 6 MONTH AS DATE) AND as_of
  GROUP BY as_of, ticker),
returned AS (
  SELECT as_of, ticker,
    CASE WHEN closes - (at_end IS NOT NULL)::INT > 0 AND zeros - coalesce(at_end = 0, false)::INT = 0
      THEN round_even(round_even((f / c0 - 1) * 100 * 1e4, 0) / 1e4 * 1e2, 0) / 1e2 + 0.0 END AS r
  FROM held)
SELECT as_of, count(*) AS tickers,
  arg_min(ticker, (-r, ticker)) FILTER (WHERE r IS NOT NULL) AS top_performer, max(r) AS top_return_percent,
  arg_min(ticker, (r, ticker)) FILTER (WHERE r IS NOT NULL) AS worst_performer, min(r) AS worst_return_percent
FROM returned GROUP BY as_of
"""
