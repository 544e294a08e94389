"""Returns and traded value in US dollars, by the latest exchange rate at each bar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numeric import nan_to_null, round_half_even
from marketbars.operators.selection import guarded_broadcast

# Currencies times days: 100 of them over 25 years stay below this.
MAX_BROADCAST_RATES = 1_000_000


def daily_rates(rates: DataFrame, until: dt.date) -> DataFrame:
    """One rate for each ``currency`` and day from its first quote to ``until``: that of the latest quote.

    A quote holds until the next one, so a bar finds its rate by an equal day
    and needs no search through earlier quotes. Of several quotes for a day the
    first counts; rates that are missing or not above 0 are ignored.
    """
    known = rates.where(nan_to_null(F.col("usd_per_unit")) > 0)
    quotes = known.groupBy("currency", "rate_date").agg(F.min_by("usd_per_unit", "rate_id").alias("rate"))
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    last_day = F.coalesce(F.date_sub(following, 1), F.greatest("rate_date", F.lit(until)))
    return quotes.withColumn("last_day", last_day).select(
        "currency", F.explode(F.sequence("rate_date", "last_day")).alias("day"), "rate"
    )


def common_currency_performance(bars: DataFrame, listings: DataFrame, rates: DataFrame, until: dt.date) -> DataFrame:
    """Per listed ticker, its return and its mean traded value a bar in US dollars.

    ``until`` is the date of the latest bar. A return runs from the first bar
    with both a known close and a rate to the last bar.
    """
    currencies = guarded_broadcast(listings.select("ticker", "currency"))
    per_day = guarded_broadcast(daily_rates(rates, until), MAX_BROADCAST_RATES)
    so_far = Window.partitionBy("ticker").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    carried = bars.select("ticker", "ts", "close", "volume", F.last("close", ignorenulls=True).over(so_far).alias("carried"))
    priced = (
        carried.join(currencies, "ticker")
        .withColumn("day", F.to_date("ts"))
        .join(per_day, ["currency", "day"], "left")
        .withColumn("usd", F.col("carried") * F.col("rate"))
    )
    growth = F.try_divide(F.max_by("usd", "ts"), F.min_by("usd", F.when(F.col("usd").isNotNull(), F.col("ts"))))
    return priced.groupBy("ticker", "currency").agg(
        round_half_even((growth - 1) * 100, 4).alias("return_usd_percent"),
        F.avg(F.col("close") * F.col("volume") * F.col("rate")).alias("avg_turnover_usd"),
    )


# DuckDB statement over clean bars in a CTE named ``bars``.
COMMON_CURRENCY_SQL = """
SELECT ticker, currency,
  round_even((arg_max_null(u, ts) / nullif(arg_min(u, ts) FILTER (WHERE u IS NOT NULL), 0) - 1) * 100 * 1e4, 0) / 1e4 + 0.0
    AS return_usd_percent,
  avg(close * volume * rate) AS avg_turnover_usd
FROM (
  SELECT b.*, r.usd_per_unit AS rate, b.f * r.usd_per_unit AS u
  FROM (
    SELECT bars.*, l.currency, CAST(ts AS DATE) AS day,
      last_value(close IGNORE NULLS) OVER (PARTITION BY bars.ticker ORDER BY ts) AS f
    FROM bars JOIN listings l ON l.ticker = bars.ticker) b
  ASOF LEFT JOIN (
    SELECT * FROM fx_rates WHERE usd_per_unit > 0 AND NOT isnan(usd_per_unit)
    QUALIFY row_number() OVER (PARTITION BY currency, rate_date ORDER BY rate_id) = 1) r
  ON r.currency = b.currency AND r.rate_date <= b.day) p
GROUP BY ticker, currency
"""
