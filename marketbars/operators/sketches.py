"""Approximate per-group statistics from mergeable sketches.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) and
distinct counts use HyperLogLog sketches (``hll_sketch_agg``). Both are
partial aggregates: each task builds a small sketch of its rows and only
sketches are shuffled and merged, so a hot group costs no more network than
a cold one and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the quantile summaries: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000

# HyperLogLog register exponent: 2^16 registers, about 0.4% relative error,
# and exact counting while a group holds few distinct values.
HLL_LG_K = 16


def approx_volume_quantiles(bars: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker, approximate 5th, 50th and 95th percentiles of daily volume."""
    q = F.percentile_approx("volume", [0.05, 0.5, 0.95], accuracy)
    out = bars.where(F.col("volume").isNotNull()).groupBy("ticker").agg(q.alias("_q"))
    return out.select(
        "ticker",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def approx_return_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker, approximate 1, 5, 95 and 99 percent points of daily returns."""
    ret = F.col("daily_return_percent")
    q = F.percentile_approx(ret, [0.01, 0.05, 0.95, 0.99], accuracy)
    out = enriched.where(ret.isNotNull()).groupBy("ticker").agg(q.alias("_q"))
    return out.select(
        "ticker",
        F.col("_q")[0].alias("q01"),
        F.col("_q")[1].alias("q05"),
        F.col("_q")[2].alias("q95"),
        F.col("_q")[3].alias("q99"),
    )


def approx_distinct_tickers(bars: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per venue and UTC year, the approximate number of distinct tickers."""
    sketch = F.hll_sketch_agg(F.col("ticker"), lg_k)
    out = bars.groupBy("exchange_code", F.year("ts").alias("bar_year")).agg(sketch.alias("_s"))
    return out.select("exchange_code", "bar_year", F.hll_sketch_estimate("_s").alias("tickers"))
