"""Monthly returns from a stream of feed files, given out once when a month closes.

A month's first daily return is measured from the last close of the month
before. So each ticker keeps state: its bars of months that are still open, and the
close carried out of the last closed one. A month closes when the watermark
passes its start. From then on its late bars are dropped, and its row is final.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketbars.functions.bar_time import parse_bar_time
from marketbars.functions.numeric import nan_to_null, round_half_up
from marketbars.operators.cleaning import normalize_ticker

# The watermark trails the start of the latest month seen by this much. Two
# months last 62 days at most, so a bar may come until the third month after its own begins.
DELAY = "63 days"

# Executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BARS = ["month_ms", "ts", "seq", "close", "volume"]
_STATE = "carried double, month_ms array<bigint>, ts array<bigint>, seq array<bigint>, close array<double>, volume array<double>"
_CLOSED = "ticker string, month_ms bigint, return_units bigint, returns bigint, trading_days bigint, volume double, volumes bigint"


def _month_row(ticker: str, month_ms: int, bars: pd.DataFrame, carried: float) -> tuple[tuple, float]:
    """A month's sums over its bars in order, and the close carried out of it. Returns are whole units of 0.0001 percent."""
    known = pd.Series([carried, *bars["close"]], dtype="float64").ffill().to_numpy()
    before, after = known[:-1], known[1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        units = np.rint((after / before - 1.0) * 100.0 * 1e4)
    units = units[(before != 0) & ~np.isnan(units)]
    volume = bars["volume"].dropna()
    row = (ticker, month_ms, int(units.sum()), len(units), len(bars), float(volume.sum()), len(volume))
    return row, float(known[-1])


def close_months(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a ticker's new bars to its open months and give out the months that the watermark has passed."""
    carried, held = float("nan"), []
    if state.exists:
        first, *columns = state.get
        carried = float("nan") if first is None else first
        held = [pd.DataFrame(dict(zip(_BARS, map(list, columns))))]
    bars = pd.concat([*held, *(batch[_BARS] for batch in batches)], ignore_index=True)
    bars = bars.astype({"close": "float64", "volume": "float64"})
    bars = bars.sort_values(["ts", "seq"]).drop_duplicates("ts")
    closed = bars["month_ms"] < state.getCurrentWatermarkMs()
    rows = []
    for month_ms, month in bars[closed].groupby("month_ms"):
        row, carried = _month_row(key[0], int(month_ms), month, carried)
        rows.append(row)
    waiting = bars[~closed]
    state.update((None if np.isnan(carried) else carried, *(waiting[name].tolist() for name in _BARS)))
    if len(waiting):
        state.setTimeoutTimestamp(int(waiting["month_ms"].min()) + 1)
    if rows:
        yield pd.DataFrame(rows, columns=[field.split()[0] for field in _CLOSED.split(", ")])


def monthly_returns(feed: DataFrame, delay: str = DELAY) -> DataFrame:
    """Closed months of a streaming feed, with the columns and rounding of the batch report."""
    month = F.date_trunc("month", F.col("ts").cast("timestamp"))
    bars = (
        feed.withColumn("ts", parse_bar_time(F.col("bar_time")))
        .where(F.col("ts").isNotNull())
        .select(
            normalize_ticker(F.col("ticker")).alias("ticker"),
            month.alias("month"),
            F.unix_millis(month).alias("month_ms"),
            F.unix_micros(F.col("ts").cast("timestamp")).alias("ts"),
            "seq",
            nan_to_null(F.col("close")).alias("close"),
            F.col("volume").cast("double").alias("volume"),
        )
        .withWatermark("month", delay)
    )
    closed = bars.groupBy("ticker").applyInPandasWithState(
        close_months, _CLOSED, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    total = (F.col("return_units").cast("decimal(28,0)") / 10_000).cast("double")
    mean_volume = F.try_divide(F.col("volume"), F.col("volumes"))
    return closed.select(
        "ticker",
        F.date_format(F.timestamp_millis("month_ms"), "yyyy-MM").alias("month"),
        F.when(F.col("returns") > 0, round_half_up(total, 2)).alias("monthly_return_percent"),
        "trading_days",
        round_half_up(mean_volume / F.lit(1e6), 2).alias("avg_daily_volume_millions"),
    )


def stream_monthly_returns(
    spark: SparkSession, landing: str, checkpoint: str, sink: str, delay: str = DELAY, files_per_batch: int = 1
) -> StreamingQuery:
    """Append each closed month to the Parquet table at ``sink``, ``files_per_batch`` landed files per micro-batch."""
    from marketbars.streaming.feed_stream import read_feed_stream

    return (
        monthly_returns(read_feed_stream(spark, landing, files_per_batch), delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
