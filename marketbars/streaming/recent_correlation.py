"""Correlations of one watchlist over its latest calendar rows, kept current as bars stream in.

The stream keeps only the bars that can still change the result: those of the
latest calendar rows, and of each ticker the last known close before them
with whatever came after it. A late bar may fall among them; it then takes its
place, pushes the oldest row out or changes the close carried into the rest.
A bar older than a ticker's carried close can never matter again, since the
latest rows only move forward.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators import cross_section
from marketbars.operators.cleaning import first_arrivals, valid_feed_rows
from marketbars.operators.selection import watchlist_entries
from marketbars.sources.tables import read_watchlists
from marketbars.streaming.feed_stream import read_feed_stream

CALENDAR_ROWS = 30
BARS_SCHEMA = "ticker string, ts timestamp_ntz, seq bigint, close double, epoch bigint"
PAIRS_SCHEMA = "ticker_a string, ticker_b string, correlation double, epoch bigint"


def still_relevant(bars: DataFrame, rows: int = CALENDAR_ROWS) -> DataFrame:
    """The bars of the latest ``rows`` bar times, and per ticker those since its last known close before them."""
    latest = bars.select("ts").distinct().orderBy(F.col("ts").desc()).limit(rows)
    start = latest.agg(F.min("ts").alias("start"))
    known_before = F.when((F.col("ts") < F.col("start")) & F.col("close").isNotNull(), F.col("ts"))
    carried = F.max(known_before).over(Window.partitionBy("ticker"))
    marked = bars.join(F.broadcast(start), F.lit(True)).withColumn("carried", carried)
    return marked.where((F.col("ts") >= F.col("start")) | F.col("carried").isNull() | (F.col("ts") >= F.col("carried"))).select(*bars.columns)


def correlations(bars: DataFrame, rows: int = CALENDAR_ROWS) -> DataFrame:
    """Correlation of every ordered pair over the latest ``rows`` bar times, from the relevant bars."""
    # The tickers of one watchlist.
    tickers = [r.ticker for r in bars.select("ticker").distinct().collect()]
    returns = cross_section.aligned_returns(cross_section.combined_prices(bars, tickers))
    return cross_section.return_correlation(cross_section.latest_calendar(returns, rows), n_tickers=len(tickers))


def _append(table: DataFrame, path: str) -> None:
    table.write.mode("append").partitionBy("epoch").parquet(path)


def _latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the last micro-batch that wrote to ``path``, if any, without its number."""
    rows = spark.read.schema(schema).parquet(path)
    rows = rows if before is None else rows.where(F.col("epoch") < before)
    last = rows.agg(F.max("epoch").alias("epoch")).first().epoch
    return rows.where(F.col("epoch") == F.lit(last)).drop("epoch")


def current_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The stored correlations after the latest micro-batch."""
    return _latest(spark, os.path.join(root, "correlations"), PAIRS_SCHEMA).dropDuplicates(["ticker_a", "ticker_b"])


def stream_recent_correlation(
    spark: SparkSession,
    landing: str,
    folder: str,
    list_name: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Update the correlations of watchlist ``list_name`` under ``root`` with every micro-batch.

    ``folder`` holds the watchlists. Each micro-batch builds on the bars that the
    one before it kept. One that is replayed after a stop writes the same rows
    again, which count once.
    """
    stored_bars, stored_pairs = (os.path.join(root, name) for name in ("bars", "correlations"))
    for path, schema in ((stored_bars, BARS_SCHEMA), (stored_pairs, PAIRS_SCHEMA)):
        _append(spark.createDataFrame([], schema), path)
    listed = watchlist_entries(read_watchlists(spark, folder), list_name).select("ticker")

    def update(batch: DataFrame, epoch: int) -> None:
        arrived = valid_feed_rows(batch).join(listed, "ticker", "left_semi").select("ticker", "ts", "seq", "close")
        merged = first_arrivals(arrived.unionByName(_latest(spark, stored_bars, BARS_SCHEMA, before=epoch)))
        _append(still_relevant(merged).withColumn("epoch", F.lit(epoch).cast("bigint")), stored_bars)
        kept = _latest(spark, stored_bars, BARS_SCHEMA, before=epoch + 1).dropDuplicates(["ticker", "ts"])
        _append(correlations(kept).withColumn("epoch", F.lit(epoch).cast("bigint")), stored_pairs)

    stream = read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(update)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
