"""Structured Streaming over a landing folder of feed files.

Every stream reads the landing folder with the feed's declared schema, so a
new file is picked up as it lands, and writes through ``foreachBatch``
into restart-safe stored tables. Progress lives in the stream's checkpoint:
a restart resumes with the first unfinished micro-batch. A micro-batch that
was cut off is replayed; every write below is idempotent under replay
(first-arrival merges, and partition replacement keyed by the batch), so a
row is never lost or counted twice.

Where a late bar can change every later value of its ticker (the cumulative
return of all later bars), derived tables are kept per ticker bucket: after
merging a micro-batch into the clean bars, only the buckets of the tickers it
touched are recomputed from the stored bars. Results that can be put together
from months (the quality report) are kept as a part for each
month instead, and only the months that a micro-batch touched are read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketbars.operators import catalog, indicators, quality, signals, summary
from marketbars.plans.bar_store import CleanBarStore, touched_months
from marketbars.plans.snapshot import SnapshotTable
from marketbars.sources.exports import ENRICHED_SCHEMA
from marketbars.sources.tables import BAR_FEED_SCHEMA, read_fetch_runs

TICKER_BUCKETS = 16

# Largest set of tickers a refresh names in its scan filter.
MAX_LISTED_TICKERS = 10_000

QUALITY_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType())]
    + [T.StructField(f"null_{c}", T.LongType()) for c in quality.VALUE_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in ("invalid_prices", "zero_volume_days", "date_gaps", "issues")]
    + [
        T.StructField(c, T.BooleanType())
        for c in ("null_check_passed", "price_check_passed", "volume_check_passed", "gap_check_passed")
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("cumulative_return_percent", T.DoubleType()),
        T.StructField("volatility_30d_percent", T.DoubleType()),
        T.StructField("rsi_14", T.DoubleType()),
    ]
)

QUALITY_PART_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in quality.COUNT_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType()) for c in ("first_ts", "last_ts")]
)

MOVERS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("move_rank", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("daily_return_percent", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

RAW_SCHEMA = T.StructType(list(BAR_FEED_SCHEMA.fields))


def ticker_bucket(col) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(TICKER_BUCKETS)).cast("string")


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of feed rows, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(BAR_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _start(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_clean_bars(
    spark: SparkSession, landing: str, store_root: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep the stored clean bars (and quarantine) current as feed files land."""
    store = CleanBarStore(spark, store_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        store.upsert(batch, epoch=epoch).unpersist()

    return _start(read_feed_stream(spark, landing, files_per_batch), apply, checkpoint)


class DerivedTable:
    """A per-ticker result kept current bucket by bucket from the stored bars."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: T.StructType,
        derive: Callable[[DataFrame], DataFrame],
    ):
        self.table = SnapshotTable(spark, os.path.join(root, name), schema, "bucket", spread_col="ticker")
        self.derive = derive

    def refresh(self, store: CleanBarStore, incoming: DataFrame, epoch: int) -> None:
        """Recompute the touched tickers and commit the buckets they fall in.

        With a bounded set of touched tickers, only their bars are read (the
        ticker filter reaches the Parquet scan, whose files are sorted by
        ticker) and the other tickers of each touched bucket are carried over
        from the bucket's current content. Otherwise whole buckets are
        recomputed. Both give the same table, since every derived row depends
        on its own ticker's bars only.
        """
        touched_tickers = incoming.select("ticker").distinct()
        listed = touched_tickers.limit(MAX_LISTED_TICKERS + 1).collect()
        names = sorted(r.ticker for r in listed)
        if not names:
            return
        buckets = sorted(
            r.bucket
            for r in touched_tickers.select(ticker_bucket(F.col("ticker")).alias("bucket")).distinct().collect()
        )
        if len(names) <= MAX_LISTED_TICKERS:
            fresh = self.derive(store.read().where(F.col("ticker").isin(names)))
            carried = self.table.read(buckets).where(~F.col("ticker").isin(names))
            content = fresh.unionByName(carried.select(*fresh.columns))
        else:
            content = self.derive(store.read().where(ticker_bucket(F.col("ticker")).isin(buckets)))
        self.table.replace(content.withColumn("bucket", ticker_bucket(F.col("ticker"))), buckets, epoch=epoch)

    def read(self) -> DataFrame:
        return self.table.read()


class MonthlyTable:
    """A result kept current from parts, one for each calendar month of the stored bars.

    ``part`` makes the parts of the months in ``bar_month`` from their bars,
    and ``combine`` the result from the parts of all months. A micro-batch
    mostly brings bars of its own time and a few late ones, so the bars of
    most months are read once, however long the history grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schemas: tuple[T.StructType, T.StructType],
        part: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.parts = SnapshotTable(spark, os.path.join(root, f"{name}_parts"), schemas[0], "bar_month", spread_col="ticker")
        self.table = SnapshotTable(spark, os.path.join(root, name), schemas[1], "bucket", spread_col="ticker")
        self.part = part
        self.combine = combine

    def refresh(self, store: CleanBarStore, incoming: DataFrame, epoch: int) -> None:
        """Make the parts of the months of ``incoming`` anew, and commit the result."""
        months = touched_months(incoming)
        if months:
            self.parts.replace(self.part(store.read_months(months)), months, epoch=epoch)
            self.table.replace(self.combine(self.parts.read()).withColumn("bucket", F.lit("all")), ["all"], epoch=epoch)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_derived(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    derived: DerivedTable | MonthlyTable,
    files_per_batch: int = 1,
) -> tuple[StreamingQuery, DerivedTable | MonthlyTable]:
    """Merge feed files into the clean bars and refresh one derived table per micro-batch."""
    store = CleanBarStore(spark, os.path.join(root, "store"))

    def apply(batch: DataFrame, epoch: int) -> None:
        incoming = store.upsert(batch, epoch=epoch)
        derived.refresh(store, incoming, epoch)
        incoming.unpersist()

    return _start(read_feed_stream(spark, landing, files_per_batch), apply, checkpoint), derived


def stream_quality_report(spark, landing, root, checkpoint, files_per_batch: int = 1):
    """The per-ticker quality report, current after every micro-batch."""

    def part(bars: DataFrame) -> DataFrame:
        return quality.quality_counts(bars, ("ticker", "bar_month"))

    def combine(parts: DataFrame) -> DataFrame:
        return quality.report_of_counts(quality.joined_counts(parts))

    table = MonthlyTable(spark, root, "quality_report", (QUALITY_PART_SCHEMA, QUALITY_SCHEMA), part, combine)
    return stream_derived(spark, landing, root, checkpoint, table, files_per_batch)


def stream_latest_indicators(spark, landing, root, checkpoint, files_per_batch: int = 1):
    """Each ticker's latest cumulative return, volatility and RSI."""

    def derive(bars: DataFrame) -> DataFrame:
        return summary.latest_indicators(indicators.enrich_bars(bars))

    table = DerivedTable(spark, root, "latest_indicators", LATEST_SCHEMA, derive)
    return stream_derived(spark, landing, root, checkpoint, table, files_per_batch)


def stream_enriched_bars(spark, landing, root, checkpoint, files_per_batch: int = 1):
    """The enriched bars; a late bar rewrites the indicators of its ticker."""
    table = DerivedTable(spark, root, "enriched", ENRICHED_SCHEMA, indicators.enrich_bars)
    return stream_derived(spark, landing, root, checkpoint, table, files_per_batch)


def stream_top_movers(spark, landing, root, checkpoint, k: int = 20, files_per_batch: int = 1):
    """Per-ticker top-``k`` moves kept current; the global top-``k`` is read from them.

    The global list is always within the union of every ticker's own top-k,
    so keeping those per ticker is exact.
    """

    def derive(bars: DataFrame) -> DataFrame:
        return signals.top_movers_per_ticker(indicators.enrich_bars(bars), k)

    table = DerivedTable(spark, root, "ticker_top_movers", MOVERS_SCHEMA, derive)
    return stream_derived(spark, landing, root, checkpoint, table, files_per_batch)


def global_top_movers(per_ticker: DataFrame, k: int = 20) -> DataFrame:
    return signals.top_movers(per_ticker.drop("move_rank", "bucket"), k)


def stream_batch_reconciliation(spark, landing, root, checkpoint, files_per_batch: int = 1):
    """Landed records kept per micro-batch; the reconciliation is computed over them.

    Each micro-batch's records replace the partition of that batch id, so a
    replayed micro-batch does not count its rows twice.
    """
    raw = SnapshotTable(spark, os.path.join(root, "landed"), RAW_SCHEMA, "epoch_id", spread_col="seq")

    def apply(batch: DataFrame, epoch: int) -> None:
        raw.replace(batch.withColumn("epoch_id", F.lit(str(epoch))), [str(epoch)], epoch=epoch)

    return _start(read_feed_stream(spark, landing, files_per_batch), apply, checkpoint), raw


def reconciliation_of(raw: SnapshotTable, spark: SparkSession, folder: str) -> DataFrame:
    return catalog.batch_reconciliation(raw.read(), read_fetch_runs(spark, folder))
