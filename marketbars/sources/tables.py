"""Declared schemas and readers for the landed feed and its lookup tables.

Every table is read with an explicit schema: no inference pass over the data,
a stable result type, and column pruning and filter pushdown reach the
Parquet scan. Timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("bar_time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("vendor_note", T.StringType()),
    ]
)

FETCH_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("period", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_claimed", T.LongType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

WATCHLISTS_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

EXCHANGES_SCHEMA = T.StructType(
    [
        T.StructField("exchange_code", T.StringType()),
        T.StructField("exchange_name", T.StringType()),
        T.StructField("utc_offset", T.StringType()),
        T.StructField("dst_rule", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

TAPE_BARS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

FX_RATES_SCHEMA = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("usd_per_unit", T.DoubleType()),
    ]
)

# Clean bars: one row per (ticker, ts), the first-arriving delivery.
CLEAN_BARS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
CLEAN_BAR_COLUMNS = [f.name for f in CLEAN_BARS_SCHEMA.fields]

SCHEMAS = {
    "bar_feed": BAR_FEED_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "exchanges": EXCHANGES_SCHEMA,
    "tape_bars": TAPE_BARS_SCHEMA,
    "fx_rates": FX_RATES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of one landed table inside a folder of Parquet files."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_bar_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bar_feed")


def read_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "watchlists")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def read_exchanges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exchanges")


def read_fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_runs")


def read_tape_bars(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tape_bars")


def read_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fx_rates")
