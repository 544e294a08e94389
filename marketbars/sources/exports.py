"""Writers for run outputs and readers that load them back with declared schemas.

Every run writes into its own new folder and never overwrites or deletes an
earlier run, so a failed run leaves the previous outputs readable. A small
append-only run log names the runs that completed.
"""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.sources.tables import CLEAN_BARS_SCHEMA

ENRICHED_SCHEMA = T.StructType(
    [f for f in CLEAN_BARS_SCHEMA.fields]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
            "daily_return_percent",
            "cumulative_return_percent",
            "ma_7",
            "ma_30",
            "volatility_30d_percent",
            "rsi_14",
            "trading_range",
        )
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("start_price", T.DoubleType()),
        T.StructField("end_price", T.DoubleType()),
        T.StructField("cumulative_return_percent", T.DoubleType()),
        T.StructField("avg_daily_return_percent", T.DoubleType()),
        T.StructField("volatility_30d_percent", T.DoubleType()),
        T.StructField("rsi_14", T.DoubleType()),
        T.StructField("avg_volume", T.LongType()),
        T.StructField("trading_days", T.LongType()),
    ]
)

TOP_MOVERS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("daily_return_percent", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

RUN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("run_timestamp", T.StringType()),
        T.StructField("tickers_processed", T.ArrayType(T.StringType())),
        T.StructField("top_performer", T.StringType()),
        T.StructField("top_return_percent", T.DoubleType()),
        T.StructField("worst_performer", T.StringType()),
        T.StructField("worst_return_percent", T.DoubleType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_label", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("run_dir", T.StringType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def write_csv(df: DataFrame, path: str) -> None:
    """A table as CSV with a header row, into a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_wide_csv(rows: DataFrame, label: Column, names: Sequence[str], path: str) -> None:
    """A table with one column per name as CSV with a header row, into a new folder.

    ``rows`` holds each line's numbers as one array ``values``. Lines are put
    together as text, so the query plan stays small however many columns there are.
    """
    header = io.StringIO()
    csv.writer(header, doublequote=False, escapechar="\\", lineterminator="").writerow(names)
    line = F.concat_ws(",", label, F.array_join(F.col("values").cast("array<string>"), ",", ""))
    # The line is one field to the writer: neither of these characters occurs in it.
    whole = {"sep": "\u0001", "quote": "\u0002", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    rows.select(line.alias(header.getvalue())).write.mode("errorifexists").options(header="true", **whole).csv(path)


def write_enriched_csv(enriched: DataFrame, path: str) -> None:
    """Enriched bars as CSV, one folder per ticker, rows sorted by ``ts``.

    Rows are hashed to tasks by ticker and sorted by ``(ticker, ts)`` inside
    each task, which also satisfies the writer's own ordering requirement, so
    each ticker folder gets its files already in time order.
    """
    (
        enriched.repartition("ticker")
        .sortWithinPartitions("ticker", "ts")
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .partitionBy("ticker")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet into a new folder and return the written rows."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report_json(report: DataFrame, path: str) -> None:
    """The one-row run report as a single JSON line."""
    report.coalesce(1).write.mode("errorifexists").json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Spark refuses lines of more than 20,480 columns unless told of them.
    return spark.read.schema(schema).options(**CSV_OPTIONS, maxColumns=max(20_480, len(schema))).csv(path)


def store_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV with a header into a new folder and return the written rows, in no order."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def read_enriched_csv(spark: SparkSession, path: str) -> DataFrame:
    """Enriched bars back from their per-ticker folders; ``ticker`` comes from the folder."""
    body = T.StructType([f for f in ENRICHED_SCHEMA.fields if f.name != "ticker"])
    df = spark.read.schema(body.add("ticker", T.StringType())).options(**CSV_OPTIONS).csv(path)
    return df.select(*[f.name for f in ENRICHED_SCHEMA.fields])


def read_report_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_REPORT_SCHEMA).json(path)


def run_dir(out_dir: str, run_label: str) -> str:
    return os.path.join(out_dir, "runs", run_label)


def run_log_path(out_dir: str) -> str:
    return os.path.join(out_dir, "run_log")


def audit_path(out_dir: str) -> str:
    return os.path.join(out_dir, "audit_trail")
