"""The whole daily run: clean, check, enrich, summarise, correlate, write, report.

Each run writes into its own new folder under ``out_dir/runs/<run_label>``
and never touches an earlier run, so a run that fails leaves every earlier
output readable; the append-only run log records which runs completed and
which failed. The clean bars are written first and read back, which cuts the
lineage of every later output at a stored table, and the enriched bars are
persisted because five outputs read them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators import cross_section, indicators, quality, selection, signals, summary
from marketbars.operators.cleaning import clean_bars, quarantine_bar_rows
from marketbars.sources import exports
from marketbars.sources.tables import CLEAN_BARS_SCHEMA, read_bar_feed, read_watchlists

AUDIT_VALIDATE_METRICS = ("null_cells", "invalid_prices", "zero_volume_days", "date_gaps", "issues")
LOADED_OUTPUTS = (
    "enriched",
    "combined_prices",
    "performance_summary",
    "correlation_matrix",
    "top_movers",
    "run_report",
)


def new_run_label(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _log_run(spark: SparkSession, out_dir: str, run_label: str, status: str, tickers=None) -> None:
    row = [(run_label, status, exports.run_dir(out_dir, run_label), tickers,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, exports.RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        exports.run_log_path(out_dir)
    )


def audit_rows(
    run_label: str, bars: DataFrame, report: DataFrame, loaded: dict[str, int], spark: SparkSession
) -> DataFrame:
    """Long audit facts of one run: extract, validate and load rows."""
    extract = bars.groupBy("ticker").agg(F.count("*").alias("value")).select(
        F.lit("extract").alias("stage"), F.col("ticker").alias("subject"), F.lit("rows").alias("metric"), "value"
    )
    null_cells = sum(F.col(f"null_{c}") for c in quality.VALUE_COLUMNS)
    metrics = report.select(
        "ticker",
        null_cells.alias("null_cells"),
        "invalid_prices",
        "zero_volume_days",
        "date_gaps",
        "issues",
    )
    validate = metrics.unpivot(
        "ticker", list(AUDIT_VALIDATE_METRICS), "metric", "value"
    ).select(F.lit("validate").alias("stage"), F.col("ticker").alias("subject"), "metric", "value")
    load = spark.createDataFrame(
        [("load", name, "rows", int(n)) for name, n in loaded.items()],
        "stage string, subject string, metric string, value bigint",
    )
    facts = extract.unionByName(validate).unionByName(load)
    return facts.select(
        F.lit(run_label).alias("run_label"), "stage", "subject", "metric", F.col("value").cast("long")
    )


def daily_bar_etl(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    list_name: str | None = None,
    period: str = selection.DEFAULT_PERIOD,
    as_of: dt.date | None = None,
    run_label: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Run the daily job over the landed tables in ``folder``; return the run report.

    It covers the given ``tickers``, or those of watchlist ``list_name``, or all.
    The look-back period ends at ``as_of``, by default the date of the latest
    clean bar of any ticker, also for a list whose own bars end earlier.
    """
    started = dt.datetime.now()
    run_label = run_label or new_run_label()
    base = exports.run_dir(out_dir, run_label)
    enriched = None
    try:
        feed = read_bar_feed(spark, folder)
        exports.write_parquet(clean_bars(feed), os.path.join(base, "clean_bars"))
        exports.write_parquet(quarantine_bar_rows(feed), os.path.join(base, "quarantine"))
        bars = spark.read.schema(CLEAN_BARS_SCHEMA).parquet(os.path.join(base, "clean_bars"))
        as_of = as_of or selection.default_as_of(bars)
        if tickers is not None:
            bars = bars.where(F.col("ticker").isin(selection.normalized_list(tickers)))
        elif list_name is not None:
            bars = selection.select_tickers(bars, read_watchlists(spark, folder), list_name)
        bars = selection.lookback_bars(bars, period, as_of)

        report = quality.quality_report(bars)
        exports.write_parquet(report, os.path.join(base, "quality_report"))
        report = spark.read.parquet(os.path.join(base, "quality_report"))

        enriched = indicators.enrich_bars(bars).persist(StorageLevel.MEMORY_AND_DISK)
        exports.write_enriched_csv(enriched, os.path.join(base, "enriched"))
        perf = summary.performance_summary(enriched)
        exports.write_csv(perf, os.path.join(base, "performance_summary"))
        exports.write_csv(signals.top_movers(enriched), os.path.join(base, "top_movers"))

        if tickers is not None:
            tickers = selection.tickers_with_bars(bars, selection.normalized_list(tickers))
        elif list_name is not None:
            tickers = selection.watchlist_tickers(bars, read_watchlists(spark, folder), list_name)
        else:
            # The processed tickers, which name the wide tables' columns.
            tickers = [r.ticker for r in bars.select("ticker").distinct().orderBy("ticker").collect()]
        long_prices = cross_section.price_grid(bars, tickers)
        prices = cross_section.price_rows(long_prices, tickers)
        time = F.date_format("ts", exports.CSV_OPTIONS["timestampNTZFormat"])
        exports.write_wide_csv(prices, time, ["ts", *tickers], os.path.join(base, "combined_prices"))
        correlations = cross_section.correlation_rows(cross_section.aligned_returns(long_prices), tickers)
        exports.write_wide_csv(correlations, F.col("ticker"), ["ticker", *tickers], os.path.join(base, "correlation_matrix"))

        perf_back = exports.read_csv(spark, os.path.join(base, "performance_summary"), exports.SUMMARY_SCHEMA)
        run = summary.run_report(perf_back, F.lit(started))
        exports.write_report_json(run, os.path.join(base, "run_report"))

        written = _read_back(spark, base, tickers)
        loaded = {name: written[name].count() for name in LOADED_OUTPUTS}
        audit = audit_rows(run_label, bars, report, loaded, spark)
        audit.write.mode("append").parquet(exports.audit_path(out_dir))
        _log_run(spark, out_dir, run_label, "completed", tickers)
        _register(written)
        return written["run_report"]
    except Exception:
        _log_run(spark, out_dir, run_label, "failed")
        raise
    finally:
        if enriched is not None:
            enriched.unpersist()


def latest_completed_run(spark: SparkSession, out_dir: str) -> str | None:
    log = spark.read.schema(exports.RUN_LOG_SCHEMA).parquet(exports.run_log_path(out_dir))
    row = log.where(F.col("status") == "completed").orderBy(F.col("logged_at").desc()).select("run_label").first()
    return row.run_label if row else None


def register_views(spark: SparkSession, out_dir: str, run_label: str | None = None) -> DataFrame:
    """Read a run's outputs back with declared schemas and register them as views.

    Views: ``enriched``, ``performance_summary``, ``top_movers``,
    ``run_report``, ``quality_report``, ``clean_bars``, ``quarantine``,
    ``combined_prices`` and ``correlation_matrix`` (wide, named columns). The
    latest completed run is used unless ``run_label`` is given. Returns one
    row per registered view with its row count.
    """
    label = run_label or latest_completed_run(spark, out_dir)
    views = written_tables(spark, out_dir, label)
    _register(views)
    counts = [(name, label, df.count()) for name, df in views.items()]
    return spark.createDataFrame(counts, "view_name string, run_label string, rows bigint")


def _register(views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def written_tables(spark: SparkSession, out_dir: str, label: str) -> dict[str, DataFrame]:
    """The outputs of a completed run by name, read back with declared schemas."""
    log = spark.read.schema(exports.RUN_LOG_SCHEMA).parquet(exports.run_log_path(out_dir))
    tickers_row = log.where(F.col("run_label") == label).where(F.col("status") == "completed").first()
    tickers = list(tickers_row.tickers or []) if tickers_row else []
    return _read_back(spark, exports.run_dir(out_dir, label), tickers)


def _read_back(spark: SparkSession, base: str, tickers: Sequence[str]) -> dict[str, DataFrame]:
    """The outputs in a run's folder. Listing the folders of all tickers takes a while, so a run does it once."""
    return {
        "enriched": exports.read_enriched_csv(spark, os.path.join(base, "enriched")),
        "performance_summary": exports.read_csv(spark, os.path.join(base, "performance_summary"), exports.SUMMARY_SCHEMA),
        "top_movers": exports.read_csv(spark, os.path.join(base, "top_movers"), exports.TOP_MOVERS_SCHEMA),
        "run_report": exports.read_report_json(spark, os.path.join(base, "run_report")),
        "quality_report": spark.read.parquet(os.path.join(base, "quality_report")),
        "clean_bars": spark.read.parquet(os.path.join(base, "clean_bars")),
        "quarantine": spark.read.parquet(os.path.join(base, "quarantine")),
        **_wide_views(spark, base, tickers),
    }


def _wide_views(spark: SparkSession, base: str, tickers: list[str]) -> dict[str, DataFrame]:
    from pyspark.sql import types as T

    prices = T.StructType([T.StructField("ts", T.TimestampNTZType())] + [T.StructField(t, T.DoubleType()) for t in tickers])
    matrix = T.StructType([T.StructField("ticker", T.StringType())] + [T.StructField(t, T.DoubleType()) for t in tickers])
    return {
        "combined_prices": exports.read_csv(spark, os.path.join(base, "combined_prices"), prices),
        "correlation_matrix": exports.read_csv(spark, os.path.join(base, "correlation_matrix"), matrix),
    }


def audit_trail(spark: SparkSession, out_dir: str, run_label: str | None = None) -> DataFrame:
    """The audit table (all runs, or one run's rows)."""
    audit = spark.read.parquet(exports.audit_path(out_dir))
    return audit if run_label is None else audit.where(F.col("run_label") == run_label)
