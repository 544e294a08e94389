"""Whole runs: written outputs read back, appended audit rows, restartable upserts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from marketbars.plans import daily_etl
from marketbars.sources import exports


def test_run_lists_the_ticker_folders_once(spark, sf0001, scratch, monkeypatch):
    read, listed = exports.read_enriched_csv, []
    monkeypatch.setattr(exports, "read_enriched_csv", lambda spark, path: listed.append(path) or read(spark, path))
    daily_etl.daily_bar_etl(spark, sf0001, os.path.join(scratch, "out"))
    assert len(listed) == 1


def test_failed_run_keeps_earlier_outputs(spark, sf001, scratch):
    out_dir = os.path.join(scratch, "out")
    daily_etl.daily_bar_etl(spark, sf001, out_dir, run_label="first")
    with pytest.raises(AnalysisException):
        daily_etl.daily_bar_etl(spark, os.path.join(scratch, "missing"), out_dir, run_label="second")
    assert daily_etl.latest_completed_run(spark, out_dir) == "first"
    assert daily_etl.register_views(spark, out_dir).count() > 0


def test_run_of_a_list_without_bars(spark, sf0001, scratch):
    report = daily_etl.daily_bar_etl(spark, sf0001, os.path.join(scratch, "out"), list_name="no such list").first()
    assert report.tickers_processed == []
    assert [report.top_performer, report.top_return_percent, report.worst_performer, report.worst_return_percent] == [None] * 4


def test_tables_wider_than_spark_reads_by_default(spark, scratch):
    names = [f"T{i}" for i in range(21_000)]
    path = os.path.join(scratch, "wide")
    values = F.transform(F.sequence(F.lit(1), F.lit(len(names))), lambda i: F.when(i != 2, i.cast("double")))
    exports.write_wide_csv(spark.range(3).select("id", values.alias("values")), F.col("id"), ["id", *names], path)
    schema = T.StructType([T.StructField("id", T.LongType()), *(T.StructField(name, T.DoubleType()) for name in names)])
    rows = exports.read_csv(spark, path, schema).select("id", "T0", "T1", "T20999").collect()
    assert sorted(map(tuple, rows)) == [(i, 1.0, None, 21_000.0) for i in range(3)]
