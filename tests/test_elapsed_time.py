"""Elapsed times and bar-time shapes that a clock change or a stray newline could upset."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars.functions.bar_time import parse_bar_time
from marketbars.operators.clusters import correlation_clusters


def test_bar_time_with_a_trailing_newline_is_invalid(spark):
    times = spark.createDataFrame([("2024-01-02T00:00:00-05:00",), ("2024-01-02T00:00:00-05:00\n",)], "t string")
    assert [r.ts is None for r in times.select(parse_bar_time(F.col("t")).alias("ts")).collect()] == [False, True]


def test_clusters_follow_a_chain(spark):
    pairs = [(a, b, 1.0 if a == b else 0.1) for a in "ABCD" for b in "ABCD"]
    linked = {("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")}
    rows = [(a, b, 0.95 if (a, b) in linked else c) for a, b, c in pairs]
    table = spark.createDataFrame(rows, "ticker_a string, ticker_b string, correlation double")
    got = {(r.ticker, r.cluster_id, r.size) for r in correlation_clusters(table).collect()}
    assert got == {("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)}
