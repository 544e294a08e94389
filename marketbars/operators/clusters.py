"""Clusters of strongly correlated tickers: the connected components of the graph of their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.components import connected_components
from marketbars.session import checkpoint_dir


def correlation_clusters(pairs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Tickers grouped by chains of pairs correlated at ``threshold`` or more; ``cluster_id`` is the smallest of them."""
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.checkpoint()
    # A ticker linked to itself keeps its place when nothing else links to it.
    linked = (F.col("ticker_a") == F.col("ticker_b")) | (F.col("correlation") >= threshold)
    found = connected_components(pairs.where(linked).select("ticker_a", "ticker_b"))
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(
        F.col("node").alias("ticker"), F.col("component").alias("cluster_id"), "size"
    )
