"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.session import work_dir
from marketbars.sources.exports import store


def _with_smallest(links: DataFrame) -> DataFrame:
    """Add to each link (node, other) the smallest node among ``node`` and all its others."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return links.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two columns of one type) with its component's smallest node.

    Returns ``node`` and ``component``. Alternates two steps until nothing
    changes: each node links its larger neighbours to its smallest one, then
    its smaller neighbours. Links only ever move towards the smallest node, so
    their number does not grow, and a chain of length n takes about log(n)
    rounds. Minima are pre-aggregated, and a node with very many links is a
    skewed join key that adaptive execution splits. Each round's links are written as
    a table in the shared checkpoint folder; a small one is read back in few tasks. Links from a node to itself count as a component of one; links
    with a null end are ignored.
    """
    path = work_dir(edges.sparkSession, "components")
    first, second = edges.columns[:2]
    edges = edges.select(F.col(first).alias("node"), F.col(second).alias("other")).dropna()
    links = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    links = store(links, f"{path}/0")
    before = None
    for step in count(1):
        both = links.union(links.select("other", "node"))
        larger = _with_smallest(both).where("other >= node")
        linked = larger.select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        smaller = _with_smallest(linked)
        moved = smaller.select("node", F.col("smallest").alias("other")).union(
            smaller.select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        )
        links = store(moved.distinct(), f"{path}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.groupBy("node").agg(F.min("other").alias("component"))
