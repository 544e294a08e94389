"""A Merkle manifest of a table: one root digest for all rows, and for each row the proof that it belongs to it.

The rows of a group are the leaves of the group's tree, and the groups' roots
are the leaves of one more tree. Trees are worked through by time-forward
processing. Nodes are labelled so that children come before their parent: by
the last leaf below them, then by level. A sweep in that order keeps a
priority queue of digests on their way to parents. A second sweep in reverse
order keeps one of proofs on their way to children.

Either sweep takes ``BLOCK_LEVELS`` levels at a time. Spark deals the blocks of
leaves out and sorts them by label, which is the part of the queue outside of
memory; inside a task at most one message a level waits. The blocks' own
digests are the leaves of the next, much smaller sweep.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.selection import guarded_broadcast
from marketbars.session import work_dir
from marketbars.sources.exports import store

BLOCK_LEVELS = 12

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_STEPS = "array<struct<left:string,right:string>>"
_NODES = "tree string, block bigint, size bigint, last bigint, level int, left string, right string, digest string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; a null as ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(
        proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]).cast("binary"), 256)
    )


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "").cast("binary"), 256)


def _levels(size: int) -> int:
    """Levels above the leaves that one sweep adds to a tree of so many leaves."""
    return min(BLOCK_LEVELS, (size - 1).bit_length())


def _last_leaf(place: int, level: int, size: int) -> int:
    return min((place + 1) << level, size) - 1


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes above the given leaves, which come in order; the highest of each block carry their own digest.

    A message in the queue holds the label of the node it goes to, then its own place and digest.
    """
    queue: list[tuple[int, int, int, str]] = []
    now: tuple | None = None
    out: list[tuple] = []

    def process(before: float) -> None:
        """Form every node whose leaves all lie before this place."""
        tree, block, size = now
        while queue and queue[0][0] < before:
            last, level, place, left = heappop(queue)
            right = heappop(queue)[3] if queue and queue[0][:2] == (last, level) else ""
            send(place >> 1, level, last, left, right, hashlib.sha256((left + right).encode()).hexdigest())

    def send(place: int, level: int, last: int, left: str, right: str, digest: str) -> None:
        tree, block, size = now
        top = level == _levels(size)
        if level or top:
            out.append((tree, block, size, last, level, left, right, digest if top else None))
        if not top:
            heappush(queue, (_last_leaf(place >> 1, level + 1, size), level + 1, place, digest))

    def written() -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in _NODES.split(", ")])

    for batch in batches:
        for tree, place, size, digest in zip(*(column.to_pylist() for column in batch.columns)):
            block = (tree, place >> BLOCK_LEVELS, size)
            if block != now:
                if now:
                    process(math.inf)
                now = block
            process(place)
            send(place, 0, place, "", "", digest)
        yield written()
    if now:
        process(math.inf)
        yield written()


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaves with their proofs. Nodes come in reverse order, each block's own proof before all of them.

    A message in the queue holds the label of the node it goes to, negated, and the proof from that node up.
    """
    queue: list[tuple[int, int, tuple]] = []
    for batch in batches:
        lefts, rights, ends = [], [], [0]
        sizes, lasts, levels, left, right, given = (batch.column(i).to_pylist() for i in range(2, 8))
        for i, level in enumerate(levels):
            last = lasts[i]
            if given[i] is not None:
                proof = tuple((step["left"], step["right"]) for step in given[i])
                heappush(queue, (-last, 1 - level, proof))
                continue
            proof = heappop(queue)[2]
            if level == 0:
                lefts += [step[0] for step in proof]
                rights += [step[1] for step in proof]
                ends.append(len(lefts))
                continue
            # The left child ends in the middle of the leaves that the node could have.
            middle = (last >> level << level) + (1 << level - 1) - 1
            if right[i]:
                heappush(queue, (-last, 1 - level, ((left[i], ""), *proof)))
                heappush(queue, (-middle, 1 - level, (("", right[i]), *proof)))
            else:
                heappush(queue, (-last, 1 - level, (("", ""), *proof)))
        leaves = batch.filter(pa.array([level == 0 for level in levels]))
        steps = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], fields=list(_STEP))
        proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
        yield pa.RecordBatch.from_arrays([leaves.column(0), leaves.column(8), proofs], ["tree", "row", "proof"])


def _placed(leaves: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """``leaves`` with ``place``, their number within the tree in the given order, and ``size``, that of the tree's leaves.

    Rows are range-partitioned and numbered in their partition; the partitions' counts give the rest.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = store(ranged.withColumn("number", F.monotonically_increasing_id()), path)
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    tree = Window.partitionBy("tree")
    counts = numbered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "part", "first", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.sum("rows").over(tree).alias("size"))
    return numbered.join(guarded_broadcast(counts), ["tree", "part"]).select(
        *leaves.columns, (F.col("number") - F.col("first") + F.col("earlier")).alias("place"), "size"
    )


def hash_forest(leaves: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Proofs for all leaves of many trees, and the trees' roots.

    ``leaves`` has ``tree`` (not null), ``digest`` and ``row``; ``order`` names
    the columns that put a tree's leaves in order. Returns ``tree``, ``row`` and
    ``proof`` for every leaf, and ``tree`` and ``digest`` for every tree.
    """
    path = work_dir(leaves.sparkSession, "merkle")
    level = store(_placed(leaves, order, f"{path}/ordered").select("tree", "place", "size", "digest", "row"), f"{path}/leaves-0")
    largest = level.agg(F.max("size")).first()[0] or 1
    sweeps = max(1, math.ceil((largest - 1).bit_length() / BLOCK_LEVELS))
    block = F.shiftright("place", BLOCK_LEVELS).alias("block")
    levels, nodes = [level], []
    for sweep in range(sweeps):
        dealt = levels[sweep].select("tree", "place", "size", "digest", block).repartition("tree", "block")
        sorted_leaves = dealt.sortWithinPartitions("tree", "place").drop("block")
        nodes.append(store(sorted_leaves.mapInArrow(_forward, _NODES), f"{path}/nodes-{sweep}"))
        tops = nodes[sweep].where(F.col("digest").isNotNull())
        blocks = F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).cast("bigint")
        levels.append(tops.select("tree", F.col("block").alias("place"), blocks.alias("size"), "digest", F.struct("last", "level").alias("row")))

    proofs = levels[-1].select("tree", "row", F.array().cast(_STEPS).alias("proof"))
    for sweep in reversed(range(sweeps)):
        level = levels[sweep]
        row_type = level.schema["row"].dataType.simpleString()
        no_steps, no_row = F.lit(None).cast(_STEPS), F.lit(None).cast(row_type)
        digests = (F.lit(None).cast("string"),) * 2
        inner = nodes[sweep].where("level > 0").select("tree", "block", "size", "last", "level", "left", "right", no_steps, no_row)
        own = level.select("tree", block, "size", "place", F.lit(0), *digests, no_steps, "row")
        given = F.shiftright("row.last", BLOCK_LEVELS)
        above = proofs.select("tree", given, F.lit(0).cast("bigint"), "row.last", F.col("row.level") + 1, *digests, "proof", no_row)
        rows = inner.union(own).union(above).toDF("tree", "block", "size", "last", "level", "left", "right", "proof", "row")
        down = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", F.desc("last"), F.desc("level"))
        proofs = down.mapInArrow(_backward, f"tree string, row {row_type}, proof {_STEPS}")
    return proofs, levels[-1].select("tree", "digest")


def build_manifest(
    docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang", carry: Sequence[str] = ()
) -> DataFrame:
    """Every row's place in a Merkle tree over the whole table.

    Returns ``id_col``, the columns in ``carry``, ``leaf`` (the digest of
    ``columns``), ``subroot`` (of the row's group), ``root`` (of the table) and
    ``proof``: for each level from the leaf up, the sibling to the ``left`` or
    ``right``, empty where there is none.

    Rows of a group are ordered by ``id_col``, nulls first, and rows with the
    same id by their digest; groups by their value, null first. An empty table
    has no rows and no root.
    """
    row = F.struct(id_col, *carry, F.col("leaf"))
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.withColumn("leaf", row_digest(*columns)).select(
        group.alias("tree"), F.col("leaf").alias("digest"), row.alias("row"), F.col(id_col).alias("id")
    )
    path = work_dir(docs.sparkSession, "merkle-rows")
    proofs, subroots = hash_forest(store(leaves, path), ["id", "digest"])
    groups = subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree", "digest").alias("row"), F.col("tree").alias("id"))
    group_proofs, roots = hash_forest(groups, ["id"])
    root = roots.first()
    above = group_proofs.select(
        "row.tree",
        F.col("row.digest").alias("subroot"),
        F.lit(root and root.digest).cast("string").alias("root"),
        F.col("proof").alias("above"),
    )
    return proofs.join(guarded_broadcast(above), "tree").select(
        "row.*", "subroot", "root", F.concat("proof", "above").alias("proof")
    )
