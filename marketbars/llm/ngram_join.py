"""Near-duplicate documents: a Jaccard join on word n-grams through MinHash bands."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.components import connected_components
from marketbars.llm.word_hashes import gram_hashes, mix, text_slices
from marketbars.operators.selection import guarded_broadcast
from marketbars.session import checkpoint_dir

NGRAM_WORDS = 5
MIN_SIMILARITY = 0.8
TARGET_RECALL = 0.999
MAX_HASHES = 256
# Hash functions behind a text's sketch; the bands use the first of them.
SKETCH_HASHES = 512
# Most sets, and about the most n-grams, that a block of a group holds when its links are counted.
BLOCK_SETS = 1024
BLOCK_GRAMS = 1 << 20


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Number of bands and rows per band that find a pair of this similarity with this recall.

    More rows per band mean fewer false candidates and more bands; this takes
    the most rows whose bands still fit in ``max_hashes``.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        hit = similarity**rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    if best is None:
        raise ValueError(f"no banding within {max_hashes} hashes reaches recall {recall}")
    return best


def _minima(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each text's n-grams, for texts that have any."""
    draw = np.random.default_rng(20_240_101)
    factors = draw.integers(0, 1 << 31, SKETCH_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = draw.integers(0, 1 << 32, SKETCH_HASHES, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    return np.stack([np.minimum.reduceat(short * f + o, starts) for f, o in zip(factors, offsets)], axis=1)


def _band_keys(minima: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per text and band."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(minima), 1))
    for row in range(rows):
        keys = mix(keys * np.uint64(31) + minima[:, row : bands * rows : rows].astype(np.uint64))
    return keys


def _sketches(minima: np.ndarray) -> np.ndarray:
    """Two bits of every minimum, 32 of them in a 64-bit word."""
    pairs = (minima & np.uint32(3)).astype(np.uint64).reshape(len(minima), -1, 32)
    return np.bitwise_or.reduce(pairs << np.arange(0, 64, 2, dtype=np.uint64), axis=2)


def _differences(sketch: str, other: str) -> Column:
    """In how many minima two sketches differ."""
    either = F.zip_with(sketch, other, lambda a, b: a.bitwiseXOR(b))
    odd_bits = F.lit(0x5555_5555_5555_5555)
    return F.aggregate(
        either,
        F.lit(0),
        lambda total, x: total + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(odd_bits)),
    )


def _most_differences(similarity: float, recall: float) -> int:
    """Differences that a pair of this similarity stays within, with this recall."""
    chance = (1 - similarity) * 3 / 4
    spread = math.sqrt(SKETCH_HASHES * chance * (1 - chance))
    return math.ceil(SKETCH_HASHES * chance + NormalDist().inv_cdf(recall) * spread)


def _gram_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts, the distinct n-gram hashes of each text in ascending order, and their bounds."""
    for part in text_slices(texts):
        starts, ends = part.word_spans()
        words = part.span_hashes(starts, ends, lower=True)
        grams, bounds = gram_hashes(words, part.per_text(starts), size)
        owner = np.repeat(np.arange(len(part)), np.diff(bounds))
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        yield grams[new], np.searchsorted(owner[new], np.arange(len(part) + 1))


def _lists(full: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """A list column: the next row of ``values`` where ``full`` is true, else an empty list."""
    ends = np.concatenate(([0], np.cumsum(full * values.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().view(np.int64)))


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per document (``id``, ``text``): number of n-grams, a hash of their set, band keys and sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for grams, bounds in _gram_sets(batch.column("text"), size):
                counts = np.diff(bounds)
                full = counts > 0
                whole = np.zeros(len(counts), np.uint64)
                minima = np.zeros((0, SKETCH_HASHES), np.uint32)
                if full.any():
                    whole[full] = np.add.reduceat(mix(grams), bounds[:-1][full])
                    minima = _minima(grams, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, len(counts)),
                        pa.array(counts.astype(np.int64)),
                        pa.array(mix(whole).view(np.int64)),
                        _lists(full, _band_keys(minima, bands, rows)),
                        _lists(full, _sketches(minima)),
                    ],
                    ["id", "n_grams", "set_hash", "bands", "sketch"],
                )
                first += len(counts)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, n_grams bigint, set_hash bigint, bands array<bigint>, sketch array<bigint>")


def _with_grams(docs: DataFrame, size: int) -> DataFrame:
    """Per document (``id``, ``text``): its sorted set of n-gram hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for grams, bounds in _gram_sets(batch.column("text"), size):
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))
                ids = batch.column("id").slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, sets], ["id", "grams"])
                first += len(ids)

    return docs.mapInArrow(collect, f"id {docs.schema['id'].dataType.simpleString()}, grams array<bigint>")


def _similarities(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """Exact Jaccard similarity of each pair (``a``, ``b``) from the full n-gram sets."""
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    return (
        pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
        .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
        .select("a", "b", (common / (F.size("grams_a") + F.size("grams_b") - common)).alias("similarity"))
    )


def _cell_links(cell: pa.Table, similarity: float) -> pa.Table:
    """Per set, its links to the sets of the other block, or within the block if the cell has only one."""
    low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
    cell = cell.take(np.argsort(cell.column("block").to_numpy(), kind="stable"))
    n_low = int((cell.column("block").to_numpy() == low).sum())
    sets = cell.column("grams").combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    distinct, places = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    held = np.zeros(len(distinct), np.int32)
    n_links = np.zeros(len(cell), np.int64)
    for at in range(n_low):
        others = at + 1 if low == high else n_low
        if others == len(cell):
            break
        own = places[bounds[at] : bounds[at + 1]]
        held[own] = 1
        common = np.add.reduceat(held[places[bounds[others] :]], bounds[others:-1] - bounds[others])
        held[own] = 0
        linked = common / (sizes[at] + sizes[others:] - common) >= similarity
        n_links[at] += linked.sum()
        n_links[others:] += linked
    return pa.table({"text_id": cell.column("text_id"), "n_links": n_links})


def _count_links(groups: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """How many sets of its group (``text_id``, ``component``) each set is similar to.

    Compares all pairs of a group on the full n-gram sets. A large group is
    dealt into blocks, and each pair of blocks is compared by itself, so
    neither memory nor a single task grows with the group, and no pair becomes
    a row.
    """
    sized = groups.join(grams.select(F.col("id").alias("text_id"), F.size("grams").alias("n")), "text_id")
    blocks = sized.groupBy("component").agg(
        F.count("*").alias("n_sets"),
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_GRAMS)).cast("int").alias("n_blocks"),
    )
    placed = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("text_id"), "n_blocks").cast("int"))
    cells = (
        placed.where("n_sets > 2")
        .join(grams.withColumnRenamed("id", "text_id"), "text_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "text_id", "grams")
    )

    def count(cell: pa.Table) -> pa.Table:
        return _cell_links(cell, similarity)

    id_type = groups.schema["text_id"].dataType.simpleString()
    counted = cells.groupBy("component", "low", "high").applyInArrow(count, f"text_id {id_type}, n_links bigint")
    # Two sets that make up a group have the one link that joined them.
    pairs = placed.where("n_sets = 2").select("text_id", F.lit(1).cast("bigint").alias("n_links"))
    return counted.union(pairs).groupBy("text_id").agg(F.sum("n_links").alias("n_links"))


def _grouped(docs: DataFrame, similarity: float, ngram_words: int, recall: float) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Signatures of all documents (``id``, ``text``), their distinct sets, the groups of sets, and the n-grams behind them."""
    checkpoint_dir(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    signed = _signatures(docs, ngram_words, bands, rows).checkpoint()
    sets = (
        signed.where("n_grams > 0")
        .groupBy("set_hash", "n_grams")
        .agg(
            F.min("id").alias("text_id"),
            F.count("*").alias("n_copies"),
            F.first("bands").alias("bands"),
            F.first("sketch").alias("sketch"),
        )
        .checkpoint()
    )

    members = sets.select("text_id", "n_grams", F.explode("bands").alias("band"))
    leaders = (
        members.groupBy("band")
        .agg(F.min(F.struct("text_id", "n_grams")).alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
        .select("band", F.col("leader.text_id").alias("leader"), F.col("leader.n_grams").alias("leader_grams"))
    )
    buckets = members.join(leaders, "band").checkpoint()
    to_leader = buckets.where("text_id <> leader").select(F.col("leader").alias("a"), F.col("text_id").alias("b"))
    in_buckets = buckets.select(F.col("text_id").alias("id")).distinct()
    grams = _with_grams(docs.join(guarded_broadcast(in_buckets), "id", "left_semi").dropDuplicates(["id"]), ngram_words).checkpoint()
    compared = _similarities(to_leader.distinct(), grams).checkpoint()
    links = compared.where(F.col("similarity") >= similarity).select("a", "b")

    labels = connected_components(links)
    placed = (
        buckets.join(compared.select(F.col("a").alias("leader"), F.col("b").alias("text_id"), "similarity"), ["leader", "text_id"], "left")
        .join(labels.withColumnRenamed("node", "text_id"), "text_id", "left")
        .join(labels.select(F.col("node").alias("leader"), F.col("component").alias("leader_group")), "leader", "left")
        .select(
            "band",
            "text_id",
            "n_grams",
            F.coalesce("similarity", F.lit(1.0)).alias("near"),
            F.coalesce("component", "text_id").alias("group"),
            F.coalesce("leader_group", "leader").alias("leader_group"),
            (F.col("text_id") == F.col("leader")).alias("leads"),
        )
    )
    placed = placed.join(sets.select("text_id", "sketch"), "text_id")
    apart = placed.where("group <> leader_group").select(
        "band", *(F.col(name).alias(f"{name}_2") for name in ("text_id", "n_grams", "near", "group", "sketch"))
    )
    left_over = (
        placed.where("not leads")
        .join(apart, "band")
        .where("group <> group_2")
        .where(_differences("sketch", "sketch_2") <= _most_differences(similarity, recall))
        .where(F.abs(F.col("near") - F.col("near_2")) <= 1 - similarity + 1e-9)
        .where(F.least("n_grams", "n_grams_2") >= similarity * F.greatest("n_grams", "n_grams_2") - 1e-9)
        .select(F.least("text_id", "text_id_2").alias("a"), F.greatest("text_id", "text_id_2").alias("b"))
        .distinct()
    )
    more = _similarities(left_over, grams).where(F.col("similarity") >= similarity).select("a", "b")
    # The pairs left over only join whole groups, so they are a small graph of their own.
    joined = (
        more.join(labels.select(F.col("node").alias("a"), F.col("component").alias("group_a")), "a", "left")
        .join(labels.select(F.col("node").alias("b"), F.col("component").alias("group_b")), "b", "left")
        .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
        .checkpoint()
    )
    merged = connected_components(joined).withColumnsRenamed({"node": "first", "component": "merged"})
    labels = labels.union(joined.select("a", "a").union(joined.select("b", "b"))).distinct()
    groups = labels.join(merged, F.col("component") == F.col("first"), "left").select(
        F.col("node").alias("text_id"), F.coalesce("merged", "component").alias("component")
    )
    return signed, sets.drop("bands", "sketch"), groups, grams


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = MIN_SIMILARITY,
    ngram_words: int = NGRAM_WORDS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Group documents whose sets of word n-grams are alike.

    Returns one row per input row: ``id_col``, ``group_id`` (the smallest id
    that a chain of links leads to), ``text_id`` (the smallest id with the same
    n-gram set), ``n_copies`` (rows with that set) and ``n_links`` (how many
    other sets of the group are similar to that set).

    Documents with equal sets collapse first, so copies cost nothing further.
    Sets that share a band hash are candidates. Within a band's bucket each
    set is compared with the bucket's smallest id, not with every other, so a
    bucket of g near copies costs g comparisons. A pair left over, in one
    bucket but in no common group yet, is compared directly, unless the
    distances of the two to the smallest id differ by more than a link allows
    (Jaccard distance obeys the triangle inequality), or their sketches of 512
    minima differ more than those of a linked pair do, with the same recall as
    the bands. These links make the groups; similar sets are always in one
    group, so ``n_links`` is then counted over all pairs within each.

    Words are split at ASCII white space and A-Z lower-cased. A text with
    fewer words than an n-gram is one n-gram. A null text counts as empty; a
    text without words has no n-grams, links to nothing and stays its own
    group. Ids must not be null; rows that repeat an id count as copies.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed, sets, groups, grams = _grouped(docs, similarity, ngram_words, recall)
    counts = _count_links(groups, grams, similarity)
    sets = sets.join(groups, "text_id", "left").join(counts, "text_id", "left")
    text_id = F.coalesce("text_id", "id")
    return signed.select("id", "set_hash", "n_grams").join(sets, ["set_hash", "n_grams"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", text_id).alias("group_id"),
        text_id.alias("text_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicate texts of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Keep, of each group of near-duplicate documents, the one with the smallest id.

    Documents are told apart by id and text, so null and repeated ids are no
    obstacle; a null id is the smallest. Of equal rows one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    signed, sets, groups, _ = _grouped(
        docs.select(key.alias("id"), "text"), MIN_SIMILARITY, NGRAM_WORDS, TARGET_RECALL
    )
    first = sets.join(groups, "text_id", "left").select("set_hash", "n_grams", F.coalesce("component", "text_id").alias("first"))
    others = signed.join(first, ["set_hash", "n_grams"]).where("id <> first").select("id").distinct()
    left = docs.select(key.alias("id"), F.struct("*").alias("doc")).join(guarded_broadcast(others.checkpoint()), "id", "left_anti")
    repeated = guarded_broadcast(signed.groupBy("id").count().where("count > 1").select("id").checkpoint())
    once = left.join(repeated, "id", "left_anti")
    return once.union(left.join(repeated, "id", "left_semi").dropDuplicates(["id"])).select("doc.*")
