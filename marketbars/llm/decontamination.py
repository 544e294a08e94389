"""Find documents that hold benchmark passages, by latent semantic retrieval and a word-level check."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.word_hashes import text_slices
from marketbars.operators.selection import guarded_broadcast
from marketbars.session import checkpoint_dir

# Benchmark pieces are worked through in blocks of this many, which bounds what
# travels to every task. A longer item is cut into pieces of PIECE_WORDS.
BLOCK_PIECES = 256
PIECE_WORDS = 64

# Dimensions of the latent space, enough for every piece of a block to have its
# own, and the least cosine of a candidate in it.
RANK = 256
MIN_COSINE = 0.3
# Terms in more than this share of passages say little about any piece.
COMMON_SHARE = 0.01
# A passage enters the term matrix if its terms weigh at least this share of
# what the lightest piece weighs.
MIN_WEIGHT_SHARE = 0.5

# Share of a piece's words that a passage must hold in their order: this much
# proves a copy; this much does if the piece's answer is there as well.
SURE_SHARE = 0.8
PARAPHRASE_SHARE = 0.6
ANSWER_SHARE = 0.75


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first row, the hash of every word, and the bounds of each text's words."""
    for part in text_slices(texts):
        starts, ends = part.word_spans()
        yield part.first, part.span_hashes(starts, ends, lower=True), part.per_text(starts)


@dataclass
class Piece:
    """Up to PIECE_WORDS words of a benchmark item; its last sentence, from word ``answer`` on, is the answer."""

    item: int
    words: np.ndarray
    answer: int


def _pieces(items: list) -> list[Piece]:
    found = []
    for item, text in items:
        for _, words, _ in _words(pa.array([text or ""])):
            ends = [i + 1 for i, word in enumerate((text or "").encode().split()[:-1]) if word[-1] in b".?!:"]
            for cut in np.array_split(np.arange(len(words)), -(-len(words) // PIECE_WORDS) or 1):
                if len(cut):
                    last = cut[-1] == len(words) - 1
                    answer = max(0, ends[-1] - int(cut[0])) if last and ends else len(cut)
                    found.append(Piece(item, words[cut], answer))
    return found


def _find(words: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Where each word would stand among the sorted ``terms``, the last place at most.

    Hashes spread evenly, so their leading bits lead to within a few places.
    """
    lead = np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)
    first = np.append(np.searchsorted(terms, lead), len(terms))
    at = np.minimum(first[words >> np.uint64(48)], len(terms) - 1)
    for _ in range(int(np.diff(first).max())):
        at += (terms[at] < words) & (at < len(terms) - 1)
    return at


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys, kind="stable")
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _passage_terms(words: np.ndarray, cuts: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Distinct (text, passage, term) triples of a slice, as rows in order.

    Passage n of a text holds its words from n * PIECE_WORDS on, twice
    PIECE_WORDS of them, so any PIECE_WORDS words in a row lie within one.
    """
    at = _find(words, terms)
    hits = np.flatnonzero(terms[at] == words)
    text = np.searchsorted(cuts, hits, side="right") - 1
    half = (hits - cuts[text]) // PIECE_WORDS
    keys = _distinct((text << 44) | (half << 20) | at[hits])
    inner = (keys >> 20) & 0xFF_FFFF > 0
    keys = _distinct(np.concatenate((keys, keys[inner] - (1 << 20))))
    return np.stack((keys >> 44, (keys >> 20) & 0xFF_FFFF, keys & 0xF_FFFF), axis=1)


def _common_in_order(piece: list[int], passage: list[int]) -> np.ndarray:
    """Which words of the piece lie on a longest common subsequence with the passage.

    A bit-parallel pass over the passage: the row holds one bit per word of the
    piece, and a cleared bit is a word by which the subsequence grows.
    """
    where: dict[int, int] = {}
    for i, word in enumerate(piece):
        where[word] = where.get(word, 0) | (1 << i)
    row = full = (1 << len(piece)) - 1
    for word in passage:
        match = row & where.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return np.array([not row >> i & 1 for i in range(len(piece))])


def _weights(counts: np.ndarray, passages: int, own: list[np.ndarray]) -> np.ndarray:
    """How much rarer than common each term is; less is asked for where a piece has common words only."""
    rarity = np.log((passages + 1) / (counts + 1))
    common = min(-np.log(COMMON_SHARE), min(rarity[terms].max() for terms in own) / 2)
    return np.maximum(rarity - common, 0).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _term_counts(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many passages of the corpus each term occurs, and how many passages there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, passages = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for _, words, cuts in _words(batch.column("text")):
                found += np.bincount(_passage_terms(words, cuts, terms)[:, 2], minlength=len(terms))
                passages += int(np.maximum(-(-np.diff(cuts) // PIECE_WORDS), 1).sum())
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(found[used], passages))], ["term", "passages"]
        )

    rows = docs.mapInArrow(count, "term bigint, passages bigint").groupBy("term").agg(F.sum("passages")).collect()
    counts = dict(map(tuple, rows))
    return np.array([counts.get(i, 0) for i in range(len(terms))]), counts.get(-1, 0)


def _heavy_passages(docs: DataFrame, terms: np.ndarray, weights: np.ndarray, least: float) -> DataFrame:
    """Passages whose terms weigh enough to hold a piece: their words, and the numbers of their terms."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, cuts in _words(batch.column("text")):
                text, passage, term = _passage_terms(words, cuts, terms).T
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (passage[1:] != passage[:-1])
                begins = np.flatnonzero(new)
                if not len(begins):
                    continue
                heavy = np.add.reduceat(weights[term] ** 2, begins) >= least
                ends = np.append(begins[1:], len(text))
                chosen = begins[heavy]
                spans = [
                    slice(cuts[t] + p * PIECE_WORDS, min(cuts[t] + (p + 2) * PIECE_WORDS, cuts[t + 1]))
                    for t, p in zip(text[chosen], passage[chosen])
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(text[chosen] + first)),
                        pa.array([words[span].view(np.int64) for span in spans], pa.list_(pa.int64())),
                        pa.array([term[a:b] for a, b in zip(chosen, ends[heavy])], pa.list_(pa.int64())),
                    ],
                    ["id", "words", "terms"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(select, f"id {id_type}, words array<bigint>, terms array<bigint>")


def _tf_idf(terms: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """One row of unit length per list of terms."""
    rows = np.zeros((len(terms), len(weights)), np.float32)
    for row, own in zip(rows, terms):
        values = weights[own]
        row[own] = values / max(np.sqrt(values @ values), 1e-12)
    return rows


def _latent_space(passages: DataFrame, pieces: np.ndarray, weights: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix A, by a randomised range finder.

    Each task multiplies its own rows of A into A'(A X) for a narrow random X;
    the sum over tasks, a row per term, comes to the driver, whose size the
    number of terms and the rank bound. The pieces themselves count as rows.
    """
    rank = min(rank, len(weights))
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((len(weights), rank)))[0].astype(np.float32)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros_like(basis), np.zeros(len(weights), bool)
        for batch in batches:
            terms = [row.values.to_numpy() for row in batch.column("terms")]
            for at in range(0, len(terms), 512):
                rows = _tf_idf(terms[at : at + 512], weights)
                total += rows.T @ (rows @ basis)
                seen |= rows.any(axis=0)
        used = np.flatnonzero(seen)
        ends = np.arange(0, len(used) * rank + 1, rank, dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(total[used].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(used), lists], ["term", "row"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("term", kind="stable")
        terms, begins = np.unique(rows["term"], return_index=True)
        return pd.DataFrame({"term": terms, "row": list(np.add.reduceat(np.stack(rows["row"]), begins))})

    parts = passages.select("terms").mapInArrow(multiply, "term bigint, row array<float>")
    sums = parts.groupBy(F.col("term") % 64).applyInPandas(add, "term bigint, row array<float>")
    product = pieces.T @ (pieces @ basis)
    for row in sums.toLocalIterator():
        product[row["term"]] += np.array(row["row"], np.float32)
    return np.linalg.qr(product)[0]


def _search(passages: DataFrame, pieces: list[Piece], own_terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> DataFrame:
    """Passages near a piece in the latent space that hold its words in order."""
    targets = _unit(own_terms @ basis)
    words = [piece.words.tolist() for piece in pieces]
    answers, items = [piece.answer for piece in pieces], np.array([piece.item for piece in pieces])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [row.values.to_numpy() for row in batch.column("terms")]
            found = []
            for at in range(0, len(terms), 512):
                cosines = _unit(_tf_idf(terms[at : at + 512], weights) @ basis) @ targets.T
                for row, piece in np.argwhere(cosines >= MIN_COSINE):
                    passage = batch.column("words")[at + row].values.to_numpy().view(np.uint64).tolist()
                    common = _common_in_order(words[piece], passage)
                    share, answer = common.mean(), common[answers[piece] :]
                    answered = not len(answer) or answer.mean() >= ANSWER_SHARE
                    if share >= SURE_SHARE or (share >= PARAPHRASE_SHARE and answered):
                        found.append((at + row, items[piece], float(cosines[row, piece]), float(share)))
            rows, item, cosine, share = map(list, zip(*found)) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(item, pa.int64()), pa.array(cosine, pa.float64()), pa.array(share, pa.float64())],
                ["id", "item", "cosine", "word_share"],
            )

    id_type = passages.schema["id"].dataType.simpleString()
    return passages.mapInArrow(match, f"id {id_type}, item bigint, cosine double, word_share double")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank: int = RANK) -> DataFrame:
    """Documents that hold a benchmark item, whole or with some words changed.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row per document
    and item found: ``id_col``, ``item_id``, ``cosine`` and ``word_share`` (of
    the best passage; the share of the item's words that stand there in order).

    The corpus is cut into overlapping passages. Terms are the benchmark's
    words, weighted by how rare they are among all passages. Passages too light
    to hold an item are left aside; the others span the latent space, in which
    the candidates for each item are searched. A candidate counts if it holds
    most of the item's words in order, or fewer and the item's last sentence.

    Words are split at ASCII white space and A-Z lower-cased. Items without a
    word and null or empty texts match nothing. Repeated items and documents
    give one row.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], f"id {docs.schema['id'].dataType.simpleString()}, item bigint, cosine double, word_share double")
    block: list[Piece] = []

    def search_block() -> DataFrame:
        terms = np.unique(np.concatenate([piece.words for piece in block]))
        counts, passages = _term_counts(docs, terms)
        own = [np.unique(np.searchsorted(terms, piece.words)) for piece in block]
        weights = _weights(counts, passages, own)
        least = MIN_WEIGHT_SHARE * min((weights[terms_] ** 2).sum() for terms_ in own)
        heavy = _heavy_passages(docs, terms, weights, least).checkpoint()
        own_terms = _tf_idf(own, weights)
        return _search(heavy, block, own_terms, weights, _latent_space(heavy, own_terms, weights, rank))

    for row in benchmark.select("item_id", "text").dropna(subset=["item_id"]).toLocalIterator():
        block += _pieces([tuple(row)])
        if len(block) >= BLOCK_PIECES:
            found, block = found.union(search_block()), []
    if block:
        found = found.union(search_block())
    return (
        found.groupBy("id", "item")
        .agg(F.max("cosine").alias("cosine"), F.max("word_share").alias("word_share"))
        .select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "cosine", "word_share")
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """The items of the ``benchmark`` table that stand in ``documents``, with the document of each."""
    return contaminated(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = contaminated(docs, benchmark).select("doc_id").distinct().checkpoint()
    return docs.join(guarded_broadcast(found), "doc_id", "left_anti").select(docs.columns)
