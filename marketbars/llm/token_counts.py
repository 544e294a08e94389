"""Count the tokens of texts from the piece counts of their distinct pre-tokens.

A pre-token is a stretch of text that no piece of the vocabulary crosses: a run
of spaces with the word after it, or a run of line breaks. So a text has as
many pieces as its pre-tokens together. Each distinct pre-token is split into
pieces once for the whole corpus, and no text is ever turned into token ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.word_hashes import TextSlice, mix, text_slices
from marketbars.session import work_dir

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
# A pre-token in more than one in this many of all (document, pre-token) pairs
# is common. There can't be more common ones than this, so their piece counts
# are small enough to send to every task; all others meet their documents in a join.
COMMON = 200_000
BATCH_WORDS = 10_000

_SPACE_MARK = "▁"


def read_model(tokenizer_dir: str | None = None, file: str = MODEL_FILE) -> bytes:
    """Content of a sentencepiece model; the folder defaults to ``TOKENIZER_DIR``. It travels with the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file), "rb") as source:
        return source.read()


class PieceCounter:
    """Number of pieces of pre-tokens under a sentencepiece model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A line break in front keeps the model from adding its own space there.
        self.before = len(self.processor.encode("\n"))

    def check(self) -> None:
        """Raise an error if some piece crosses the borders at which texts are cut."""
        for i in range(self.processor.get_piece_size()):
            piece = self.processor.id_to_piece(i)
            if _SPACE_MARK in piece.lstrip(_SPACE_MARK) or "\n" in piece[:-1] or "\n" in piece[1:]:
                raise ValueError(f"the vocabulary has a piece that joins words or lines: {piece!r}")

    def count(self, words: list[str]) -> list[int]:
        return [len(ids) - self.before for ids in self.processor.encode(["\n" + word for word in words], num_threads=1)]


def _pre_tokens(part: TextSlice) -> np.ndarray:
    """Where pre-tokens begin. They follow each other without gaps, so each ends where the next begins."""
    space, line = part.data == 0x20, part.data == 0x0A
    begins = np.zeros(len(part.data) + 1, bool)
    begins[1:-1] = (space[1:] & ~space[:-1]) | (line[1:] != line[:-1])
    begins[part.bounds] = True
    return np.flatnonzero(begins[:-1])


def _frequencies(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and frequency of each text's distinct pre-tokens; all begins, and one begin for each row."""
    begins = _pre_tokens(part)
    hashes = part.span_hashes(begins, np.append(begins[1:], len(part.data)))
    texts = np.repeat(np.arange(len(part)), np.diff(part.per_text(begins)))
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return texts[first], hashes[first].view(np.int64), np.diff(np.append(first, len(order))), begins, order[first]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's distinct pre-tokens, with the number of its texts that hold them."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            if not len(part.data):
                continue
            _, hashes, _, begins, rows = _frequencies(part)
            found, first, texts = np.unique(hashes, return_index=True, return_counts=True)
            offsets = np.append(begins, len(part.data)).astype(np.int64)
            words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(part.data))
            words = words.take(pa.array(rows[first])).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found), words, pa.array(texts)], ["hash", "word", "texts"])


def piece_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """Each distinct pre-token's ``hash``, ``pieces``, and the number of ``texts`` that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model)
        for batch in batches:
            for at in range(0, len(batch), BATCH_WORDS):
                part = batch.slice(at, BATCH_WORDS)
                pieces = pa.array(counter.count(part.column(1).to_pylist()), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pieces, part.column(2)], ["hash", "pieces", "texts"])

    distinct = texts.mapInArrow(_distinct_words, "hash bigint, word string, texts bigint")
    return distinct.groupBy("hash", "word").agg(F.sum("texts").alias("texts")).mapInArrow(count, "hash bigint, pieces int, texts bigint")


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every text: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Strings of special tokens count as ordinary text. A null or empty text has
    no tokens. Rows that share an id, nulls included, add up to one row.

    Pre-tokens are told apart by 64-bit hashes. The table of piece counts is
    written to the shared checkpoint folder before documents are summed.
    """
    PieceCounter(model).check()
    spark = docs.sparkSession
    # The model puts a space before every text that isn't empty.
    text = F.when(F.octet_length(text_col) > 0, F.concat(F.lit(" "), F.col(text_col)))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    path = work_dir(spark, "piece-counts")
    piece_counts(texts, model).write.parquet(path)
    pieces = spark.read.parquet(path)

    total = pieces.agg(F.sum("texts")).first()[0] or 0
    is_common = F.col("texts") * COMMON > total
    common = pieces.where(is_common).select("hash", "pieces").toArrow().combine_chunks().sort_by("hash")
    known = spark.sparkContext.broadcast((common["hash"].to_numpy(), common["pieces"].to_numpy()))

    def sum_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text a row with the sum over its common pre-tokens, and a row for each of the others."""
        hashes_known, pieces_known = known.value
        for batch in batches:
            for part in text_slices(batch.column(1)):
                of, hashes, times, _, _ = _frequencies(part)
                at = np.minimum(np.searchsorted(hashes_known, hashes), max(len(hashes_known) - 1, 0))
                found = hashes_known[at] == hashes if len(hashes_known) else np.zeros(len(hashes), bool)
                sums = np.bincount(of[found], times[found] * pieces_known[at[found]], len(part)).astype(np.int64)
                sizes = np.diff(part.bounds)
                own, rare = np.arange(len(part)), ~found
                # A text's own row takes part in the join zero times, so any hash will do that spreads such rows.
                spread = mix(part.bounds[:-1].astype(np.uint64)).view(np.int64)
                none = np.zeros(int(rare.sum()), np.int64)
                ids = batch.column(0).take(pa.array(part.first + np.concatenate((own, of[rare]))))
                columns = [(spread, hashes[rare]), (own * 0, times[rare]), (sums, none), (np.maximum(sizes - 1, 0), none)]
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(np.concatenate(pair)) for pair in columns)], ["id", "hash", "times", "known", "bytes"]
                )

    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(sum_common, f"id {id_type}, hash bigint, times bigint, known bigint, bytes bigint")
    tokens = F.col("known") + F.when(F.col("times") > 0, F.col("times") * F.col("pieces")).otherwise(0)
    return (
        found.join(pieces.where(~is_common).select("hash", "pieces"), "hash", "left")
        .groupBy("id")
        .agg(F.sum("bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
        .withColumnRenamed("id", id_col)
    )


def token_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is too long for a context of ``MAX_TOKENS``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, read_model()).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
