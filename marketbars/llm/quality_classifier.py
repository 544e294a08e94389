"""Grades documents by an ordinal regression on hashed words, learned from rated ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.word_hashes import TextSlice, text_slices

# The model is fitted on at most this many rated documents, chosen by a hash of their id.
MAX_RATED = 20_000
HASH_BITS = 18
# Documents whose chance of the best grade is lower are rejected.
MIN_CHANCE = 0.5

PASSES = 6
BATCH = 64
STEP = 1.0
L1 = 5.0
SHARE_STEPS = 10

# Byte classes: 0 white space, 1 letters, digits and everything beyond ASCII, 2 symbols.
_CLASS = np.full(256, 2, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and class of every run of one byte class, without white space."""
    if not len(part.data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
    kinds = _CLASS[part.data]
    new = np.ones(len(kinds) + 1, bool)
    new[1:-1] = kinds[1:] != kinds[:-1]
    new[part.bounds] = True
    cuts = np.flatnonzero(new)
    kind = kinds[cuts[:-1]]
    return cuts[:-1][kind > 0], cuts[1:][kind > 0], kind[kind > 0]


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: the distinct feature numbers of each text, and their bounds.

    Features are the words and symbol runs of the text, hashed, and two shares
    in steps of a tenth: of symbols among the tokens, and of words equal to
    the word before.
    """
    for part in text_slices(texts):
        starts, ends, kinds = _tokens(part)
        hashes = part.span_hashes(starts, ends, lower=True)
        cuts = part.per_text(starts)
        owner = np.repeat(np.arange(len(part)), np.diff(cuts))
        sizes = np.maximum(np.diff(cuts), 1)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        symbols = np.bincount(owner, kinds == 2, len(part)) / sizes
        repeats = np.bincount(owner, again, len(part)) / sizes
        shape = (1 << HASH_BITS) + np.stack(
            (np.ceil(symbols * SHARE_STEPS), SHARE_STEPS + 1 + np.ceil(repeats * SHARE_STEPS)), axis=1
        )
        numbers = np.concatenate(((hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), shape.astype(np.int64).ravel()))
        keys = np.unique((np.concatenate((owner, np.repeat(np.arange(len(part)), 2))) << 32) | numbers)
        yield (keys & 0xFFFF_FFFF).astype(np.int32), np.searchsorted(keys >> 32, np.arange(len(part) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class OrdinalModel:
    """P(grade > j) = sigmoid(score - thresholds[j]); the weights behind the score are shared by all grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(self.weights[numbers], dtype=np.float64)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above 0, above 1 and so on, one column each."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by steps that adapt to each weight (FTRL-proximal).

    The penalty leaves a weight at zero until the rated documents speak for it,
    so that the many words without meaning for the grade don't add up in long
    texts.
    """
    size = (1 << HASH_BITS) + 2 * (SHARE_STEPS + 1)
    model = OrdinalModel(np.zeros(size), np.zeros(n_grades - 1))
    above = np.array([(grades > j).mean() for j in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    model.thresholds = np.log((1 - above) / above)
    pulls, squares, threshold_squares = np.zeros(size), np.zeros(size), np.full(n_grades - 1, 1.0)
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        shuffled = order.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            chosen = shuffled[at : at + BATCH]
            numbers = np.concatenate([rows[i] for i in chosen])
            bounds = np.concatenate(([0], np.cumsum([len(rows[i]) for i in chosen])))
            tails = model.tails(model.scores(numbers, bounds))
            grade = grades[chosen]
            # The likelihood of grade y is tail(y - 1) - tail(y); each row has at most two thresholds that matter.
            padded = np.hstack((np.ones((len(chosen), 1)), tails, np.zeros((len(chosen), 1))))
            slope = padded * (1 - padded)
            row = np.arange(len(chosen))
            chance = np.maximum(padded[row, grade] - padded[row, grade + 1], 1e-9)
            pull = -(slope[row, grade] - slope[row, grade + 1]) / chance
            on_thresholds = np.zeros_like(padded)
            on_thresholds[row, grade] += slope[row, grade] / chance
            on_thresholds[row, grade + 1] -= slope[row, grade + 1] / chance

            touched, where = np.unique(numbers, return_inverse=True)
            gradient = np.bincount(where, np.repeat(pull, np.diff(bounds)))
            grown = np.sqrt(squares[touched] + gradient**2)
            pulls[touched] += gradient - (grown - np.sqrt(squares[touched])) / STEP * model.weights[touched]
            squares[touched] += gradient**2
            free = np.sign(pulls[touched]) * np.maximum(np.abs(pulls[touched]) - L1, 0)
            model.weights[touched] = -free * STEP / (1 + grown)

            gradient = on_thresholds.sum(axis=0)[1:-1]
            threshold_squares += gradient**2
            model.thresholds = np.maximum.accumulate(model.thresholds - STEP * gradient / np.sqrt(threshold_squares))
    return model


def grade_documents(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rated: int = MAX_RATED,
) -> DataFrame:
    """Expected grade and tail chances of every document.

    ``ratings`` has ``id_col`` and ``grade`` (0 to ``n_grades`` - 1). Up to
    ``max_rated`` of its rows teach the model; which ones depends on a hash of
    the id alone. Returns ``id_col``, ``expected_grade`` and ``tail_chances``
    (of a grade of at least 1, at least 2 and so on).

    A null text counts as empty. Ratings with a null id or grade, or without a
    document, are ignored. With no ratings every grade is equally likely for
    every document. Repeated rows are graded each.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rated = (
        ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade"))
        .dropna()
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rated)
    )

    def rated_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for numbers, bounds in _features(batch.column("text")):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(numbers))
                grades = batch.column("grade").slice(first, len(lists))
                ids = batch.column("id").slice(first, len(lists))
                yield pa.RecordBatch.from_arrays([ids, grades, lists], ["id", "grade", "features"])
                first += len(lists)

    id_type = docs.schema["id"].dataType.simpleString()
    # At most max_rated rows of an id and a grade, so every task can hold them.
    sample = docs.join(F.broadcast(rated), "id").select("id", "grade", "text")
    learned = (
        sample.mapInArrow(rated_features, f"id {id_type}, grade int, features array<int>").toArrow().sort_by("id")
    )
    grades = learned.column("grade").to_numpy()
    if len(grades):
        rows = [row.values.to_numpy() for row in learned.column("features")]
        model = fit(rows, grades.astype(np.int64), n_grades)
    else:
        model = OrdinalModel(np.zeros((1 << HASH_BITS) + 2 * (SHARE_STEPS + 1)), np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1)))
    used = np.flatnonzero(model.weights)
    values, thresholds, size = model.weights[used], model.thresholds, len(model.weights)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(size)
        weights[used] = values
        own = OrdinalModel(weights, thresholds)
        for batch in batches:
            tails = [own.tails(own.scores(*found)) for found in _features(batch.column("text"))]
            tails = np.concatenate(tails) if tails else np.zeros((0, n_grades - 1))
            ends = np.arange(0, tails.size + 1, n_grades - 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(tails.sum(axis=1)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(tails.ravel())),
                ],
                ["id", "expected_grade", "tail_chances"],
            )

    graded = docs.mapInArrow(grade, f"id {id_type}, expected_grade double, tail_chances array<double>")
    return graded.withColumnRenamed("id", id_col)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 2 for good and harmless documents, one grade less for poor quality and one for toxic text."""
    return labels.select("doc_id", (F.lit(1) + F.col("quality") - F.col("toxic")).alias("grade"))


def grade_and_select(docs: DataFrame, labels: DataFrame, min_chance: float = MIN_CHANCE) -> DataFrame:
    """Grades of all documents, with ``kept``: whether the best grade is likely enough."""
    graded = grade_documents(docs, ratings_from_labels(labels), n_grades=3)
    return graded.withColumn("kept", F.col("tail_chances")[1] >= min_chance)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document by what the ``labels`` table says of some."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return grade_and_select(docs, spark.read.parquet(f"{folder}/labels.parquet"))
