"""Text quality rules: hard limits, and isolation forests over the rules' statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.word_hashes import TextSlice, gram_hashes, text_slices
from marketbars.session import checkpoint_dir

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# An isolation forest draws a small sample for every tree by design; all trees
# together draw from these many documents, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 20_000
TREES = 100
TREE_SAMPLE = 256
SCORE_BINS = 1_000
# Of the documents rated good, at most this share may be rejected.
MAX_GOOD_REJECTED = 0.002

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _running(flags: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def _between(sums: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element: whether its text has an equal one earlier, and one anywhere else."""
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier, elsewhere = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:][same]] = True
    elsewhere[order[1:][same]] = True
    elsewhere[order[:-1][same]] = True
    return earlier, elsewhere


def _repeated_lines(part: TextSlice, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(part.data == 10)
    cuts = np.searchsorted(breaks, part.bounds)
    starts = np.sort(np.concatenate((breaks + 1, part.bounds[:-1])), kind="stable")
    lines = np.diff(cuts) + 1
    owner = np.repeat(np.arange(len(part)), lines)
    # A line's start may lie past the last byte, and an empty text has one empty line.
    starts = np.concatenate([[]] if not len(part) else [starts]).astype(np.int64)
    last = np.append(owner[1:] != owner[:-1], True)
    ends = np.where(last, part.bounds[1:][owner], np.append(starts[1:], 0) - 1)
    spoken = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    earlier, _ = _seen_before(owner[spoken], part.span_hashes(starts[spoken], ends[spoken]))
    return np.bincount(owner[spoken], earlier, len(part)).astype(np.int64)


def _statistics(part: TextSlice) -> dict[str, np.ndarray]:
    starts, ends = part.word_spans()
    cuts = part.per_text(starts)
    characters = _running((part.data & 0xC0) != 0x80)
    lengths = _running(characters[ends] - characters[starts])

    windows, bounds = gram_hashes(part.span_hashes(starts, ends), cuts, WINDOW_WORDS)
    owner = np.repeat(np.arange(len(part)), np.diff(bounds))
    _, repeated = _seen_before(owner, windows)
    first_word = cuts[:-1][owner] + np.arange(len(windows)) - bounds[:-1][owner]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, first_word[repeated], 1)
    np.add.at(covered, first_word[repeated] + WINDOW_WORDS, -1)
    return {
        "n_words": np.diff(cuts),
        "word_chars": _between(lengths, cuts),
        "n_symbols": _between(_running(_SYMBOL[part.data]), part.bounds),
        "n_dup_lines": _repeated_lines(part, starts),
        "n_repeat_words": _between(_running(np.cumsum(covered)[:-1] > 0), cuts),
    }


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rules' statistics of every text; a null text counts as empty.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    that mark-up and noise are made of; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``, words inside runs of eight words
    that the text has twice or more.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = _statistics(part)
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(found[name].astype(np.int64)) for name in STATISTICS)], [id_col, *STATISTICS]
                )

    chosen = docs.select(id_col, text_col)
    counts = ", ".join(f"{name} bigint" for name in STATISTICS)
    return chosen.mapInArrow(measure, f"`{id_col}` {chosen.schema[0].dataType.simpleString()}, {counts}")


def _symbol_shares(rows: pd.DataFrame) -> np.ndarray:
    """How thick symbols stand among a text's characters and its words."""
    words, characters = rows["n_words"].clip(lower=1), rows["word_chars"].clip(lower=1)
    return np.stack([rows["n_symbols"] / characters, rows["n_symbols"] / words], axis=1).astype(np.float64)


def _word_forms(rows: pd.DataFrame) -> np.ndarray:
    """How long a text's words are, and how many lines it repeats."""
    words = rows["n_words"].clip(lower=1)
    return np.stack([rows[name] / words for name in ("word_chars", "n_dup_lines")], axis=1).astype(np.float64)


# Each forest sees traits that don't depend on a text's length, and has a threshold of its
# own: ordinary texts repeat a line now and then, which among symbols would be the rarest trait of all.
FORESTS = {"anomaly": _symbol_shares, "form_anomaly": _word_forms}


def _usual_path(size: int) -> float:
    """Mean path length to a leaf among ``size`` rows, were they told apart at random."""
    return 0.0 if size < 2 else 2 * (np.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


class IsolationForest:
    """Random splits of random samples; a row that few splits set apart is anomalous."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_SAMPLE):
        draw = np.random.default_rng(5)
        self.size = min(sample, len(rows))
        depth = int(np.ceil(np.log2(max(self.size, 2))))
        self.trees = [self._grow(rows[draw.permutation(len(rows))[: self.size]], depth, draw) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, depth: int, draw: np.random.Generator) -> tuple | float:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if not depth or not len(spread):
            return _usual_path(len(rows))
        column = int(draw.choice(spread))
        cut = draw.uniform(rows[:, column].min(), rows[:, column].max())
        left = rows[:, column] <= cut
        return column, cut, self._grow(rows[left], depth - 1, draw), self._grow(rows[~left], depth - 1, draw)

    def _paths(self, node: tuple | float, rows: np.ndarray, chosen: np.ndarray, depth: int, total: np.ndarray) -> None:
        if not isinstance(node, tuple):
            total[chosen] += depth + node
            return
        column, cut, left, right = node
        low = rows[chosen, column] <= cut
        self._paths(left, rows, chosen[low], depth + 1, total)
        self._paths(right, rows, chosen[~low], depth + 1, total)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (ordinary) to 1 (set apart at once)."""
        total = np.zeros(len(rows))
        for tree in self.trees:
            self._paths(tree, rows, np.arange(len(rows)), 0, total)
        return 2 ** (-total / len(self.trees) / max(_usual_path(self.size), 1.0))


def _limit(counts: pd.DataFrame) -> float:
    """The score that parts good from poor documents best, sparing nearly all good ones.

    Above it there must be more poor documents than good ones.
    """
    table = counts.pivot_table(index="bin", columns="good", values="count", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=[False, True], fill_value=0).sort_index(ascending=False).cumsum()
    if not table[True].max() or not table[False].max():
        return np.inf
    good, poor = table[True] / table[True].max(), table[False] / table[False].max()
    allowed = (poor - good)[(good <= MAX_GOOD_REJECTED) & (table[False] > table[True])]
    return allowed.idxmax() / SCORE_BINS if len(allowed) and allowed.max() > 0 else np.inf


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every document, whether it fails the hard limits, and whether to keep it.

    A document fails with under 20 words or with over 30 percent of its words
    in repeated runs. Of the others, two isolation forests reject those that
    are set apart early: one by their shares of symbols, one by the length of
    their words and by the lines they repeat. The score from which on each rejects
    is calibrated on all rated documents (``labels``: ``id_col`` and
    ``quality``, 1 for good). With no good or no poor rating they reject none. Repeated rows are judged each.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    measured = (
        text_statistics(docs, id_col, text_col)
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        )
        .checkpoint()
    )
    passed = measured.where("not base_failed")
    # Only about twice the sample is ordered, however many documents there are.
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(passed.count(), 1))
    lowest = passed.where(F.xxhash64(id_col) <= F.lit(int(share * (2**64 - 1)) - 2**63 if share < 1 else 2**63 - 1))
    sample = lowest.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_DOCUMENTS).toPandas()
    if sample.empty:
        return measured.withColumns({**{name: F.lit(None).cast("double") for name in FORESTS}, "kept": ~F.col("base_failed")})

    def anomaly(traits: Callable[[pd.DataFrame], np.ndarray]) -> Column:
        forest = IsolationForest(traits(sample))

        @F.pandas_udf("double")
        def score(n_words: pd.Series, word_chars: pd.Series, n_symbols: pd.Series, n_dup_lines: pd.Series, n_repeat_words: pd.Series) -> pd.Series:
            rows = pd.concat([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], axis=1, keys=STATISTICS)
            return pd.Series(forest.scores(traits(rows)))

        return score(*STATISTICS)

    scored = measured.withColumns({name: anomaly(traits) for name, traits in FORESTS.items()}).checkpoint()
    rated = labels.select(id_col, (F.col("quality") > 0).alias("good")).dropna()
    kept = ~F.col("base_failed")
    # Each forest is calibrated on what the rules before it keep.
    for name in FORESTS:
        bins = F.floor(F.col(name) * SCORE_BINS).alias("bin")
        counts = scored.where(kept).join(rated, id_col).groupBy(bins, "good").count().toPandas()
        kept &= F.col(name) < F.lit(float(_limit(counts) if len(counts) else np.inf))
    return scored.withColumn("kept", kept)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the ``documents`` table."""
    return apply_rules(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
