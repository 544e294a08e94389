"""Find stretches of text that repeat the same words over and over, and collapse them.

A run is a stretch whose words equal the words one period further on, at least
``MIN_REPEATS`` periods and ``MIN_WORDS`` words long and not extensible. Runs are found by seeds:
two places of a text with the same k words. The periods are taken in bands, 1, 2,
3-4, 5-8 and so on. For each band k is the overlap that the band's shortest
run must have with itself, shifted by one period. That is at least the band's
longest period, so inside a run the next place with the same k words lies
exactly one period on, and neighbouring places are all the pairs needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.word_hashes import mix, text_slices

MIN_WORDS = 6
MIN_REPEATS = 4
# Words compared at first when a seed is extended; each further step takes twice as many.
FIRST_STEP = 16

_JOIN = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _min_length(period: int) -> int:
    return max(MIN_WORDS, MIN_REPEATS * period)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * _JOIN + right)


def _seeds(words: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that start k words which the same text repeats one ``lag`` later, and that lag.

    ``cuts`` holds the bounds of each text's words. Only places whose words came
    again with a shorter k are looked at with a longer one.
    """
    texts = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    left = cuts[1:][texts] - np.arange(len(words))
    places = np.arange(len(words))
    grams, size = words, 1
    found = [(places[:0], places[:0])]
    low, high = 0, 1
    while True:
        k = _min_length(low + 1) - (low + 1)
        places = places[left[places] >= k]
        if not len(places):
            break
        while 2 * size <= k:
            grams = _joined(grams, np.append(grams[size:], grams[:size]))
            size *= 2
        keys = _joined(_joined(grams[places], grams[places + k - size]), texts[places].astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        first, second = order[:-1][same], order[1:][same]
        lags = places[second] - places[first]
        fits = (lags > low) & (lags <= high)
        found.append((places[first[fits]], lags[fits]))
        places = places[np.union1d(first, second)]
        low, high = high, 2 * high
    starts, lags = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(starts, kind="stable")
    return starts[order], lags[order]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the beginning."""
    at, step, size = 0, FIRST_STEP, min(len(left), len(right))
    while at < size:
        differ = left[at : min(at + step, size)] != right[at : min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return size


def find_runs(words: np.ndarray, cuts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Text number, start, length and period of every run, in that order.

    ``words`` are the words' hashes, text after text.
    """
    starts, lags = _seeds(words, cuts)
    texts = np.searchsorted(cuts, starts, side="right") - 1
    runs: list[tuple[int, int, int, int]] = []
    covered: dict[int, int] = {}
    for start, lag, text in zip(starts.tolist(), lags.tolist(), texts.tolist()):
        # How far this lag's diagonal has been compared already. Places grow from text to text.
        if start < covered.get(lag, 0):
            continue
        begin, end = int(cuts[text]), int(cuts[text + 1])
        before = _agreeing(words[begin:start][::-1], words[begin + lag : start + lag][::-1])
        after = _agreeing(words[start : end - lag], words[start + lag : end])
        covered[lag] = start + after
        length = before + after + lag
        if length >= _min_length(lag):
            runs.append((text, start - before - begin, length, lag))
    return sorted(runs)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for _, start, length, period in runs:
        keep[start + period : start + length] = False
    return [word for word, stays in zip(words, keep.tolist()) if stays]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text without their repetitions.

    Returns one row per row of ``docs``: ``id_col``, ``runs`` (an array of
    ``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``: the words left, joined by single spaces. Words lie between ASCII white
    space and are compared by 64-bit hashes. A null or empty text has no runs and stays
    empty. Texts are judged one by one, so the work needs no exchange.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                begins, ends = part.word_spans()
                found = find_runs(part.span_hashes(begins, ends), part.per_text(begins))
                bounds = np.searchsorted([run[0] for run in found], np.arange(len(part) + 1))
                texts = []
                for text, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    words = part.data[part.bounds[text] : part.bounds[text + 1]].tobytes().split()
                    texts.append(b" ".join(_collapsed(words, found[first:last]) if last > first else words))
                fields = [pa.array([run[i] for run in found], pa.int64()) for i in (1, 2, 3)]
                runs = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUNS))
                )
                ids = batch.column(0).slice(part.first, len(part))
                columns = [ids, runs, pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "runs", "collapsed"])

    chosen = docs.select(id_col, text_col)
    id_type = chosen.schema[0].dataType.simpleString()
    return chosen.mapInArrow(
        run, f"`{id_col}` {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the longest one of them, and digests of all runs and of the collapsed text.

    Of several longest runs the one that starts first counts, then the one with
    the shorter period. Without a run its columns are null.
    """
    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n"))

    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("faster")))
    found = collapse_runs(docs).withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.faster")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        _sha256(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
