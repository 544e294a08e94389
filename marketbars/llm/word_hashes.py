"""Word hashes of whole texts, computed on Arrow buffers with numpy.

Words are the runs of characters outside ``[\\x20\\x09-\\x0D]``. A batch is
worked through in slices of about a megabyte, so memory does not grow with the
batch; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``length``."""
    if len(_powers["up"]) < length:
        size = max(length, SLICE_BYTES + 1)
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finaliser)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their bytes, and where each text begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal spans have equal hashes."""
        up, down = _power_tables(len(self.data) + 1)
        source = _LOWER[self.data] if lower else self.data
        sums = np.zeros(len(source) + 1, np.uint64)
        np.cumsum((source.astype(np.uint64) + np.uint64(1)) * up[: len(source)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order; no word crosses from one text into the next."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        letter = ~_IS_SPACE[self.data]
        cuts = np.zeros(len(self.data) + 1, bool)
        cuts[self.bounds] = True
        before = np.concatenate(([False], letter[:-1]))
        after = np.concatenate((letter[1:], [False]))
        starts = np.flatnonzero(letter & (~before | cuts[:-1]))
        ends = np.flatnonzero(letter & (~after | cuts[1:])) + 1
        return starts, ends

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Bounds that cut a sorted array of byte positions into one run per text."""
        return np.searchsorted(positions, self.bounds)


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts in slices; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, whole[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def gram_hashes(words: np.ndarray, cuts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs.

    ``cuts`` holds the bounds of each text's words. A text with fewer words,
    but at least one, has one run of all its words; one without words has none.
    """
    counts = np.diff(cuts)
    grams = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(grams)))
    texts = np.repeat(np.arange(len(counts)), grams)
    begins = cuts[:-1][texts] + np.arange(bounds[-1]) - bounds[:-1][texts]
    ends = np.minimum(begins + size, cuts[1:][texts])
    hashed = np.zeros(len(begins), np.uint64)
    padded = np.append(words, np.uint64(0))
    for step in range(size):
        at = begins + step
        hashed = mix(hashed + np.where(at < ends, padded[np.minimum(at, len(words))], np.uint64(step + 1)))
    return hashed, bounds
