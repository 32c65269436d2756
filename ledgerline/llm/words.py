"""Words of many texts at once, as numpy arrays over an Arrow column's bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Nothing here loops over words in Python, so the cost
per word stays at some tens of nanoseconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once; temporary arrays take about 30 times as much.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True
BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values end far apart."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class Words:
    """Where each word of a column's texts starts and ends, in bytes; a null text has no words.

    ``data`` holds the texts' bytes, ``offsets`` where each text begins (and the
    last one ends), ``first`` the number of words before each text.
    """

    def __init__(self, texts: pa.Array, fold: np.ndarray | None = None):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        low = int(ends[0]) if len(ends) else 0
        self.offsets = ends - low if len(ends) else np.zeros(1, np.int64)
        size = int(self.offsets[-1])
        self.data = np.frombuffer(data, np.uint8)[low : low + size] if size else np.zeros(0, np.uint8)
        if fold is not None:
            self.data = fold[self.data]
        space = SPACE[self.data]
        before = np.concatenate([[True], space[:-1]])[:size]
        before[self.offsets[self.offsets < size]] = True
        after = np.concatenate([space[1:], [True]])[:size]
        after[self.offsets[self.offsets > 0] - 1] = True
        self.start = np.flatnonzero(~space & before)
        self.end = np.flatnonzero(~space & after) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self):
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        powers = np.cumprod(np.full(int(length.max()), STEP), dtype=np.uint64)
        ends = np.cumsum(length)
        inside = np.arange(ends[-1]) - np.repeat(ends - length, length)
        codes = BYTE_CODE[self.data[np.repeat(self.start, length) + inside]] * powers[inside]
        return mix(np.add.reduceat(codes, ends - length))

    def windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """A hash of each run of ``width`` consecutive hashes; see :meth:`whole` for those within one text."""
        n = max(0, len(hashes) - width + 1)
        out = np.zeros(n, np.uint64)
        for j in range(width):
            out = out * STEP + hashes[j : j + n]
        return mix(out)

    def whole(self, width: int) -> np.ndarray:
        """Whether the ``width`` words from each word on lie in one text, for each result of :meth:`windows`."""
        n = max(0, len(self) - width + 1)
        last = np.repeat(self.first[1:], self.counts)[:n]
        return np.arange(n) + width <= last


def covered(starts: np.ndarray, width: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a span that begins at one of ``starts``."""
    step = np.zeros(total + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + width, -1)
    return np.cumsum(step[:-1]) > 0
