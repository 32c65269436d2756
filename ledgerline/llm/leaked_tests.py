"""Find documents that hold test passages, also in pieces or in another order.

A passage and a document that share seeds, which are runs of a few words, are tiled: the
longest run of words that both have is marked in both, then the longest among what is
unmarked, and so on down to runs of a seed's length. Running Karp-Rabin hashes find
runs of any length in one pass. The share of the passage's words under tiles
decides, so moving its sentences around doesn't hide it. Tiles can't reach beyond shared
seeds, so a pair is only tiled if the passage's words under these would be enough.

Case and ASCII punctuation don't count, and in scripts without blanks each character is
a word. Passages with fewer words than a seed are not searched: they are too short to
tell a leak from common speech. Documents are scanned where they lie;
the test passages travel to them in blocks of bounded size, however many there are.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import STEP, Words, text_slices

#: Words of a seed, which is also the shortest tile, and the share of a passage that counts as a leak.
SEED, COVERAGE = 5, 0.5
#: Bytes of test passages that travel to the tasks together.
BLOCK_BYTES = 8 << 20
#: Bits of a first sieve for seeds.
SIEVE_BITS = 22
FOLD = np.arange(256, dtype=np.uint8)
FOLD[list(string.punctuation.encode())] = 32
#: Characters of scripts that don't part words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uff9f\U00020000-\U0003ffff])")
UNSTEP = np.uint64(pow(int(STEP), -1, 1 << 64))


def plain(text: str) -> str:
    """The text in one case, with blanks around characters that are words of their own."""
    return text.lower() if text.isascii() else UNSPACED.sub(r" \1 ", text.casefold())


def plain_words(texts: pa.Array) -> Words:
    """The texts' words without case, accented letters included, and without ASCII punctuation."""
    return Words(pa.array([text and plain(text) for text in texts.to_pylist()], pa.large_string()), FOLD)


class RunningHash:
    """Hashes of all runs of a given length, in one pass for each length."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        self.sums[1:] = np.cumsum(hashes * np.cumprod(np.full(n, STEP), dtype=np.uint64), dtype=np.uint64)
        self.back = np.cumprod(np.full(n, UNSTEP), dtype=np.uint64)

    def runs(self, length: int, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs without a marked word."""
        before = np.concatenate([[0], np.cumsum(marked)])
        start = np.flatnonzero(before[length:] == before[: len(before) - length])
        return start, (self.sums[start + length] - self.sums[start]) * self.back[start]


def tiles(passage: np.ndarray, text: np.ndarray, shortest: int = SEED) -> list[tuple[int, int, int]]:
    """Start in the passage, start in the text and length of each tile, longest first; words come as hashes."""
    found: list[tuple[int, int, int]] = []
    left, right = RunningHash(passage), RunningHash(text)
    used, taken = np.zeros(len(passage), bool), np.zeros(len(text), bool)

    def shared(length: int) -> list[tuple[int, int]]:
        a, x = left.runs(length, used)
        b, y = right.runs(length, taken)
        places = dict(zip(y[::-1].tolist(), b[::-1].tolist()))
        return [(i, places[h]) for i, h in zip(a.tolist(), x.tolist()) if h in places]

    longest = min(len(passage), len(text))
    while longest >= shortest:
        # A shared run holds shared runs of every smaller length, so halving finds the longest.
        low, high, best = shortest, longest, []
        while low <= high:
            middle = (low + high + 1) // 2
            if now := shared(middle):
                best, longest, low = now, middle, middle + 1
            else:
                high = middle - 1
        if not best:
            break
        for i, j in best:
            if not used[i : i + longest].any() and not taken[j : j + longest].any():
                used[i : i + longest] = taken[j : j + longest] = True
                found.append((i, j, longest))
    return found


@dataclass(frozen=True)
class Leak:
    """``row``: of the batch; ``coverage``: share of the passage's words under tiles."""

    row: int
    item_id: int
    coverage: float
    n_tiles: int
    longest_tile: int


class PassageIndex:
    """Test passages with their seeds; those shorter than a seed match nothing."""

    def __init__(self, items: list[tuple[int, str]], seed: int = SEED):
        self.seed, self.ids = seed, [i for i, _ in items]
        words = plain_words(pa.array([text for _, text in items], pa.string()))
        hashes = words.hashes()
        self.words = [hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        starts = np.flatnonzero(words.whole(seed))
        seeds = words.windows(hashes, seed)[starts]
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.items = seeds[order], words.row[starts][order]
        self.places = (starts - words.first[words.row[starts]])[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self.seeds >> np.uint64(64 - SIEVE_BITS)] = True

    def within_reach(self, rows: np.ndarray, hits: np.ndarray, coverage: float) -> list[tuple[int, int]]:
        """Pairs of text and passage that share enough seeds; ``hits``: the places in ``seeds`` that each row matches."""
        pair, place = rows * len(self.words) + self.items[hits], self.places[hits]
        order = np.lexsort((place, pair))
        pair, place = pair[order], place[order]
        pairs, first = np.unique(pair, return_index=True)
        # Each seed adds the words up to the pair's next seed.
        adds = np.full(len(pair), self.seed)
        adds[:-1] = np.where(pair[1:] == pair[:-1], np.minimum(np.diff(place), self.seed), self.seed)
        row, item = np.divmod(pairs, len(self.words) or 1)
        sizes = np.array([len(words) for words in self.words], np.int64)[item]
        enough = np.add.reduceat(adds, first) / sizes >= coverage if len(pairs) else np.zeros(0, bool)
        return list(zip(row[enough].tolist(), item[enough].tolist()))

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[Leak]:
        """Passages of which the texts hold at least this share."""
        words = plain_words(texts)
        hashes = words.hashes()
        seeds = words.windows(hashes, self.seed)
        start = np.flatnonzero(self.sieve[seeds >> np.uint64(64 - SIEVE_BITS)] & words.whole(self.seed))
        low, high = (np.searchsorted(self.seeds, seeds[start], side) for side in ("left", "right"))
        rows = np.repeat(words.row[start], high - low)
        hits = np.repeat(low, high - low) + np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        for row, item in self.within_reach(rows, hits, coverage):
            passage = self.words[item]
            found = tiles(passage, hashes[words.first[row] : words.first[row + 1]], self.seed)
            share = sum(n for _, _, n in found) / len(passage)
            if share >= coverage:
                yield Leak(row, self.ids[item], share, len(found), found[0][2])


def passage_blocks(benchmark: DataFrame, seed: int = SEED, block_bytes: int = BLOCK_BYTES) -> Iterator[PassageIndex]:
    """All test passages, about ``block_bytes`` of them at a time; null texts hold nothing to find."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    for k in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield PassageIndex([(row["item_id"], row["text"]) for row in part.orderBy("item_id", "text").collect()], seed)


def find_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage``, ``n_tiles`` and ``longest_tile`` (words) of each leaked passage.

    Documents without a leak give no row; null and empty texts hold none. Repeated
    rows each give theirs, and other columns are left out.
    """

    def search(passages: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                found = list(passages.leaks(batch["text"], coverage))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([x.row for x in found], pa.int64())), *(pa.array([getattr(x, c) for x in found], kind) for c, kind in columns.items())],
                    ["doc_id", *columns],
                )

        return run

    columns = {"item_id": pa.int64(), "coverage": pa.float64(), "n_tiles": pa.int32(), "longest_tile": pa.int32()}
    texts = documents.select("doc_id", "text")
    schema = "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int"
    return reduce(DataFrame.unionAll, (texts.mapInArrow(search(p), schema) for p in passage_blocks(benchmark, seed)))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED) -> DataFrame:
    """The documents that hold no test passage, with all their columns."""

    def sift(passages: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[x.row for x in passages.leaks(batch["text"], coverage)]] = False
                yield batch.filter(pa.array(clean))

        return run

    return reduce(lambda docs, p: docs.mapInArrow(sift(p), documents.schema), passage_blocks(benchmark, seed), documents)
