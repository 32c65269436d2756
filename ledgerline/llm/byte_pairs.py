"""Encode texts into the ids of a byte-level BPE vocabulary, and decode them.

A vocabulary file has one token a line: its bytes in base64 and its rank, which
is also its id. Each match of the split pattern is looked up in two tiers. A
minimal perfect hash over the vocabulary resolves matches that are tokens
themselves. For the others, a heap over linked bytes merges the neighbours of
lowest rank, leftmost first, until no two neighbours form a token.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from ledgerline.llm.pieces import Memo, PieceMemo
from ledgerline.llm.words import text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS_PER_BUCKET = 3


class PerfectHash:
    """Maps each of n keys to a slot of its own among n.

    Keys fall into buckets. The largest bucket comes first, and each takes the
    first shift that sends its keys to free slots; buckets of one key take what
    slots are left.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = max(1, len(keys)), len(keys) // KEYS_PER_BUCKET + 1
        self.slots: list[int | None] = [None] * self.size
        groups: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(h % self.buckets, []).append((h, i))
        self.shifts, free = [0] * self.buckets, None
        for bucket, group in sorted(groups.items(), key=lambda x: -len(x[1])):
            if len(group) > 1:
                shift = 0
                while len({p for h, _ in group if self.slots[p := self.place(h, shift)] is None}) < len(group):
                    shift += 1
                for h, i in group:
                    self.slots[self.place(h, shift)] = i
            else:
                free = free or [p for p, i in enumerate(self.slots) if i is None]
                shift = -1 - free.pop()
                self.slots[-1 - shift] = group[0][1]
            self.shifts[bucket] = shift

    def place(self, h: int, shift: int) -> int:
        return ((h >> 20) * (2 * shift + 1) + shift * 0x9E3779B1 >> 7) % self.size

    def __getitem__(self, key: bytes) -> int | None:
        """The number of the key that has this key's slot; other keys get one too, so compare."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % self.buckets]
        return self.slots[-1 - shift if shift < 0 else self.place(h, shift)]


class BytePairCodec:
    """Encodes and decodes by the vocabulary in a file's content."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        rows = [line.split() for line in vocabulary.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.keys, self.ids = list(self.ranks), list(self.ranks.values())
        self.whole = PerfectHash(self.keys)
        self.split = regex.compile(pattern).findall
        self.words, self.memo = Memo(self.encode_word), PieceMemo(self.encode_piece)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        return np.frombuffer(b"".join(self.memo.results(text)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.split(piece)))

    def encode_word(self, match: str) -> bytes:
        word = match.encode()
        i = self.whole[word]
        ids = [self.ids[i]] if i is not None and self.keys[i] == word else self.merge(word)
        return pack(f"<{len(ids)}I", *ids)

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word that is no token: ``after[i]`` is where the part that starts at byte i ends.

        The heap holds a number for each pair of neighbours that forms a token: its
        rank, then its start and end, in ``bits`` bits each.
        """
        size, rank = len(word), self.ranks.get
        after, before = list(range(1, size + 2)), list(range(-1, size))
        bits = size.bit_length()
        double, low = 2 * bits, (1 << bits) - 1
        heap = [(r << double) + (i << bits) + i + 2 for i in range(size - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i, end = top >> bits & low, top & low
            middle = after[i]
            if middle >= end or after[middle] != end:
                continue  # one of the two parts has grown or gone since
            after[i], after[middle], before[end] = end, size + 1, i
            if end < size:
                stop = after[end]
                if (r := rank(word[i:stop])) is not None:
                    heappush(heap, (r << double) + (i << bits) + stop)
            p = before[i]
            if p >= 0 and (r := rank(word[p:end])) is not None:
                heappush(heap, (r << double) + (p << bits) + end)
        out, i = [], 0
        while i < size:
            out.append(self.ranks[word[i : after[i]]])
            i = after[i]
        return out


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> BytePairCodec:
    """One codec a process, so that what it remembers serves all of the process's tasks."""
    return BytePairCodec(vocabulary)


def encode_texts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of integers) and ``decoded`` (binary) of each document's text.

    A null text counts as empty and gives no ids. Repeated rows each give a
    row, and other columns are left out. The file is read where this function
    is called, and its content travels with the tasks.
    """
    vocabulary = Path(vocabulary_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in text_slices(batches):
            ids = [own.encode(text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(map(own.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"],
            )

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """The number of ids per document, and digests of ids and decoded bytes that show a faithful round trip."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array(hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])),
                    pa.array(hashlib.sha256(x).hexdigest() for x in batch["decoded"].to_pylist()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
