"""Count the tokens that a tokenizers library file gives for each text.

Short texts are cut at stable blanks, and a piece that occurs again is not
encoded again. Huge texts are encoded in overlapping chunks with offsets. Two
chunks are spliced at a position where both begin a token and which is proven
stable: white space between two other characters starts a token whatever is
around it. An overlap without such a position is widened.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerline.llm.pieces import STABLE, PieceMemo
from ledgerline.llm.words import text_slices

#: Characters of a chunk, and of two chunks' first overlap.
CHUNK, OVERLAP = 1 << 16, 1 << 8


class TokenCounter:
    """Counts tokens without begin, end or padding; special strings inside a text count as the library has them."""

    def __init__(self, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.memo = PieceMemo(lambda piece: len(self.tokenizer.encode(piece, add_special_tokens=False)))

    def count(self, text: str) -> int:
        return sum(self.memo.results(text)) if len(text) <= self.chunk else self.count_chunks(text)

    def starts(self, text: str, start: int, end: int) -> list[int]:
        """Where the tokens of a chunk begin in the text."""
        offsets = self.tokenizer.encode(text[start:end], add_special_tokens=False).offsets
        return [start + a for a, _ in offsets]

    def count_chunks(self, text: str) -> int:
        """Tokens before the splice come from the left chunk, those from it on from the right one."""
        total, begin, end = 0, 0, self.chunk
        left = self.starts(text, 0, end)
        while end < len(text):
            overlap, splice = self.overlap, None
            while splice is None and overlap < end - begin:
                start = end - overlap
                right_end = end + self.chunk - overlap
                right = self.starts(text, start, right_end)
                common = set(left).intersection(right)
                # The last character before the chunk's end doesn't show what follows it.
                splice = next((m.start() for m in STABLE.finditer(text, start + 1, end) if m.start() in common), None)
                overlap *= 2
            if splice is None:  # no stable place in the whole chunk: lengthen it
                end = begin + 2 * (end - begin)
                left = self.starts(text, begin, end)
                continue
            total += bisect_left(left, splice)
            left = right[bisect_left(right, splice) :]
            begin, end = splice, right_end
        return total + len(left)


@lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter a process, so that what it remembers serves all of the process's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    return TokenCounter(definition)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each document.

    A null text counts as empty. Repeated rows each give a row, and other
    columns are left out.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(definition)
        for batch in text_slices(batches):
            texts = [text or "" for text in batch["text"].to_pylist()]
            tokens = [own.count(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x.encode()) for x in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
