"""Clean texts line by line, then reject those that lose too much.

Each line with a word must end like a sentence, must not look like a menu and
must hold no boilerplate phrase. What is left is the cleaned text. Beside it
stand counts over the whole text, as a first sieve against short and repetitive
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.words import Words, covered, mix, text_slices

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
#: Signs that end a sentence: of Latin, Greek and Cyrillic, Chinese and Japanese, Arabic and Urdu, Indic, Armenian and Ethiopic writing.
ENDS = ".!?…:;" "。！？．" "؟۔؛" "।॥" "։" "።፧"
#: A sentence's end, perhaps in quotes or brackets; repeated marks end none.
SENTENCE_END = re.compile(rf"""(?<![!?#*$%&|<>])([{ENDS}]|\.{{3}})["'”’»」』)\]]*\s*$""")
#: Signs that part the entries of a menu.
MENU_SIGNS = re.compile(r"\s[|»›>•·/]\s|\s::\s")
#: Words with a sign after them that prose doesn't have there.
NOISE = re.compile(r"[^\W\d_][#*$%&|<>]{2,}|[^\W\d_],?!!")
#: Whole notices; a word like "cookie" or "subscribe" alone also stands in prose.
BOILERPLATE = re.compile(
    r"all rights reserved|lorem ipsum|privacy policy|terms of (use|service)"
    r"|\b(uses?|accept|enable|store|reject)( \w+)? cookies\b|\bcookie (policy|settings|preferences|notice|consent)"
    r"|\b(enable|requires?|activate|turn on) javascript|\bjavascript (is|must|has to)\b"
    r"|^\W*(please )?(sign up|log in|sign in|subscribe|click here)\b|\b(sign up|subscribe|log in) (now|here|to|for) (our|the|this|your|free)\b|\bclick here (to|for)\b|\bour newsletter\b",
    re.IGNORECASE,
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """``window``: words of a repeated passage; ``lost``: share of a text's characters that may go with failing lines.

    A line of ``long_line`` words with a sentence's end inside may break off.
    """

    window: int = 8
    min_words: int = 20
    repeat_percent: int = 30
    menu_signs: int = 3
    noise: float = 0.1
    long_line: int = 20
    lost: float = 0.5


def line_passes(line: str, limits: Limits) -> bool:
    """Whether a line reads like prose."""
    words = line.count(" ") + 1
    return (
        (SENTENCE_END.search(line) is not None or words >= limits.long_line and ". " in line)
        and len(MENU_SIGNS.findall(line)) < limits.menu_signs
        and len(NOISE.findall(line)) <= limits.noise * words
        and not BOILERPLATE.search(line)
    )


def text_counts(texts: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text, but for repeated lines."""
    words = Words(texts)
    n = len(words.first) - 1
    # A code point's first byte is none of 10xxxxxx.
    inside = np.zeros(len(words.data) + 1, np.int64)
    inside[1:] = np.cumsum((words.data & 0xC0) != 0x80)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[words.data])])
    row = words.row
    _, ids = np.unique(words.hashes(), return_inverse=True)
    keys = words.windows(np.asarray(ids, np.uint64) + np.uint64(1), limits.window)
    starts = np.flatnonzero(words.whole(limits.window))
    # A passage repeats within one text, so the text is part of the key.
    _, group, size = np.unique(keys[starts] ^ mix(row[starts].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    repeated = covered(starts[size[group] > 1], limits.window, len(words))
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(row, inside[words.end] - inside[words.start], n).astype(np.int64),
        "n_symbols": symbols[words.offsets[1:]] - symbols[words.offsets[:-1]],
        "n_repeat_words": np.bincount(row, repeated, n).astype(np.int64),
    }


def clean_lines(text: str, limits: Limits) -> tuple[str, int, float]:
    """The text without failing lines, its number of repeated lines and the share of characters lost."""
    kept, seen, repeats, lost, total = [], {}, 0, 0, 0
    for line in text.split("\n"):
        if not line.strip(" \t\n\v\f\r"):
            kept.append(line)
            continue
        repeats += line in seen
        passes = seen.get(line)
        if passes is None:
            passes = seen[line] = line_passes(line, limits)
        total += len(line)
        if passes:
            kept.append(line)
        else:
            lost += len(line)
    return "\n".join(kept), repeats, lost / max(1, total)


def clean_documents(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, ``base_failed``, ``lost``, ``kept`` and ``clean_text`` of each document.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``kept`` is false for these and for those that lose more than
    ``limits.lost`` of their characters. A null or empty text has no words, so it
    fails. Repeated rows each give a row, and other columns are left out.
    """

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts = text_counts(batch["text"], limits)
            texts, repeats, lost = zip(*(clean_lines(text or "", limits) for text in batch["text"].to_pylist()))
            counts["n_dup_lines"] = np.array(repeats, np.int64)
            failed = (counts["n_words"] < limits.min_words) | (100 * counts["n_repeat_words"] > limits.repeat_percent * counts["n_words"])
            lost = np.array(lost)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(lost), pa.array(~failed & (lost <= limits.lost)), pa.array(texts, pa.string())],
                ["doc_id", *COUNTS, "base_failed", "lost", "kept", "clean_text"],
            )

    columns = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(
        clean, f"doc_id long, {columns}, base_failed boolean, lost double, kept boolean, clean_text string"
    )
