"""Find near copies by 64-bit SimHash fingerprints that differ in few bits, exactly.

Equal fingerprints collapse first. The others go into an index of bit patterns:

* Upper nodes hold the bits that a group shares under a mask. The masks are
  chosen so that two fingerprints within the distance share the bits of at least
  one, so every link is found below some upper node, and each has a partition to
  itself or with others.
* Below, fingerprints are sorted by Gray rank, where neighbours differ little,
  and halved again and again. A node knows which bits are 1, and which are 0, in
  all its fingerprints.
* Two nodes are compared before their members: if they are bound to differ in
  more bits than allowed, the whole pair is passed over. If no two members can
  differ in more, all are linked without looking further.

What leaves a partition is one link for each fingerprint at most, and connected
components join these to classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices
from ledgerline.operators.components import connected_components
from ledgerline.session import shared_folder

SHINGLE, MAX_DISTANCE, SEED = 4, 4, 42
#: Bits fall into this many blocks; a mask covers all but ``MAX_DISTANCE`` of them.
BLOCKS = 6
#: Pairs of nodes held at once.
MAX_PAIRS = 1 << 20
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """Each bit is 1 if it is in more than half of the hashes of runs of ``shingle`` words; 0 without words."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed integer."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits = np.array([fingerprint(text or "", shingle) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "bits"])

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(take, "doc_id long, text_hash long, bits long")


def masks(distance: int, blocks: int = BLOCKS) -> list[int]:
    """Masks of which two fingerprints within ``distance`` share at least one: differences touch ``distance`` blocks at most."""
    blocks = max(blocks, distance + 1)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Where a bit pattern stands in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ (bits >> np.uint64(shift))
    return bits


def label_links(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> None:
    """Give linked positions the smallest label among them, in place."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]


def near_groups(bits: np.ndarray, group: np.ndarray, distance: int) -> np.ndarray:
    """A label for each fingerprint, equal for those that links within a group connect.

    Both arrays are sorted by group, then Gray rank. Level k of the tree has a node
    for each 2^k of them.
    """
    n = len(bits)
    labels = np.arange(n)
    ones, zeros, first, last = [bits], [~bits], [group], [group]
    while len(first[-1]) > 1:
        pairs = np.arange(0, len(first[-1]), 2)
        ones.append(np.bitwise_and.reduceat(ones[-1], pairs))
        zeros.append(np.bitwise_and.reduceat(zeros[-1], pairs))
        last.append(np.maximum.reduceat(last[-1], pairs))
        first.append(first[-1][pairs])
    todo = [(len(first) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))] if n else []
    while todo:
        level, a, b = todo.pop()
        if len(a) > MAX_PAIRS:
            todo += [(level, a[:MAX_PAIRS], b[:MAX_PAIRS]), (level, a[MAX_PAIRS:], b[MAX_PAIRS:])]
            continue
        one, zero = ones[level], zeros[level]
        bound = np.bitwise_count((one[a] & zero[b]) | (zero[a] & one[b]))
        near = (last[level][a] >= first[level][b]) & (bound <= distance)
        a, b = a[near], b[near]
        # All members are near if all but few bits are the same throughout both nodes, which hold one group.
        spread = np.bitwise_count(~((one[a] & one[b]) | (zero[a] & zero[b])))
        close = (spread <= distance) & (first[level][a] == last[level][b])
        x, y = a[close] << level, b[close] << level
        label_links(x, y, labels)
        own = a[close & (a == b)]
        if level and len(own):
            members = (own[:, None] << level) + np.arange(1 << level)
            heads = np.broadcast_to(own[:, None] << level, members.shape)[members < n]
            label_links(heads, members[members < n], labels)
        if level:
            a, b = a[~close], b[~close]
            left, right = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b + 1, 2 * b])
            real = (left <= right) & (right < len(first[level - 1]))
            todo.append((level - 1, left[real], right[real]))
    return labels


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints (``bits``) within ``distance``, enough to connect what all links would."""
    upper = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(np.uint64(m).astype(np.int64).item()))) for i, m in enumerate(masks(distance)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if rows:
            group, bits = map(np.concatenate, zip(*rows))
            order = np.lexsort((gray_rank(bits.view(np.uint64)), group))
            bits = bits[order]
            labels = near_groups(bits.view(np.uint64), group[order], distance)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[labels[linked]])], ["a", "b"])

    return nodes.select(upper.alias("node"), "bits").repartition("node").mapInArrow(search, "a long, b long")


def copy_classes(documents: DataFrame, distance: int, shingle: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``bits`` and ``component_id`` of each document.

    The fingerprints themselves are linked, not ids, which can be missing or stand for several texts.
    """
    shared_folder(documents.sparkSession)
    marked = fingerprints(documents, shingle).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(near_links(nodes, distance)).withColumnRenamed("id", "bits")
    named = nodes.join(components, "bits", "left").select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(named.join(least, "component").select("bits", "component_id"), "bits")


def near_copies(documents: DataFrame, distance: int = MAX_DISTANCE, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in ``distance`` bits at
    most, and ``component_id`` is the smallest ``doc_id`` that links lead to. Texts
    without words, null ones too, share the fingerprint 0. Repeated rows each give
    a row. A null id links others but names no component. Other columns are left out.
    """
    classes = copy_classes(documents, distance, shingle)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(documents: DataFrame, distance: int = MAX_DISTANCE, shingle: int = SHINGLE) -> DataFrame:
    """The document with the smallest id of each class of near copies, with all its columns.

    Documents without an id stay, and so do rows that repeat the smallest one. Where
    texts share an id, each is judged by its own class.
    """
    later = copy_classes(documents, distance, shingle).filter("doc_id != component_id").select(F.col("doc_id").alias("__later_doc"), F.col("text_hash").alias("__later_text")).distinct()
    same = (documents["doc_id"] == later["__later_doc"]) & (F.xxhash64(documents["text"]) == later["__later_text"])
    return documents.join(later, same, "left_anti")
