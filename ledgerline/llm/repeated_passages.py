"""Remove passages that stand earlier in the corpus, exactly and without comparing texts pairwise.

Every run of ``width`` words is an edge of a De Bruijn graph, from its first
words to its last ones. An edge that occurs once is of no interest. Where an edge
occurs again, all its later occurrences go, and where edges repeat one after the
other, they form a path that is handled as one row:

1. Each task hashes the edges of its texts and keeps the first of equal ones. The
   others form paths that are known to repeat.
2. Neighbouring edges mostly share their smallest seed (a run of ``SEED`` words,
   chosen by hash), so they travel together to the partition of that seed, some six
   to a row. There equal edges meet, and all but the first are linked to its
   coordinates: document and word. A document is known by its id and a hash of its
   text, so texts without an id, or with the same one, are not mistaken for each other.
   Edges of a seed so common that it would fill a partition are dealt out one by one.
3. Edges whose own and whose source coordinates both advance by one word
   compact into a path. A join by document brings the paths to their own text, where
   adjoining ones merge and their words are cut.

An edge is known by the 64 bits of its seed and 48 bits of its own, so that even
seeds with very many continuations don't confuse them. A passage in a third of
all documents costs one edge a task, not one a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, covered, mix, text_slices

WIDTH, SEED = 20, 8
#: Text whose edges a task compares before it sends them, in bytes.
BLOCK_BYTES = 12 << 20
#: Text whose words are found at once. What that takes for a moment comes on top of a block's edges, so it is little.
WORDS_BYTES = 1 << 20
#: Ids for documents without one; they sort last.
NO_ID = np.iinfo(np.int64).max
PATH = np.dtype([("doc", "<i8"), ("text", "<i8"), ("start", "<i4"), ("edges", "<i4"), ("source", "<i8"), ("source_start", "<i4")])
RUN = np.dtype([("seed", "<u8"), ("doc", "<i8"), ("text", "<i8"), ("start", "<i4"), ("edges", "<i4")])


def number_documents(ids: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each pair of id and text hash, in their order, and the id and hash of each number."""
    order = np.lexsort((texts, ids))
    new = np.ones(len(order), bool)
    new[1:] = (ids[order[1:]] != ids[order[:-1]]) | (texts[order[1:]] != texts[order[:-1]])
    number = np.zeros(len(order), np.int32)
    number[order] = np.cumsum(new) - 1
    return number, ids[order[new]], texts[order[new]]


def compact(ids: np.ndarray, texts: np.ndarray, doc: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> np.ndarray:
    """Join edges in a row to paths, as long as both coordinates advance together.

    ``doc`` and ``source`` are numbers of :func:`number_documents`. Equal rows have equal paths, of which one stays.
    """
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (source[1:] != source[:-1]) | (source_start[1:] != source_start[:-1] + 1)
    head = np.flatnonzero(new)
    out = np.zeros(len(head), PATH)
    out["doc"], out["text"], out["start"] = ids[doc[head]], texts[doc[head]], start[head]
    out["source"], out["source_start"] = ids[source[head]], source_start[head]
    out["edges"] = np.diff(np.append(head, len(doc)))
    order = np.lexsort((out["edges"], start[head], doc[head]))
    out = out[order]
    new = np.ones(len(out), bool)
    new[1:] = (np.diff(doc[head][order]) != 0) | (np.diff(out["start"]) != 0) | (np.diff(out["edges"]) != 0)
    return out[new]


def first_of_equal(keys: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each edge the position of the first one with its key, by document and start."""
    if not len(keys):
        return np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    shared = order[np.append(equal, False) | np.append(False, equal)]
    shared = shared[np.lexsort((start[shared], doc[shared], keys[shared]))]
    head = np.ones(len(shared), bool)
    head[1:] = keys[shared[1:]] != keys[shared[:-1]]
    first = np.arange(len(keys))
    first[shared] = shared[head][np.cumsum(head) - 1]
    return first


def smallest_seeds(seeds: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of ``span`` seeds from each position on stands, the leftmost of equal ones."""
    best, width = np.arange(len(seeds)), 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:-step], best[step:]
        best, width = np.where(seeds[right] < seeds[left], right, left), width + step
    return best


def edge_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and text hashes of documents, then number of the document, start, seed, seed's place and hash of all edges of about ``BLOCK_BYTES`` of text."""

    def block() -> tuple[np.ndarray, ...]:
        number, ids, texts = number_documents(*map(np.concatenate, zip(*documents)))
        documents.clear()
        # Column by column, so that the edges are never held twice.
        edges = [np.concatenate([part.pop(0) for part in held]) for _ in range(5)]
        held.clear()
        return ids, texts, number[edges.pop(0)], *edges

    documents, held, rows, size = [], [], 0, 0
    for batch in text_slices(batches, limit=WORDS_BYTES):
        words = Words(batch["text"])
        hashes = words.hashes()
        own = np.flatnonzero(words.whole(width))
        documents.append((batch["doc_id"].fill_null(NO_ID).to_numpy(), batch["text_hash"].to_numpy()))
        if len(own):
            row = words.row[own]
            seeds = words.windows(hashes, min(SEED, width))
            place = smallest_seeds(seeds, width - min(SEED, width) + 1)[own]
            held.append([(rows + row).astype(np.int32), (own - words.first[row]).astype(np.int32), seeds[place], (place - own).astype(np.int32), words.windows(hashes, width)[own]])
        rows += batch.num_rows
        size += len(words.data)
        if size >= BLOCK_BYTES and held:
            yield block()
            rows, size = 0, 0
    if held:
        yield block()


def common_seeds(documents: DataFrame, width: int, parts: int) -> np.ndarray:
    """All seeds that more than one in ``parts`` edges have, and at most ``2 * parts`` seeds.

    A seed with that share of all edges has half of it in some blocks, which then hold
    at least half of its edges. So each block names its own common seeds only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, seed, _, key in edge_blocks(batches, width):
            _, own = np.unique(key, return_index=True)
            seeds, edges = np.unique(seed[own], return_counts=True)
            often = edges * 2 * parts >= len(own)
            found = pa.array([None, *seeds[often].view(np.int64).tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([found, pa.array([len(own), *edges[often].tolist()], pa.int64())], ["seed", "edges"])

    counts = with_hashes(documents).mapInArrow(count, "seed long, edges long").groupBy("seed").agg(F.sum("edges").alias("edges"))
    # The row without a seed counts all edges, so it comes first.
    rows = counts.orderBy(F.desc("edges"), F.col("seed").asc_nulls_first()).limit(2 * parts + 1).collect()
    return np.array([row["seed"] for row in rows[1:] if row["edges"] * 2 * parts >= rows[0]["edges"]], np.int64).view(np.uint64)


def with_hashes(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def deal_edges(documents: DataFrame, width: int, parts: int) -> DataFrame:
    """The edges of all texts, each with the partition (``part``) where it meets its equals, and the paths known so far."""
    common = common_seeds(documents, width, parts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, doc, start, seed, offset, key in edge_blocks(batches, width):
            first = first_of_equal(key, doc, start)
            again = np.flatnonzero((doc[first] != doc) | (start[first] != start))
            known = compact(ids, texts, doc[again], start[again], doc[first[again]], start[first[again]])
            stay = first == np.arange(len(first))
            del first, again
            # One after the other, as each old array is freed before the next is copied.
            doc = doc[stay]
            start = start[stay]
            seed = seed[stay]
            offset = offset[stay]
            key = key[stay]
            new = np.ones(len(key), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (start[1:] + offset[1:] != start[:-1] + offset[:-1])
            alone = np.isin(seed, common)
            head = np.flatnonzero(new | alone)
            runs = np.zeros(len(head), RUN)
            runs["seed"], runs["doc"], runs["text"], runs["start"] = seed[head], ids[doc[head]], texts[doc[head]], start[head]
            runs["edges"] = np.diff(np.append(head, len(key)))
            del doc, start, offset, new
            # Edges follow their runs, which are sorted by partition.
            to = (mix(np.where(alone[head], key[head], runs["seed"])) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            edge_order = np.argsort(np.repeat(to, runs["edges"]), kind="stable")
            runs, key = runs[order], key[edge_order]
            run_cuts = np.searchsorted(to[order], np.arange(parts + 1))
            edge_cuts = np.concatenate([[0], np.cumsum(runs["edges"])])[run_cuts]
            low, high = key.astype("<u4"), (key >> np.uint64(32)).astype("<u2")
            path_cuts = np.linspace(0, len(known), parts + 1).astype(int)
            shift = int(mix(key[:1])[0] % np.uint64(parts)) if len(key) else 0
            for p in range(parts):
                a, b, c, d = run_cuts[p], run_cuts[p + 1], edge_cuts[p], edge_cuts[p + 1]
                k = (p + shift) % parts
                found = known[path_cuts[k] : path_cuts[k + 1]]
                if b > a or len(found):
                    yield pa.RecordBatch.from_pylist(
                        [{"part": p, "runs": runs[a:b].tobytes(), "low": low[c:d].tobytes(), "high": high[c:d].tobytes(), "paths": found.tobytes()}],
                        sent,
                    )

    sent = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("runs", "low", "high", "paths"))])
    return with_hashes(documents).mapInArrow(send, "part int, runs binary, low binary, high binary, paths binary")


def repeated_paths(documents: DataFrame, width: int = WIDTH, partitions: int | None = None) -> DataFrame:
    """Runs of words whose sequence starts earlier, with the place of their source.

    ``doc_id``, ``text_hash``, ``start`` (the first word), ``edges`` (starts of repeated windows
    in a row), ``source_id`` and ``source_start``. Earlier is a smaller ``doc_id``, or an earlier
    start in the same document. Among texts with the same id, or without one, the hash of the
    text decides. Rows with the same id and text count as one document.
    """
    parts = partitions or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {"runs": [], "low": [], "high": []}
        for batch in batches:
            for name, values in held.items():
                values += batch[name].to_pylist()
            yield path_rows(np.frombuffer(b"".join(batch["paths"].to_pylist()), PATH))
        runs = np.frombuffer(b"".join(held.pop("runs")), RUN)
        low, high = np.frombuffer(b"".join(held.pop("low")), "<u4"), np.frombuffer(b"".join(held.pop("high")), "<u2")
        key = mix(low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32)))
        edges = runs["edges"]
        key ^= np.repeat(runs["seed"], edges)
        number, ids, texts = number_documents(runs["doc"], runs["text"])
        doc = np.repeat(number, edges)
        start = np.repeat(runs["start"], edges) + (np.arange(len(key)) - np.repeat(np.cumsum(edges) - edges, edges)).astype(np.int32)
        first = first_of_equal(key, doc, start)
        again = np.flatnonzero((doc[first] != doc) | (start[first] != start))
        yield path_rows(compact(ids, texts, doc[again], start[again], doc[first[again]], start[first[again]]))

    edges = deal_edges(documents, width, parts)
    return edges.repartitionById(parts, F.col("part")).mapInArrow(link, "doc_id long, text_hash long, start int, edges int, source_id long, source_start int")


def path_rows(paths: np.ndarray) -> pa.RecordBatch:
    names = {"doc_id": "doc", "text_hash": "text", "start": "start", "edges": "edges", "source_id": "source", "source_start": "source_start"}
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(paths[c])) for c in names.values()], list(names))


def with_paths(documents: DataFrame, width: int, partitions: int | None) -> DataFrame:
    """The documents, each with its repeated paths in a last column (null: none)."""
    paths = repeated_paths(documents, width, partitions)
    by_doc = paths.groupBy(F.col("doc_id").alias("__path_doc"), F.col("text_hash").alias("__path_text")).agg(F.collect_list(F.struct("start", "edges")).alias("__paths"))
    own = (F.coalesce(documents["doc_id"], F.lit(int(NO_ID))) == by_doc["__path_doc"]) & (F.xxhash64(documents["text"]) == by_doc["__path_text"])
    return documents.join(by_doc, own, "left").drop("__path_doc", "__path_text")


def repeated_words(batch: pa.RecordBatch, words: Words, width: int) -> np.ndarray:
    """Which words of a batch lie in one of its paths."""
    paths = batch["__paths"]
    rows = np.repeat(np.arange(len(paths)), np.diff(paths.offsets.to_numpy()) * paths.is_valid().to_numpy(zero_copy_only=False))
    found = paths.flatten()
    start, edges = (found.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return covered(words.first[rows] + start, edges + width - 1, len(words))


def removal_report(documents: DataFrame, width: int = WIDTH, partitions: int | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of each document.

    The digest is that of the words left, joined by one blank. A null or empty
    text has no words. Other columns are left out.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=WORDS_BYTES):
            words = Words(batch["text"])
            gone = repeated_words(batch, words, width)
            before = np.concatenate([[0], np.cumsum(gone)])
            digests = []
            for text, a, b in zip(batch["text"].to_pylist(), words.first, words.first[1:]):
                own = (text or "").encode().split()
                if before[b] > before[a]:
                    own = [word for word, x in zip(own, gone[a:b].tolist()) if not x]
                digests.append(hashlib.sha256(b" ".join(own)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts), pa.array(before[words.first[1:]] - before[words.first[:-1]]), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    joined = with_paths(documents.select("doc_id", "text"), width, partitions)
    return joined.mapInArrow(report, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated(documents: DataFrame, width: int = WIDTH, partitions: int | None = None) -> DataFrame:
    """The documents with their repeated words cut from ``text``; white space between other words stays.

    All rows and columns stay. ``n_chars``, if there is one, follows the new text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=WORDS_BYTES):
            words = Words(batch["text"])
            gone = repeated_words(batch, words, width)
            before = np.concatenate([[0], np.cumsum(gone)])
            # A word goes with the white space after it, so each text stays one stretch of bytes.
            drop = np.zeros(len(words.data) + 1, np.int64)
            ends = np.minimum(np.append(words.start[1:], len(words.data)), np.repeat(words.offsets[1:], words.counts))
            np.add.at(drop, words.start[gone], 1)
            np.add.at(drop, ends[gone], -1)
            stay = np.cumsum(drop[:-1]) == 0
            texts = []
            for old, a, b, x, y in zip(batch["text"].to_pylist(), words.first, words.first[1:], words.offsets, words.offsets[1:]):
                texts.append(old if before[b] == before[a] else words.data[x:y][stay[x:y]].tobytes().decode())
            columns = {name: batch[name] for name in names}
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                changed = pa.array(before[words.first[1:]] > before[words.first[:-1]])
                sizes = pa.array([len(t or "") for t in texts], columns["n_chars"].type)
                columns["n_chars"] = pc.if_else(changed, sizes, columns["n_chars"])
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    names = documents.columns
    return with_paths(documents, width, partitions).mapInArrow(cut, documents.schema)
