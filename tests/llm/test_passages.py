"""Repeated passages, leaked tests and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import leaked_tests, repeated_passages, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passages(rows, width):
    """Words, removed words and digest of each document, window by window."""
    first, out = {}, {}
    for doc, text in sorted(((r.doc_id, r.text) for r in rows if r.doc_id is not None), key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - width + 1):
            if first.setdefault(tuple(words[i : i + width]), (doc, i)) != (doc, i):
                gone |= set(range(i, i + width))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_removed_words_equal_brute_force(spark, documents):
    draw = random.Random(4)
    for width, words in ((20, 3), (3, 6), (8, 2)):
        texts = [" ".join(draw.choice("abcdef"[:words]) for _ in range(draw.randrange(60))) for _ in range(120)]
        df = documents(texts)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.removal_report(df, width).collect() if r.doc_id is not None}
        assert got == passages(df.collect(), width)


def test_cut_texts_keep_everything_else(documents):
    df = documents()
    before, after = df.collect(), repeated_passages.remove_repeated(df).collect()
    want = passages(before, 20)
    assert repeated_passages.remove_repeated(df).columns == df.columns and len(before) == len(after)
    for r in after:
        if r.doc_id is not None:
            words = WORD.findall(r.text or "")
            assert (len(words), hashlib.sha256(" ".join(words).encode()).hexdigest()) == (want[r.doc_id][0] - want[r.doc_id][1], want[r.doc_id][2])
    assert repeated_passages.removal_report(documents([])).isEmpty()


def test_texts_with_one_id_or_none_keep_their_own_words(spark):
    # Made-up texts: long and short ones share passages, and most rows have no id or the same one.
    draw = random.Random(5)
    shared = [" ".join(f"s{i}x{j}" for j in range(25)) for i in range(4)]
    texts = [" ".join([f"own{i}", *draw.sample(shared, draw.randrange(4)), *(f"w{i}x{j}" for j in range(draw.choice((2, 300))))]) for i in range(60)]
    rows = [((None, 7, i)[i % 3], text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:6], "doc_id long, text string").repartition(5)
    seen, want = set(), {}
    for r in sorted(df.selectExpr("coalesce(doc_id, 9223372036854775807) id", "xxhash64(text) hash", "text").distinct().collect()):
        words, gone = r.text.split(), set()
        for i in range(len(words) - 19):
            if (run := tuple(words[i : i + 20])) in seen:
                gone |= set(range(i, i + 20))
            seen.add(run)
        want[words[0]] = [w for i, w in enumerate(words) if i not in gone]
    got = [r.text.split() for r in repeated_passages.remove_repeated(df).collect()]
    assert len(got) == 66 and all(words == want[words[0]] for words in got)


def test_a_common_sentence_does_not_fill_a_partition(spark):
    # Made-up texts of random words around one sentence that all of them have.
    sentence = "please read the notes on this page before you write to us"
    texts = spark.range(0, 20000, 1, 4).selectExpr(
        "id as doc_id",
        f"concat_ws(' ', transform(sequence(1, 30), i -> hex(xxhash64(id, i))), '{sentence}', transform(sequence(31, 60), i -> hex(xxhash64(id, i)))) as text",
    )
    parts = repeated_passages.deal_edges(texts, 20, 200).groupBy("part").agg(F.sum(F.octet_length("low") / 4).alias("edges")).collect()
    edges = sorted(row.edges for row in parts)
    assert len(edges) == 200 and edges[-1] < 3 * edges[100]


def test_dealt_out_edges_still_meet(spark):
    # Made-up texts: every window holds the common words, and half of the texts repeat another one.
    rows = [(i, " ".join(f"{'abcdefgh'[j % 8]}" if j % 12 < 8 else f"w{i // 2}x{j}" for j in range(60))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert len(repeated_passages.common_seeds(df, 20, 50))
    got = {row.doc_id: row.n_removed for row in repeated_passages.removal_report(df, 20, 50).collect()}
    assert got == {i: 60 * (i % 2) for i in range(40)}


def test_few_texts_in_many_partitions(documents):
    df = documents([" ".join(f"w{i}" for i in range(n)) for n in (30, 24, 24, 3)])
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages.removal_report(df.coalesce(1), partitions=200).collect() if r.doc_id is not None}
    assert got == passages(df.collect(), 20)


def test_reordered_passages_are_found(spark, documents):
    # Made-up test items.
    item = "When does the last ferry leave the northern harbour if the tide is low on a winter evening?"
    words = item.split()
    moved = " ".join(["Well"] + words[9:] + ["or"] + words[:9]).upper()
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    df = documents(["nothing here", f"before {item} after", moved, " ".join(words[:6]), None, ""])
    found = {(r.doc_id, r.item_id, r.n_tiles) for r in leaked_tests.find_leaks(df, benchmark).collect()}
    assert found == {(1, 7, 1), (2, 7, 2)}
    assert sorted(str(r.doc_id) for r in leaked_tests.drop_leaks(df, benchmark).collect()) == ["0", "0", "3", "4", "5", "None"]
    assert leaked_tests.find_leaks(documents([]), benchmark).isEmpty()
    assert leaked_tests.find_leaks(df, benchmark.limit(0)).isEmpty()


def test_case_of_accented_letters_does_not_hide_a_passage():
    # Made-up test item.
    item = "Où était l'équipage, et warum blieb die Fähre auf der Straße nach Übersee so lange stehen?"
    for text in (item.upper(), item.title(), f"é {item.lower()}"):
        assert [x.coverage for x in leaked_tests.PassageIndex([(1, item)]).leaks(pa.array([None, text]), 0.9)] == [1.0]


def test_scripts_without_blanks_are_searched():
    item = "東京の天気は明日晴れます"
    texts = pa.array([f"前置き{item}以上", item[:6] + "雨" + item[6:], item[::-1], "plain"])
    assert [(x.row, x.coverage) for x in leaked_tests.PassageIndex([(1, item)]).leaks(texts, 0.5)] == [(0, 1.0), (1, 1.0)]


def test_leaks_equal_tiling_all_pairs():
    # Made-up texts of few words, so that many pairs share some seeds.
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(1, 25)))) for i in range(60)]
    texts = pa.array([" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(60)] + [None])
    index = leaked_tests.PassageIndex(items)
    words = leaked_tests.plain_words(texts)
    hashes = words.hashes()
    for coverage in (0.3, 0.5, 0.9):
        want = set()
        for row in range(len(texts)):
            for item, passage in enumerate(index.words):
                found = leaked_tests.tiles(passage, hashes[words.first[row] : words.first[row + 1]])
                if found and sum(n for _, _, n in found) / len(passage) >= coverage:
                    want.add((row, item))
        assert want and {(x.row, x.item_id) for x in index.leaks(texts, coverage)} == want


def test_tiles_take_the_longest_first():
    a, b = np.array([1, 2, 3, 4, 5, 6, 7, 8], np.uint64), np.array([6, 7, 8, 9, 1, 2, 3, 4, 5], np.uint64)
    assert leaked_tests.tiles(a, b, 3) == [(0, 4, 5), (5, 0, 3)]
    assert leaked_tests.tiles(a, b, 4) == [(0, 4, 5)] and leaked_tests.tiles(a, b[:2], 3) == []


def test_blocks_of_passages_find_the_same(spark, documents):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(9))) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    blocks = list(leaked_tests.passage_blocks(benchmark, block_bytes=100))
    found = [x.item_id for block in blocks for x in block.leaks(pa.array([text for _, text in items]), 0.9)]
    assert len(blocks) > 3 and sorted(found) == list(range(12))


def components(bits, distance):
    label = np.arange(len(bits))
    for i in range(len(bits)):
        near = np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= distance)
        low = label[near].min()
        label[np.isin(label, label[near])] = low
    return label


def test_near_groups_equal_brute_force():
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 2**63, 12, dtype=np.uint64)
    for size in (1, 2, 40, 900):
        flips = (np.uint64(1) << draw.integers(0, 64, (size, 3), dtype=np.uint64)) * draw.integers(0, 2, (size, 3), dtype=np.uint64)
        bits = np.unique(draw.choice(centres, size) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
        bits = bits[np.argsort(simhash.gray_rank(bits))]
        for distance in (0, 2, 4):
            got = simhash.near_groups(bits, np.zeros(len(bits), np.int64), distance)
            assert (got == components(bits, distance)).all()


def test_masks_leave_no_pair_out():
    draw = random.Random(2)
    for distance in (0, 3, 4, 7):
        masks = simhash.masks(distance)
        for _ in range(300):
            difference = sum(1 << b for b in draw.sample(range(64), distance))
            assert any(difference & mask == 0 for mask in masks)


def test_classes_of_odd_documents(documents):
    df = documents()
    rows = simhash.near_copies(df).collect()
    texts = df.collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert {by_id[i].component_id for i in (0, 1, 2)} == {0} and by_id[5].component_id == 4
    for r in texts:
        if r.doc_id is not None:
            words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
            runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
            hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
            want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
            assert by_id[r.doc_id].fingerprint == f"{want:016x}"
    kept = [r.doc_id for r in simhash.keep_first_copies(df).collect()]
    assert 5 not in kept and 1 not in kept and {4, 3, 0} <= set(kept)
    assert simhash.near_copies(documents([])).isEmpty()


def test_texts_with_one_id_are_judged_each_by_its_own_class(spark):
    # Made-up texts.
    prose, other = (" ".join(f"{x}{i}" for i in range(200)) for x in ("word", "other"))
    df = spark.createDataFrame([(4, prose), (5, prose), (5, other), (None, prose)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in simhash.keep_first_copies(df).collect()} == {(4, prose), (5, other), (None, prose)}


def test_a_text_without_id_links_others(spark):
    # Made-up texts that drift away from the first one, word by word.
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join([f"new{i}" for i in range(n)] + words[n:]) for n in range(100)]
    bits = [simhash.fingerprint(text) for text in texts]
    near = [[(a ^ b).bit_count() <= 4 for b in bits] for a in bits]
    a, b, c = next((a, b, c) for a in range(100) for b in range(a, 100) for c in range(b, 100) if near[a][b] and near[b][c] and not near[a][c])
    df = spark.createDataFrame([(1, texts[a]), (None, texts[b]), (2, texts[c])], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in simhash.near_copies(df).collect()} == {(1, 1), (None, 1), (2, 1)}


def test_a_block_of_edges_takes_little_memory():
    draw = np.random.default_rng(5)
    texts = [" ".join(map(str, draw.integers(10_000, 99_999, 50_000))) for _ in range(45)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(45)), "text": texts, "text_hash": list(range(45))})
    tracemalloc.start()
    try:
        sizes = [len(block[-1]) for block in repeated_passages.edge_blocks(iter([batch]), 20)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 45 * (50_000 - 19)
    assert peak < 10 * repeated_passages.BLOCK_BYTES
