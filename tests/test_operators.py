"""Operators checked against brute-force answers on small tables built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import delete_where, fill_from_group, first_per_key
from ledgerline.operators.numbering import number_rows
from ledgerline.functions.counts import count_value


@pytest.mark.parametrize("block_size", [5, 1000])
def test_number_rows_matches_row_number_with_many_blocks_and_without(spark, block_size):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        # One hot key holds most rows; some keys are NULL.
        k = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        rows.append((k, rng.choice([1.0, None]), i * 3 + rng.randint(0, 2)))
    df = spark.createDataFrame(rows, "k string, p double, id long")
    got = number_rows(df, ["k", "p"], "id", "rn", block_size=block_size)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k", "p").orderBy("id")))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_rows_without_repeats_are_numbered_where_they_are(spark):
    df = spark.range(1000).withColumn("k", F.when(F.col("id") < 4, 1).otherwise(-F.col("id")))
    got = number_rows(df, ["k"], "id", "rn").collect()
    assert [(r.id, r.rn) for r in got if r.k < 0] == [(i, 1) for i in range(4, 1000)]
    assert sorted((r.id, r.rn) for r in got if r.k == 1) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_first_per_key_keeps_lowest_id_with_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 5), (None, 3), ("a", 9), ("a", 2), ("b", 1)], "k string, id long"
    )
    got = sorted((tuple(r) for r in first_per_key(df, ["k"], "id").collect()), key=str)
    assert got == sorted([(None, 3), ("a", 2), ("b", 1)], key=str)


def test_fill_from_group_takes_lowest_known_donor_and_skips_null_keys(spark):
    df = spark.createDataFrame(
        [
            (1, "p", None),
            (2, "p", "second"),
            (3, "p", "third"),
            (4, None, None),
            (5, None, "x"),
            (6, "q", None),
        ],
        "id long, key string, v string",
    )
    got = {r["id"]: r["v"] for r in fill_from_group(df, "v", "key", "id").collect()}
    assert got == {1: "second", 2: "second", 3: "third", 4: None, 5: "x", 6: None}


def test_delete_where_keeps_unknown_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x long")
    got = sorted(delete_where(df, F.col("x") > 2).collect(), key=str)
    assert [r.x for r in got] == [1, None]


def test_count_value_reads_text_counts(spark):
    # Made-up count texts covering blanks, signs, spaces and invalid forms.
    texts = ["5\n", "10", " 9 ", "", "   ", "-3", "+4", "12.0", "abc", None, "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(count_value("t")).collect()]
    assert got == [None, 10, 9, 0, 0, -3, 4, None, None, None, None]


def test_extract_round_trip_keeps_blanks_and_nulls(spark, tmp_path):
    from pyspark.sql import types as T

    from ledgerline.sources.tables import export_extract, read_extract

    schema = T.StructType([T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType())])
    rows = [("", 1.0), (None, None), ("  padded ", 2.5), ('has "quotes", and commas', -0.0), ("\\N text", 3.0)]
    df = spark.createDataFrame(rows, schema)
    back = read_extract(spark, export_extract(df, str(tmp_path), "x"), schema)
    assert [tuple(r) for r in back.collect()] == rows


def test_peer_pairs_with_a_hot_key_match_brute_force(spark):
    from ledgerline.operators.relational import peer_pairs

    rng = random.Random(3)
    rows = []
    for i in range(300):
        # Most rows share one key, so it is salted across several tasks.
        k = "hot" if i < 200 else rng.choice(["a", "b", None])
        rows.append((i, k, rng.choice([None, "x", "y"])))
    df = spark.createDataFrame(rows, "id long, k string, v string")
    got = peer_pairs(df, "k", "id", F.col("v").isNull()).select("a_id", "b_id").collect()
    want = [(a[0], b[0]) for a in rows for b in rows if a[2] is None and a[1] is not None and a[1] == b[1] and a[0] != b[0]]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_peer_pairs_come_in_order_and_spread_a_hot_key(spark):
    from ledgerline.operators.relational import peer_pairs

    df = spark.range(2000).select("id", F.when(F.col("id") < 600, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("k"))
    pairs = peer_pairs(df, "k", "id").select("a_k", F.spark_partition_id().alias("part")).collect()
    assert [r.a_k for r in pairs] == sorted(r.a_k for r in pairs)
    assert len({r.part for r in pairs if r.a_k == "hot"}) > 4


def test_align_and_semi_join(spark):
    from ledgerline.operators.relational import align, having_key_in

    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, x long")
    right = spark.createDataFrame([("a", 10), ("a", 20), ("c", 30), (None, 40)], "k string, y long")
    pairs = align(left, right, ["k"], "r_", ["k"])
    assert pairs.columns == ["k", "x", "r_k", "y"]
    assert sorted((r.x, r.y) for r in pairs.collect()) == [(1, 10), (1, 20), (2, 10), (2, 20)]
    kept = having_key_in(left, right, "k")
    assert sorted(r.x for r in kept.collect()) == [1, 2]


def test_totals_peaks_and_rates(spark):
    from ledgerline.operators.metrics import peak_rate, peak_share, peaks, pooled_rate, totals

    df = spark.createDataFrame(
        [("a", 100.0, 5.0), ("a", 100.0, 9.0), ("b", 0.0, 3.0), ("b", 0.0, None)], "k string, pop double, n double"
    )
    assert totals(df, [], {"s": "n"}).first().s == 17.0
    assert sorted(tuple(r) for r in peaks(df, ["k"], {"m": "n"}).collect()) == [("a", 9.0), ("b", 3.0)]
    shares = {r.k: r.share for r in peak_share(df, ["k"], "n", "pop", "peak", "share").collect()}
    assert shares == {"a": 9.0, "b": None}
    rate = df.groupBy("k").agg(peak_rate("n", "pop").alias("r"), pooled_rate("n", "pop").alias("p"))
    # Divided first, then multiplied: 14 / 200 * 100 in doubles.
    assert {r.k: (r.r, r.p) for r in rate.collect()} == {"a": (9.0, 14 / 200 * 100), "b": (None, None)}
    empty = totals(df.filter("false"), [], {"s": "n"}).collect()
    assert len(empty) == 1 and empty[0].s is None


def test_running_total_shares_ties_and_carries_over_nulls(spark):
    from ledgerline.operators.metrics import running_total

    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, 5), ("a", 2, 1), ("a", 3, None), ("a", 4, 2)], "k string, d int, v long"
    )
    got = sorted((r.d, r.v, r.t) for r in running_total(df, "v", ["k"], "d", "t").collect())
    assert [t for _, _, t in got] == [None, 6, 6, 6, 8]


def test_typed_insert_update_derive_and_top(spark):
    from pyspark.sql import types as T

    from ledgerline.operators.cleaning import derive, update
    from ledgerline.operators.relational import excluding, ranked, top
    from ledgerline.sources.tables import insert_typed

    df = spark.createDataFrame([("1", "2020-01-02"), ("7", None), ("3", "2020-05-01")], "a string, b string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.DateType())])
    typed = insert_typed(df, schema)
    assert typed.schema == schema
    assert update(typed, "n", F.col("n") * 2).schema == schema
    assert derive(typed, {"m": F.col("n") + 1}).columns == ["n", "d", "m"]
    assert [r.n for r in top(typed, 2, "n").collect()] == [1, 3]
    assert [r.n for r in ranked(typed, "d").collect()] == [3, 1, 7]
    words = spark.createDataFrame([("World",), ("world ",), ("Asia",), (None,)], "w string")
    assert [r.w for r in excluding(words, "w", ["WORLD"]).collect()] == ["Asia"]
