"""Connected components of long chains and large stars, in few rounds."""

from __future__ import annotations

from ledgerline.operators import components as C


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    small_star = C.small_star
    monkeypatch.setattr(C, "small_star", lambda links: rounds.append(1) or small_star(links))
    order = [(i * 7919) % 1001 for i in range(1001)]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = {r.id: r.component for r in C.connected_components(links).collect()}
    assert got == dict.fromkeys(range(1001), 0) and len(rounds) <= 20


def test_stars_repeats_and_nulls(spark):
    links = [(9, i) for i in range(10, 60)] + [(3, 4), (4, 3), (3, 4), (5, 5), (None, 1), (7, None)]
    got = {r.id: r.component for r in C.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 9 for i in range(9, 60)} | {3: 3, 4: 3}
    assert C.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
