"""Centroid clusters against plain clustering with exact whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerline.llm.centroid_clusters import cluster_vectors, nearest_centroids
from ledgerline.llm.queries import run_centroid_clusters, table


def plain_clusters(rows, clusters=16, rounds=3, scale=64):
    """Rows of id, cluster, distance, inertias and digest, by trying every centroid."""
    rows = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows]
    start = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in rows]
        for c in set(found):
            mine = [v for (_, v), f in zip(rows, found) if f == c]
            centroids[c] = [sum(column) // len(mine) for column in zip(*mine)]
    final = [(i, *nearest(v)) for i, v in rows]
    own = {c: sum(d for _, d, f in final if f == c) for _, _, c in final}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((str(i), c, d, own[c], sum(own.values()), digest[c]) for i, d, c in final)


def results(df):
    return sorted((str(r.vec_id), *r[1:]) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_clustering(spark, data_root, folder):
    vectors = table(spark, f"{data_root}/{folder}", "embeddings")
    usable = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and len(r.embedding) == 64 and all(x is not None and math.isfinite(x) for x in r.embedding)]
    assert results(run_centroid_clusters(spark, f"{data_root}/{folder}")) == plain_clusters(usable)


def test_the_search_stops_at_the_nearest():
    draw = np.random.default_rng(5)
    for spread, k in ((3, 9), (1000, 40), (1, 1)):
        vectors, centroids = draw.integers(-spread, spread, (300, 4)), draw.integers(-spread, spread, (k, 4))
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        which, best = nearest_centroids(vectors, centroids)
        assert (which == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    good = [(1, [0.5, -0.1]), (1, [0.5, -0.1]), (None, [3.0, 4.0]), (2, [0.0, 0.0]), (5, [-0.5, 9.0])]
    bad = [(3, None), (4, []), (6, [1.0]), (7, [None, 1.0]), (8, [nan, 1.0]), (9, [1.0, -inf]), (10, [1.0, 2.0, 3.0])]
    schema = "vec_id long, embedding array<float>, cluster string, distance string"
    vectors = spark.createDataFrame([(*r, "x", None) for r in good + bad], schema).repartition(3)
    for clusters in (2, 16):
        assert results(cluster_vectors(vectors, clusters, dimensions=2)) == plain_clusters(good, clusters)
    assert cluster_vectors(vectors.limit(0)).isEmpty()
    huge = spark.createDataFrame([(1, [3e38, -3e38], "", ""), (2, [0.0, 1.0], "", "")], schema)
    assert cluster_vectors(huge, 1, dimensions=2).count() == 2
