"""Vector clusters against comparing every vector with every centroid.  All rows are made up for these tests."""

import hashlib
import math

import numpy as np

from termtally.llm.centroids import cluster_vectors
from termtally.llm.frames import settle


def compared(vectors: dict[int, list[float]], clusters: int, rounds: int):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    rows = np.array([[math.floor(64 * x) for x in vectors[i]] for i in ids])
    centroids = rows[:clusters].copy()
    for turn in range(rounds + 1):
        distance = ((rows[:, None] - centroids) ** 2).sum(2)
        nearest = distance.argmin(1)
        for k in range(len(centroids) if turn < rounds else 0):
            if (nearest == k).any():
                centroids[k] = rows[nearest == k].sum(0) // (nearest == k).sum()
    return {i: (k, d) for i, k, d in zip(ids, nearest.tolist(), distance.min(1).tolist())}, centroids


def test_clusters_equal_brute_force(spark):
    dice = np.random.default_rng(5)
    groups = dice.normal(size=(7, 64))
    vectors = {i: (groups[i % 7] + dice.normal(size=64) * 0.7).tolist() for i in range(400)}
    vectors |= {1000 + i: [0.5] * 64 for i in range(60)}  # equal vectors, so that some centroids tie or stay empty
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [math.nan] * 64), (2004, [math.inf] * 64), (2005, [])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    placed, clusters = cluster_vectors(settle(df.withColumn("cluster", df["vec_id"])))
    truth, centroids = compared(vectors, 16, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in placed.collect()} == truth
    for row in clusters.collect():
        members = [d for k, d in truth.values() if k == row["cluster"]]
        assert row["centroid"] == centroids[row["cluster"]].tolist()
        assert row["cluster_inertia"] == sum(members) and row["inertia"] == sum(d for _, d in truth.values())


def test_few_rows(spark):
    empty, none = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.count() == none.count() == 0
    same = settle(spark.createDataFrame([(None, [1.0] * 64), (3, [1.0] * 64), (3, [1.0] * 64)], "vec_id long, embedding array<float>"))
    assert {(r["cluster"], r["distance"]) for r in cluster_vectors(same)[0].collect()} == {(0, 0)}
