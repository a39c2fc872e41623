"""Clusters and hard negatives of small made-up vectors, against plain numpy."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from formshred.llm.clusters import cluster_vectors
from formshred.llm.negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, rank string"
SIZE = 5


def vectors(spark, count=300):
    chance = np.random.default_rng(3)
    values = np.round(chance.normal(size=(count, SIZE)), 1).astype(np.float32).tolist()
    rows = [(i, v, int(chance.integers(3)), "x", "x") for i, v in enumerate(values)]
    # Repeated vectors, a missing id, and vectors that take no part.
    rows += [(1000, values[0], 0, "x", "x"), (1001, values[0], 1, "x", "x")]
    odd = [(2000, None, 1), (2001, [], None), (2002, [1.0, None, 1.0, 1.0, 1.0], 1), (2003, [float("nan")] * SIZE, 1), (2004, [float("inf")] * SIZE, 1)]
    return rows, spark.createDataFrame(rows + [(*row, None, None) for row in odd], SCHEMA)


def whole(rows):
    return np.floor(np.array([row[1] for row in rows], dtype=np.float64) * 256).astype(np.int64)


def test_clusters(spark):
    rows, table = vectors(spark)
    found = {row[0]: tuple(row)[1:] for row in cluster_vectors(table, size=SIZE, count=7, rounds=3).collect()}
    points, ids = whole(rows), [row[0] for row in rows]
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:7]
    centroids = points[first]
    for turn in range(4):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        own, least = distances.argmin(axis=1), distances.min(axis=1)
        if turn < 3:
            members = [points[own == c] for c in range(7)]
            centroids = np.array([m.sum(axis=0) // len(m) if len(m) else c for m, c in zip(members, centroids, strict=True)])
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert found == {
        key: (c, d, least[own == c].sum(), least.sum(), digests[c]) for key, c, d in zip(ids, own.tolist(), least.tolist(), strict=True)
    }


def test_hard_negatives(spark):
    rows, table = vectors(spark)
    found = mine_negatives(table, F.col("vec_id") % 50 == 0, positives=3, negatives=4)
    points, ids, labels = whole(rows), np.array([row[0] for row in rows]), np.array([row[2] for row in rows])
    expected = []
    for anchor in np.flatnonzero(ids % 50 == 0):
        scores = points @ points[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor]][:3]:
            limit = scores[positive]
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * limit <= 100 * scores[i] <= 90 * limit][:4]
            expected += [(ids[anchor], ids[positive], n, ids[i], limit, scores[i]) for n, i in enumerate(fits, 1)]
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(nothing).count() == 0
    assert mine_negatives(nothing, F.col("vec_id") % 100 == 0).count() == 0
