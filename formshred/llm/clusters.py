"""Centroid clustering of vectors held as codes of distinct subvectors.

Vectors are cut into short blocks of dimensions. Row groups store, for each
block, a dictionary of the distinct subvectors and a code for each vector, so
nothing is lost. A round computes the distance of each distinct subvector to
each centroid's part once; a vector's distance is the sum over its codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.vectors import is_finite, read_embeddings, whole
from formshred.session import shared_dir

SIZE = 64
CENTROIDS = 40
ROUNDS = 5
# Dimensions of a block, and vectors of a row group: codes fit in 16 bits.
WIDTH = 2
GROUP_ROWS = 1 << 15

CLUSTER_RESULTS = "cluster_inertia long, inertia long, centroid_sha256 string"
ENCODED = "ids binary, missing binary, codes binary, sizes binary, entries binary"


def _encoded(ids: pd.Series, vectors: np.ndarray) -> dict[str, bytes]:
    """One row group: ids, and for each block its dictionary and the vectors' codes."""
    codes, entries = [], []
    for start in range(0, vectors.shape[1], WIDTH):
        distinct, code = np.unique(vectors[:, start : start + WIDTH], axis=0, return_inverse=True)
        codes.append(code.astype(np.uint16).ravel())
        entries.append(distinct.astype(np.int32))
    return {
        "ids": ids.fillna(0).to_numpy(np.int64).tobytes(),
        "missing": ids.isna().to_numpy().tobytes(),
        "codes": np.array(codes).tobytes(),
        "sizes": np.array([len(e) for e in entries], dtype=np.int32).tobytes(),
        "entries": np.concatenate([e.ravel() for e in entries]).tobytes(),
    }


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[tuple[pd.Series, np.ndarray]] = []
    rows = 0

    def group() -> pd.DataFrame:
        ids, vectors = zip(*held, strict=True)
        return pd.DataFrame([_encoded(pd.concat(ids), np.concatenate(vectors))])

    for batch in batches:
        for start in range(0, len(batch), GROUP_ROWS // 4):
            part = batch.iloc[start : start + GROUP_ROWS // 4]
            if rows + len(part) > GROUP_ROWS:
                yield group()
                held, rows = [], 0
            held.append((part.id.astype("Int64"), whole(np.stack(part.vector))))
            rows += len(part)
    if held:
        yield group()


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """Row groups of the vectors (columns ``id`` and ``vector``, all of one size) with their dictionaries."""
    return vectors.select(F.col("id").cast("long"), "vector").mapInPandas(_encode, ENCODED)


class RowGroup:
    """A stored row group: ``blocks`` has each block's dictionary and codes."""

    def __init__(self, row, size: int):
        missing = np.frombuffer(row.missing, dtype=bool)
        self.ids = pd.Series(np.frombuffer(row.ids, dtype=np.int64)).astype("Int64").mask(missing)
        widths = [min(WIDTH, size - start) for start in range(0, size, WIDTH)]
        codes = np.frombuffer(row.codes, dtype=np.uint16).reshape(len(widths), -1)
        ends = np.cumsum(np.frombuffer(row.sizes, dtype=np.int32).astype(np.int64) * widths)
        entries = np.split(np.frombuffer(row.entries, dtype=np.int32), ends[:-1])
        self.blocks = [(e.reshape(-1, w).astype(np.int64), c) for e, w, c in zip(entries, widths, codes, strict=True)]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (of equals the first) and squared distance."""
        total = np.zeros((len(self.ids), len(centroids)), dtype=np.int64)
        start = 0
        for entries, codes in self.blocks:
            parts = centroids[:, start : start + entries.shape[1]]
            total += ((entries[:, None, :] - parts) ** 2).sum(axis=2)[codes]
            start += entries.shape[1]
        found = total.argmin(axis=1)
        return found, total[np.arange(len(found)), found]

    def sums(self, clusters: np.ndarray, count: int) -> np.ndarray:
        """The componentwise sum of each cluster's vectors. A row group's sums are exact in a double."""
        columns = [np.bincount(clusters, e[codes], count) for entries, codes in self.blocks for e in entries.T]
        return np.array(columns).astype(np.int64).T


def next_centroids(groups: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the mean, rounded down, of the vectors nearest to it; as it was without any."""
    count, size = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, members = np.zeros((count, size), dtype=np.int64), np.zeros(count, dtype=np.int64)
        for batch in batches:
            for row in batch.itertuples():
                group = RowGroup(row, size)
                nearest, _ = group.nearest(centroids)
                sums += group.sums(nearest, count)
                members += np.bincount(nearest, minlength=count)
        # The last place of a cluster holds the number of its vectors.
        values = np.column_stack([sums, members])
        clusters, places = np.indices(values.shape)
        yield pd.DataFrame({"cluster": clusters.ravel(), "place": places.ravel(), "value": values.ravel()})

    added = groups.mapInPandas(add_up, "cluster int, place int, value long").groupBy("cluster", "place").agg(F.sum("value"))
    totals = np.zeros((count, size + 1), dtype=np.int64)
    for cluster, place, value in added.collect():
        totals[cluster, place] = value
    sums, members = totals[:, :size], totals[:, size:]
    return np.where(members > 0, sums // np.maximum(members, 1), centroids)


def assign(groups: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                group = RowGroup(row, centroids.shape[1])
                clusters, distances = group.nearest(centroids)
                yield pd.DataFrame({"id": group.ids, "cluster": clusters, "distance": distances})

    return groups.mapInPandas(nearest, "id long, cluster int, distance long")


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids, after the seed and a colon, have the smallest SHA-256 digests."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return whole(np.array([row.vector for row in rows]))


def cluster_vectors(
    rows: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    size: int = SIZE,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: int = 2,
) -> DataFrame:
    """Cluster the vectors around ``count`` centroids, with exact whole-number arithmetic.

    A component x counts as floor(256 * x). Vectors that are null, of another
    size, or hold a null, NaN or infinite component are left out; a null key
    stays. Repeated rows count each. With fewer vectors than ``count``, each
    starts a cluster; an empty table gives an empty result. Other columns play
    no part. Returns ``key``, ``cluster``, squared ``distance``,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``. Only the centroids, ``count`` times
    ``size`` numbers, pass through the driver.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    fits = is_finite(F.col(vector)) & (F.size(vector) == size)
    vectors = rows.filter(fits).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"{key} long, cluster int, distance long, {CLUSTER_RESULTS}")
    groups = encode_vectors(vectors).checkpoint()
    for _ in range(rounds):
        centroids = next_centroids(groups, centroids)
    assigned = assign(groups, centroids).checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = [(i, own, sum(inertia.values()), digests[i]) for i, own in inertia.items()]
    of_cluster = F.broadcast(spark.createDataFrame(clusters, f"cluster int, {CLUSTER_RESULTS}"))
    return assigned.join(of_cluster, "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of each embedding, its distance from the centroid, and each cluster's inertia."""
    return cluster_vectors(read_embeddings(spark, base))
