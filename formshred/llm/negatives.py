"""Hard negatives for contrastive training, by a vertical scan of the vectors.

Vectors lie in blocks, one column for each dimension. For an anchor the
columns are read in descending order of the anchor's components. After every
few columns, the least and the greatest that the remaining ones can add bound
each candidate's score, and candidates that can't be among the results leave
the scan. So few of them are left when the scores become exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formshred.llm.vectors import is_finite, whole
from formshred.session import shared_dir

POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these hundredths of the positive's.
LEAST, MOST = 30, 90
BLOCK_ROWS = 1 << 13
# Columns that are added before the bounds are looked at again.
STEP = 8
# Anchors whose vectors and positives are sent to all executors at a time.
ANCHORS = 1 << 13

BLOCKS = "ids binary, labels binary, columns binary"
RESULT = ("anchor_id long", "positive_id long", "rank int", "negative_id long", "positive_score long", "negative_score long")
ENDLESS = 2**62


def _columns(vectors: pd.Series) -> np.ndarray:
    """One row for each dimension. Shorter vectors end in zeros."""
    columns = np.zeros((vectors.map(len).max(), len(vectors)), dtype=np.int64)
    for i, vector in enumerate(vectors):
        columns[: len(vector), i] = whole(vector)
    return columns


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.iloc[start : start + BLOCK_ROWS]
            ids, labels = part.id.to_numpy(np.int64), part.label.to_numpy(np.int64)
            block = {"ids": ids, "labels": labels, "columns": _columns(part.vector).astype(np.int32)}
            yield pd.DataFrame([{name: values.tobytes() for name, values in block.items()}])


class Block:
    """A stored block, with the least and greatest component of each dimension."""

    def __init__(self, row):
        self.ids, self.labels = np.frombuffer(row.ids, np.int64), np.frombuffer(row.labels, np.int64)
        self.columns = np.frombuffer(row.columns, np.int32).reshape(-1, len(self.ids)).astype(np.int64)
        self.ranges = np.stack([self.columns.min(axis=1), self.columns.max(axis=1)])

    def scan(self, anchor: np.ndarray, rows: np.ndarray, least: int, most: int, best: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Those of the rows whose score is between the limits, and their scores.

        With ``best``, only so many of the highest scores are needed, and
        their lower bounds raise the lower limit.
        """
        size = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:size]), kind="stable")
        ends = np.sort(anchor[:size] * self.ranges[:, :size], axis=0)[:, order]
        # What the columns from each place on can add, at least and at most.
        rest = np.pad(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)))
        scores = np.zeros(len(rows), dtype=np.int64)
        for start in range(0, size, STEP):
            now = order[start : start + STEP]
            scores = scores + anchor[now] @ self.columns[now[:, None], rows]
            low, high = rest[:, min(start + STEP, size)]
            if 0 < best < len(rows):
                least = max(least, int(np.partition(scores, -best)[-best]) + int(low))
            stay = (scores + high >= least) & (scores + low <= most)
            rows, scores = rows[stay], scores[stay]
        return rows, scores


class Best:
    """The highest scores seen so far and their ids; of equal scores, the smallest ids."""

    def __init__(self, count: int, least: int = -ENDLESS, most: int = ENDLESS):
        self.count, self.least, self.most = count, least, most
        self.ids = self.scores = np.empty(0, dtype=np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.least) & (scores <= self.most)
        if fits.any():
            ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
            first = np.lexsort((ids, -scores))[: self.count]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.count:
                self.least = int(self.scores[-1])


def _scanned(blocks: DataFrame, lists: Callable[[], list[list[Best]]], scan: Callable[[Block, list[list[Best]]], None]) -> DataFrame:
    """The best of each list over all blocks: ``anchor`` and ``list`` number, ``id``, ``score`` and ``rank``."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = lists()
        for batch in batches:
            for row in batch.itertuples():
                scan(Block(row), found)
        for i, own in enumerate(found):
            for j, one in enumerate(own):
                if len(one.ids):
                    yield pd.DataFrame({"anchor": i, "list": j, "id": one.ids, "score": one.scores})

    return blocks.mapInPandas(best, "anchor int, list int, id long, score long").withColumn(
        "rank", F.row_number().over(Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "id"))
    )


def _positives(blocks: DataFrame, anchors, count: int) -> DataFrame:
    """Each anchor's highest scores among other rows of its label."""

    def scan(block: Block, found: list[list[Best]]) -> None:
        for (key, label, vector), (own,) in zip(anchors.value, found, strict=True):
            rows = np.flatnonzero((block.labels == label) & (block.ids != key))
            rows, scores = block.scan(vector, rows, own.least, ENDLESS, count)
            own.add(block.ids[rows], scores)

    return _scanned(blocks, lambda: [[Best(count)] for _ in anchors.value], scan).filter(F.col("rank") <= count)


def _negatives(blocks: DataFrame, anchors, limits, count: int) -> DataFrame:
    """For each anchor and positive, the highest scores within the limits among rows of other labels."""

    def scan(block: Block, found: list[list[Best]]) -> None:
        for (_, label, vector), own in zip(anchors.value, found, strict=True):
            if own:
                least, most = min(one.least for one in own), max(one.most for one in own)
                rows, scores = block.scan(vector, np.flatnonzero(block.labels != label), least, most)
                for one in own:
                    one.add(block.ids[rows], scores)

    def lists() -> list[list[Best]]:
        return [[Best(count, *limit) for limit in own] for own in limits.value]

    return _scanned(blocks, lists, scan).filter(F.col("rank") <= count)


def mine_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least: int = LEAST,
    most: int = MOST,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    A score is the inner product with the anchor, where a component x counts
    as floor(256 * x); shorter vectors end in zeros. An anchor's positives are
    the ``positives`` highest scores of its label, without rows that have its
    key. For each of them, the ``negatives`` highest scores of other labels
    between ``least`` and ``most`` hundredths of the positive's score are
    returned, numbered by ``rank``. Of equal scores, smaller keys come first.

    Rows whose key, label or vector is null, and those with a null, NaN or
    infinite component, take no part. Repeated rows count each. Anchors
    without positives or negatives give no rows, nor does an empty table.
    Other columns play no part.

    All anchors are compared with all blocks, several thousand anchors at a
    time; only these and their positives pass through the driver.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    named = F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(F.col(vector))
    used = rows.filter(named).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    blocks = used.select("id", "label", "vector").mapInPandas(_to_blocks, BLOCKS).checkpoint()
    turns = math.ceil(used.filter("is_anchor").count() / ANCHORS)
    found = spark.createDataFrame([], ", ".join(RESULT))
    if not turns:
        return found
    turn = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(turns)).alias("turn")
    anchors = used.filter("is_anchor").select("id", "label", "vector", turn).checkpoint()
    for i in range(turns):
        own = anchors.filter(F.col("turn") == i).collect()
        sent = spark.sparkContext.broadcast([(a.id, a.label, whole(np.array(a.vector))) for a in own])
        best = sorted(_positives(blocks, sent, positives).collect(), key=lambda row: (row.anchor, row["rank"]))
        limits: list[list[tuple[int, int]]] = [[] for _ in own]
        for row in best:
            limits[row.anchor].append((-(-least * row.score // 100), most * row.score // 100))
        known = [(row.anchor, row["rank"] - 1, own[row.anchor].id, row.id, row.score) for row in best]
        pairs = spark.createDataFrame(known, "anchor int, list int, anchor_id long, positive_id long, positive_score long")
        mined = _negatives(blocks, sent, spark.sparkContext.broadcast(limits), negatives)
        mined = mined.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        names = [name.split()[0] for name in RESULT]
        found = found.union(mined.join(F.broadcast(pairs), ["anchor", "list"]).select(*names).checkpoint())
    return found
