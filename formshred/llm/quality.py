"""Quality scores from a generalised additive model with pairwise interactions.

A text becomes some twenty numbers, and each number one of 32 bins. The model
has one score for each bin of each feature, and for each cell of a few pairs
of features. They are learnt by boosting: shallow trees on one feature after
the other, round after round, each correcting what all others leave. A score
is then a sum of table entries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.language_model import held_out
from formshred.llm.rows import read_documents
from formshred.session import shared_dir

# Labelled rows that the model is fitted on at most, the first by a hash of their key.
MOST_ROWS = 100_000
BINS = 32
CELLS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
# Regularises the value of a leaf.
PRIOR = 5.0

CLASSES = "lower upper digit stop comma symbol bar exclamation space line other".split()
FEATURES = [
    *CLASSES,
    *"length words word_length distinct_words long_words short_words capital_words repeated_lines line_length".split(),
]


def _byte_classes() -> np.ndarray:
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:"]
    groups += ["#$%&*+/<=>@\\^_~{}[]", "|", "!?", " \t", "\n"]
    classes = np.full(256, len(groups))
    for number, group in enumerate(groups):
        classes[list(group.encode())] = number
    return classes


BYTE_CLASSES = _byte_classes()


def measure(text: str | None) -> np.ndarray:
    """The features of a whole text. Those of null and empty texts are all zero."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return np.zeros(len(FEATURES))
    shares = np.bincount(BYTE_CLASSES[np.frombuffer(raw, dtype=np.uint8)], minlength=len(CLASSES)) / len(raw)
    words, lines = raw.split(), raw.split(b"\n")
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    many = max(len(words), 1)
    rest = [
        np.log1p(len(raw)),
        np.log1p(len(words)),
        lengths.sum() / many,
        len(set(words)) / many**0.8,
        (lengths > 12).sum() / many,
        (lengths < 4).sum() / many,
        sum(map(bytes.isupper, words)) / many,
        1 - len(set(lines)) / len(lines),
        np.log1p(len(raw) / len(lines)),
    ]
    return np.concatenate([shares, rest])


def features(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t) for t in texts], dtype=object)

    return measured(text)


class Additive(NamedTuple):
    """Bin borders of each feature, its scores, and the scores of pairs of features."""

    start: float
    borders: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        bins = bins_of(values, self.borders)
        total = np.full(len(values), self.start)
        for feature, table in enumerate(self.tables):
            total += table[bins[:, feature]]
        coarse = bins * CELLS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def bins_of(values: np.ndarray, borders: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(b, column, side="right") for b, column in zip(borders, values.T, strict=True)], 1)


def _cut(push: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over ordered bins: the step of each bin, from sums of gradients and their weights."""
    whole = push.sum() ** 2 / (weight.sum() + PRIOR)
    left, left_weight = np.cumsum(push)[:-1], np.cumsum(weight)[:-1]
    gain = left**2 / (left_weight + PRIOR) + (push.sum() - left) ** 2 / (weight.sum() - left_weight + PRIOR) - whole
    if depth == 0 or not len(gain) or gain.max() <= 1e-9:
        return np.full(len(push), push.sum() / (weight.sum() + PRIOR))
    at = int(gain.argmax()) + 1
    return np.concatenate([_cut(push[:at], weight[:at], depth - 1), _cut(push[at:], weight[at:], depth - 1)])


def _cut_cells(push: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over the cells of two features: one cut of the first, then one of the second on either side."""
    best, gain = np.zeros_like(push), -1.0
    for at in range(1, CELLS):
        halves = []
        for part in (slice(0, at), slice(at, CELLS)):
            steps = _cut(push[part].sum(axis=0), weight[part].sum(axis=0), 1)
            halves.append(np.tile(steps, (len(push[part]), 1)))
        steps = np.vstack(halves)
        if (found := (steps * push).sum()) > gain:
            best, gain = steps, found
    return best


def fit(values: np.ndarray, labels: np.ndarray) -> Additive:
    """Learn the tables. Without rows, every text scores one half."""
    count = len(FEATURES)
    shares = np.linspace(0, 1, BINS + 1)[1:-1]
    borders = [np.quantile(column, shares) if len(column) else np.zeros(BINS - 1) for column in values.T]
    tables, pairs, pair_tables = np.zeros((count, BINS)), [], np.zeros((0, CELLS, CELLS))
    if not len(labels):
        return Additive(0.0, borders, tables, pairs, pair_tables)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(rate / (1 - rate)))
    bins = bins_of(values, borders)
    coarse = bins * CELLS // BINS
    total = np.full(len(labels), start)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for feature in range(count):
            steps = RATE * _cut(*sums(bins[:, feature], BINS), depth=2)
            tables[feature] += steps
            total += steps[bins[:, feature]]
    cells = {(a, b): coarse[:, a] * CELLS + coarse[:, b] for a in range(count) for b in range(a)}

    def step(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        push, weight = (x.reshape(CELLS, CELLS) for x in sums(cells[pair], CELLS * CELLS))
        found = _cut_cells(push, weight)
        return float((found * push).sum()), found

    pairs = sorted(cells, key=lambda pair: -step(pair)[0])[:PAIRS]
    pair_tables = np.zeros((len(pairs), CELLS, CELLS))
    for _ in range(ROUNDS // 3):
        for number, pair in enumerate(pairs):
            steps = RATE * step(pair)[1]
            pair_tables[number] += steps
            total += steps.ravel()[cells[pair]]
    return Additive(start, borders, tables, pairs, pair_tables)


def train(measured: DataFrame, labels: DataFrame, label: str, key: str = "doc_id") -> Additive:
    """Fit the model on the rows of ``measured`` (``key``, ``features``) that have a label.

    Rows without key or label teach nothing. At most ``MOST_ROWS`` rows come
    to the driver, as features only.
    """
    known = labels.select(key, F.col(label).cast("double").alias("label")).dropna()
    # Of more labelled rows than the model takes, only those with small hashes reach the sort, so that
    # the partitions together send little more than the limit.
    share = min(1, 1.2 * MOST_ROWS / max(known.count(), 1))
    near = F.xxhash64(key) <= min(2**63 - 1, int(2**64 * share) - 2**63)
    rows = measured.join(known.filter(near), key).orderBy(F.xxhash64(key), "label").limit(MOST_ROWS).select("features", "label")
    found = rows.toPandas()
    values = np.stack(found.features.to_list()) if len(found) else np.zeros((0, len(FEATURES)))
    return fit(values, found.label.to_numpy(dtype=float))


def score(values: Column, model: Additive) -> Column:
    """The probability of label 1 for a column of features."""

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

    return scored(values)


# A document with at least this score counts as good.
GOOD = 0.3


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents (``doc_id``, ``text``) that score as good by a model of those with a ``quality`` label."""
    shared_dir(docs.sparkSession)
    model = train(docs.select("doc_id", features(F.col("text")).alias("features")), labels, "quality")
    return docs.filter(score(features(F.col("text")), model) >= GOOD)


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a model of the labelled ones that aren't held out."""
    shared_dir(spark)
    measured = read_documents(spark, base).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), features(F.col("text")).alias("features")
    )
    measured = measured.checkpoint()
    model = train(measured.filter("not held_out"), spark.read.parquet(f"{base}/labels.parquet"), "quality")
    scored = measured.select("doc_id", "held_out", score(F.col("features"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
