"""Vectors of whole numbers, for results that don't depend on the order of additions."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A component x counts as floor(SCALE * x), within these bounds.
SCALE = 256
LARGEST = 2**27


def read_embeddings(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/embeddings.parquet")


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor infinite components nor NaN."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))), F.lit(False))


def whole(vectors: np.ndarray) -> np.ndarray:
    """The vectors' components as whole numbers."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
