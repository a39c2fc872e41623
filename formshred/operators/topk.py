"""Exact top-k per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    buckets: int = 64,
    bucket_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total ``order``.

    Rows are first ranked inside hash buckets of (group, ``bucket_cols``),
    keeping ``k`` per bucket, so that a group with millions of rows is
    spread over ``buckets`` tasks. The global top ``k`` is then taken from
    at most ``k * buckets`` survivors per group. ``order`` must be total
    (no ties left) for the result to be exact and deterministic.
    """
    salt_src = [F.col(c) for c in (bucket_cols or df.columns)]
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*salt_src), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (
        salted.withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank", "_bucket")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
