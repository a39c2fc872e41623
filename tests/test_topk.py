"""Exact top-k per group, checked against a brute-force ranking on skewed made-up rows."""

import random

from pyspark.sql import functions as F

from formshred.operators.topk import top_k_per_group


def test_top_k_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", f"v{rng.randrange(5000)}", rng.randrange(50)) for _ in range(20000)]
    rows += [(f"g{i}", f"v{j}", rng.randrange(5)) for i in range(30) for j in range(rng.randrange(1, 15))]
    rows += [("ties", "b", 3), ("ties", "a", 3), ("ties", "c", 3), ("ties", None, 3)]
    df = spark.createDataFrame(rows, "grp string, value string, n int")
    k = 10
    got = top_k_per_group(
        df, ["grp"], [F.col("n").desc(), F.col("value").asc_nulls_first()], k, buckets=16, bucket_cols=["value"]
    ).collect()
    by_group = {}
    for g, v, n in rows:
        by_group.setdefault(g, []).append((v, n))
    expected = []
    for g, items in by_group.items():
        ranked = sorted(items, key=lambda t: (-t[1], (t[0] is not None, t[0] or "")))[:k]
        expected += [(g, v, n, i + 1) for i, (v, n) in enumerate(ranked)]
    assert sorted(((r.grp, r.value, r.n, r.rank) for r in got), key=repr) == sorted(expected, key=repr)
