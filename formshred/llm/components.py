"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formshred.llm.rows import join_groups
from formshred.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``root``.

    ``links`` has the long columns ``a`` and ``b``. In every round a node takes
    the smallest root among its own and its neighbours', and then that root's
    root, so long chains shorten quickly. Rounds end when no root changes.
    Every round is stored, and the driver sees only the count of changes.
    """
    both_ways = F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    edges = saved(links.filter("a <> b").select(F.inline(both_ways)).distinct())
    roots = saved(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")))
    while True:
        seen = join_groups(edges.select("node", F.col("other").alias("key")), roots.toDF("key", "root"), "key")
        nearest = seen.groupBy("node").agg(F.min("root").alias("near"))
        closer = roots.join(nearest, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("key"))
        jumped = join_groups(closer, roots.toDF("key", "root"), "key").select("node", "old", F.least("key", "root").alias("root"))
        jumped = saved(jumped)
        roots = jumped.select("node", "root")
        if jumped.filter("root <> old").isEmpty():
            return roots
