"""Sharding by histogram sort: splitters are found by counting, then every row moves once.

Rows are ordered by a 64-bit key. Each round counts the exact bytes below
finer boundaries around every splitter that isn't good enough yet. Once all
splitters are near their goal, one exchange sorts the rows into the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshred.llm.rows import field, pack, read_documents, unpack
from formshred.session import shared_dir

# Bits of the key that one round resolves: a round counts at most 4,096 ranges for each splitter.
ROUND_BITS = 12
# Low bits of a group key that tell the group's members apart.
MEMBER_BITS = 24


def group_key(group: Column, member: Column) -> Column:
    """A key that keeps a group's rows together, and yet lets a splitter cut a very large group."""
    low = (1 << MEMBER_BITS) - 1
    return F.xxhash64(group).bitwiseAND(~low).bitwiseOR(F.xxhash64(member).bitwiseAND(low))


def find_splitters(rows: DataFrame, key: str, size: str, shards: int, tolerance: float) -> list[int]:
    """The first keys of shards 1, 2, and so on, each within ``tolerance`` of a shard's size of its goal.

    Where single keys are larger than that, the nearest key border is taken.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, int] = {}
    # Splitters still to refine, by the key range (its leading bits) that holds them, and the bytes below it.
    ranges: dict[int, tuple[int, list[int]]] = {0: (0, list(range(1, shards)))} if total else {}
    depth = 0
    while ranges:
        step = min(ROUND_BITS, 64 - depth)
        # The sign bit is flipped, so that keys order as unsigned numbers from 0.
        prefix = F.shiftrightunsigned(F.col(key).bitwiseXOR(F.lit(-(2**63))), 64 - depth - step)
        inside = rows if depth == 0 else rows.filter(F.shiftrightunsigned(prefix, step).isin(list(ranges)))
        counted = inside.groupBy(prefix.alias("prefix")).agg(F.sum(size).alias("size")).collect()
        depth += step
        deeper: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, wanted) in ranges.items():
            own = sorted((r.prefix % 2**64, r["size"]) for r in counted if (r.prefix % 2**64) >> step == parent)
            for prefix_value, count in own:
                while wanted and below + count >= wanted[0] * total / shards:
                    goal = wanted[0] * total / shards
                    under, over = goal - below, below + count - goal
                    if min(under, over) <= slack or depth == 64:
                        border = prefix_value + (over < under)
                        found[wanted[0]] = (border << (64 - depth)) - 2**63
                    else:
                        deeper.setdefault(prefix_value, (below, []))[1].append(wanted[0])
                    wanted = wanted[1:]
                below += count
        ranges = deeper
    return [found[i] for i in sorted(found)]


def shard_rows(
    docs: DataFrame, key: str, size: str, shards: int = 24, tolerance: float = 0.002
) -> DataFrame:
    """Put rows into shards of nearly equal size, in key order.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard,
    without gaps from 0. Null keys count as the lowest key and null sizes as
    0. Rows with equal keys share a shard. A table without any bytes goes to
    shard 0.
    """
    shared_dir(docs.sparkSession)
    placed = pack(docs).select(
        "row", F.coalesce(field(key), F.lit(-(2**63))).alias("key"), F.coalesce(field(size), F.lit(0)).alias("size")
    )
    splitters = find_splitters(placed.select("key", "size").checkpoint(), "key", "size", shards, tolerance)
    # A splitter of 2**63 stands after the last key.
    edges = F.array(*[F.lit(s) for s in splitters if s < 2**63]).cast("array<long>")
    sharded = placed.withColumn("shard", F.size(F.filter(edges, lambda edge: edge <= F.col("key"))))
    order = ["shard", "key"]
    moved = (
        sharded.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("row", "shard", F.monotonically_increasing_id().alias("number"))
        .checkpoint()
    )
    part = F.shiftright("number", 33)
    # One row for each partition and shard in it.
    pieces = moved.groupBy("shard", part.alias("part")).agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")
    starts = pieces.select("shard", "part", (earlier - F.col("first")).alias("start"))
    slotted = moved.withColumn("part", part).join(F.broadcast(starts), ["shard", "part"])
    return unpack(slotted, shard=F.col("shard"), slot=F.col("number") + F.col("start"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    documents = read_documents(spark, base).withColumns({"size": size, "key": group_key(text, F.col("doc_id"))})
    return shard_rows(documents, "key", "size").select(
        "doc_id",
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
