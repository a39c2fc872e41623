"""Mixing sources to target weights.

Each source's documents stand in a fixed random order, and blocks are slices
of that order. A splitting tree deals every source's exact number of blocks
to the output shards: at each fork, a multivariate hypergeometric draw says
how many blocks of each source go left. A shard then takes its own blocks,
which no other shard takes, and shuffles their documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshred.llm.rows import SPACE, SPACES, field, pack, read_documents, unpack
from formshred.session import shared_dir

# The first bits of a document's place by which sizes are counted to find a source's last block.
BIN_BITS = 12
PLAN = (
    "source string, source_size long, target double, rounds int, last long,"
    " blocks array<long>, step long, shards array<long>"
)


class Mix(NamedTuple):
    """How much to take: ``share`` of all sizes, dealt by the repeating ``weights``, no source over ``most`` times."""

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most: float = 2.0
    shards: int = 24
    blocks_per_shard: int = 64
    seed: int = 7


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(words == "", 0).otherwise(F.size(F.split(words, SPACE))).cast("long")


def targets(sizes: Sequence[int], mix: Mix) -> list[float]:
    """Each source's target. What a full source can't take is dealt to the others by weight."""
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    found = [0.0] * len(sizes)
    left, open_ones = mix.share * sum(sizes), set(range(len(sizes)))
    while open_ones:
        each = left / sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if each * weights[i] > mix.most * sizes[i]}
        for i in full or open_ones:
            found[i] = mix.most * sizes[i] if full else each * weights[i]
        left -= sum(found[i] for i in full)
        open_ones = open_ones - full if full else set()
    return found


def split_blocks(blocks: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to the shards; rows are shards, columns sources."""
    if shards == 1:
        return np.array([blocks], dtype=np.int64)
    left = shards // 2
    taken = rng.multivariate_hypergeometric(blocks, sum(blocks) * left // shards, method="marginals")
    return np.vstack([split_blocks(taken, left, rng), split_blocks(np.subtract(blocks, taken), shards - left, rng)])


def draw_mix(docs: DataFrame, size: str, source: str, key: str, mix: Mix = Mix()) -> DataFrame:
    """Say which shards of the mix take each document.

    Adds ``source_size``, ``target`` and ``draws``, an array with one struct
    (``shard``, ``place``) for each time the mix takes the document.
    ``explode`` it and sort each shard by ``place`` for the mixed rows
    (``mixed_rows``). A source is taken whole as often as its target allows,
    then up to the document that is nearest to the target.

    ``key`` and ``size`` decide a document's place, so reruns agree and rows
    with equal keys and sizes are drawn alike. Sources weigh by code point order, null
    last. Null sizes count as 0. The driver holds one row for each source and
    its share of every shard, never documents.
    """
    spark = docs.sparkSession
    length = F.coalesce(field(size).cast("long"), F.lit(0))
    placed = pack(docs).select(
        "row",
        field(source).cast("string").alias("source"),
        length.alias("size"),
        F.xxhash64(F.lit(mix.seed), field(key), length).alias("place"),
    )
    shared_dir(spark)
    places = placed.select("source", "size", "place").checkpoint()
    plan = spark.createDataFrame(_plan(places, mix), PLAN).withColumnRenamed("source", "of_source")
    joined = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of_source")), "left")
    draws = F.filter(F.transform(F.sequence(F.lit(0), F.col("rounds")), _draw), lambda draw: draw.isNotNull())
    return unpack(joined, source_size=F.col("source_size"), target=F.col("target"), draws=draws)


def _plan(places: DataFrame, mix: Mix) -> list[tuple]:
    """For each source: its size, target, and the blocks and shards that its documents fall into."""
    bins = places.groupBy("source", F.shiftright("place", 64 - BIN_BITS).alias("bin")).agg(F.sum("size").alias("size"))
    total = {row.source: row["size"] for row in bins.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(total, key=lambda name: (name is None, name or ""))
    aims = dict(zip(sources, targets([total[s] for s in sources], mix), strict=True))
    rounds = {s: min(int(aims[s] // total[s]) if total[s] else 0, math.ceil(mix.most)) for s in sources}
    rest = [(s, float(aims[s] - rounds[s] * total[s])) for s in sources]
    last = _last_places(places, bins, rest)

    block = max(1.0, sum(aims.values()) / (mix.shards * mix.blocks_per_shard))
    blocks = {s: [max(1, round(total[s] / block))] * rounds[s] + [max(1, round(r / block))] for s, r in rest}
    dealt = split_blocks([sum(blocks[s]) for s in sources], mix.shards, np.random.default_rng(mix.seed))
    ends = np.cumsum(dealt, axis=0) if sources else dealt
    return [
        (s, total[s], aims[s], rounds[s], last.get(s), blocks[s], _stride(sum(blocks[s])), ends[:, i].tolist())
        for i, s in enumerate(sources)
    ]


def _last_places(places: DataFrame, bins: DataFrame, rest: list[tuple]) -> dict[str | None, int]:
    """The place up to which a source's documents add up to nearly the rest of its target."""
    if not rest:
        return {}
    goals = places.sparkSession.createDataFrame(rest, "of_source string, goal double")
    by_bin = Window.partitionBy("source").orderBy("bin")
    same = F.col("source").eqNullSafe(F.col("of_source"))
    crossed = (
        bins.withColumn("before", F.sum("size").over(by_bin) - F.col("size"))
        .join(F.broadcast(goals), same)
        .filter("before < goal and before + size >= goal")
        .select("of_source", "bin", "before", "goal")
    )
    by_place = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    near = (
        places.join(F.broadcast(crossed), same & (F.shiftright("place", 64 - BIN_BITS) == F.col("bin")))
        .withColumn("middle", F.col("before") + F.sum("size").over(by_place) - F.col("size") / 2)
        .groupBy("source", "bin")
        .agg(F.max(F.when(F.col("middle") < F.col("goal"), F.col("place"))).alias("last"))
    )
    return {r.source: (r.bin << (64 - BIN_BITS)) - 1 if r["last"] is None else r["last"] for r in near.collect()}


def _stride(blocks: int) -> int:
    """A step that visits all blocks once, far from each other."""
    step = max(1, round(blocks * 0.618))
    while math.gcd(step, blocks) > 1:
        step += 1
    return step


def _draw(turn: Column) -> Column:
    """The shard and place of a document in one round through its source, or null if that round ends before it."""
    share = F.col("place") / F.lit(2.0**64) + 0.5
    drawn = F.when(turn < F.col("rounds"), 1.0).otherwise(F.col("last") / F.lit(2.0**64) + 0.5)
    count = F.get("blocks", turn)
    earlier = F.aggregate(F.slice("blocks", F.lit(1), turn), F.lit(0).cast("long"), lambda a, b: a + b)
    block = earlier + F.least(F.floor(share / drawn * count), count - 1)
    all_blocks = F.element_at("shards", -1)
    position = (block * F.col("step")) % all_blocks
    shard = F.size(F.filter("shards", lambda end: end <= position))
    place = F.xxhash64("place", turn)
    taken = (turn < F.col("rounds")) | (F.col("place") <= F.col("last"))
    return F.when(taken, F.struct(shard.alias("shard"), place.alias("place")))


def mixed_rows(drawn: DataFrame, shards: int) -> DataFrame:
    """The mix itself: one row for each draw, shard after shard and each shard shuffled.

    A shard fills several partitions in a row, cut at even places, so that the
    session's number of shuffle partitions sets how much a task holds.
    """
    kept = [F.col(f"`{name}`") for name in drawn.columns if name not in ("draws", "source_size", "target")]
    rows = drawn.select(F.explode("draws").alias("draw"), F.struct(*kept).alias("row"))
    cuts = math.ceil(int(drawn.sparkSession.conf.get("spark.sql.shuffle.partitions")) / shards)
    cut = F.least(F.floor((F.col("draw.place") / F.lit(2.0**64) + 0.5) * cuts), F.lit(cuts - 1))
    partition = (F.col("draw.shard") * cuts + cut).cast("int")
    return rows.repartitionById(shards * cuts, partition).sortWithinPartitions("draw.place").select("row.*")


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, how many words of it the mix holds, and its source's size and target in words."""
    mix = Mix()
    documents = read_documents(spark, base).withColumn("size", word_count(F.col("text")))
    drawn = draw_mix(documents, "size", "source", "doc_id", mix)
    # Rows that agree in these columns are drawn alike.
    own = F.struct("doc_id", "source", "size").alias("own")
    # A sum of doubles may depend on the order of rows, so Spark keeps the shards shuffled for it.
    words = F.sum(word_count(F.col("text")).cast("double")).alias("words")
    mixed = mixed_rows(drawn, mix.shards).select(own, "text").groupBy("own").agg(words)
    rows = drawn.select(own, "source_size", "target", "draws").groupBy("own", "source_size", "target", "draws").count()
    taken = F.coalesce(F.col("words") / F.col("count"), F.lit(0)).cast("long").alias("taken")
    found = F.struct("own.doc_id", "own.size", "source_size", "target", taken, "own.source", "draws")
    return rows.join(mixed, "own", "left").select(F.inline(F.array_repeat(found, F.col("count").cast("int"))))
