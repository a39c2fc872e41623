"""Exact deduplication: a Bloom filter finds the rows that may repeat, and only those shuffle.

The first pass hashes every key to two bits of one block of the filter, and
keeps the bits that at least two rows hit. The second pass tests each row
against the broadcast filter. A row with a bit missing is alone with its key
and passes straight through; the others are grouped exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.rows import field, join_groups, pack, read_documents, unpack
from formshred.session import shared_dir

# Bits of one bitmap of Spark's bitmap functions, which is one block of the filter.
BLOCK_BITS = 32768


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text, in which null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256)


def mark_duplicates(rows: DataFrame, key: str, order: str, filter_bits: int = 1 << 27) -> DataFrame:
    """Mark all but one of the rows that share a key.

    Adds ``keep_id`` (``order`` of the row that stays, the largest of its
    group), ``group_size`` and ``kept``. Exactly one row of each group is kept,
    also when rows repeat with the same ``order``. A null ``order`` comes
    below all others; null keys form one group. An empty table stays empty.

    ``filter_bits`` bounds what is broadcast (16 MB by default). A filter that is small
    for the input sends more single rows through the shuffle and changes no
    result. About ten bits a row keep that share near 3 %.
    """
    shared_dir(rows.sparkSession)
    blocks = max(1, filter_bits // BLOCK_BITS)
    digest = F.xxhash64(field(key))
    hashed = pack(rows).select(
        "row",
        F.pmod(digest, F.lit(blocks)).alias("block"),
        F.shiftrightunsigned(digest, 30).bitwiseAND(BLOCK_BITS - 1).alias("bit_a"),
        F.shiftrightunsigned(digest, 47).bitwiseAND(BLOCK_BITS - 1).alias("bit_b"),
    )
    hit_twice = (
        hashed.select("block", F.explode(F.array_distinct(F.array("bit_a", "bit_b"))).alias("bit"))
        .groupBy("block", "bit")
        .count()
        .filter("count > 1")
    )
    repeats = hit_twice.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).checkpoint()
    probed = hashed.join(F.broadcast(repeats), "block", "left").withColumn(
        "may_repeat", F.coalesce(_is_set("bits", "bit_a") & _is_set("bits", "bit_b"), F.lit(False))
    )
    single = unpack(
        probed.filter(~F.col("may_repeat")),
        keep_id=field(order),
        group_size=F.lit(1).cast("long"),
        kept=F.lit(True),
    )
    # Stored once, so that the numbers which tell repeated rows apart stay the same for both uses.
    candidates = (
        probed.filter("may_repeat")
        .select("row", F.coalesce(field(key).cast("string"), F.lit("")).alias("key"), field(key).isNull().alias("no_key"))
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn("key", F.concat(F.when(F.col("no_key"), "-").otherwise("+"), "key"))
        .drop("no_key")
        .checkpoint()
    )
    groups = candidates.groupBy("key").agg(
        F.max(F.struct(field(order).alias("order"), "number")).alias("last"), F.count("*").alias("size")
    )
    marked = join_groups(candidates, groups, "key")
    return single.unionByName(
        unpack(
            marked,
            keep_id=F.col("last.order"),
            group_size=F.col("size"),
            kept=F.col("number") == F.col("last.number"),
        )
    )


def _is_set(bits: str, position: str) -> Column:
    """Whether the bitmap has the bit at a position."""
    byte = F.substring(F.col(bits), F.shiftright(position, 3).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, F.col(position).bitwiseAND(7).cast("int")) == 1


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """For each document, the one that stays of those with its exact text."""
    documents = read_documents(spark, base).select("doc_id", text_digest("text").alias("text_sha256"))
    return mark_duplicates(documents, "text_sha256", "doc_id").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
