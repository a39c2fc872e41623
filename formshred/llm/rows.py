"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space, as a regular expression and as the characters themselves.
SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
# Bits of one bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def pack(rows: DataFrame) -> DataFrame:
    """The rows as one struct column ``row``, so that no working column can clash with theirs."""
    return rows.select(F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row"))


def field(name: str) -> Column:
    """A column of the packed row."""
    return F.col("row").getField(name)


def unpack(rows: DataFrame, **results: Column) -> DataFrame:
    """The packed row's columns, then the results, which replace columns of the same name."""
    taken = {name.lower() for name in results}
    own = [n for n in rows.schema["row"].dataType.names if n.lower() not in taken]
    return rows.select(*[field(n).alias(n) for n in own], *[c.alias(n) for n, c in results.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join many rows to one row per key, where a few keys may hold most rows.

    Groups come from an aggregation by the same key, and Spark would keep that
    partitioning for the join. The second join column, which follows from the
    key, makes it shuffle both sides for the join, and only then can adaptive
    execution split a key's rows among tasks.
    """
    tag = F.crc32(F.col(key).cast("string").cast("binary"))
    return rows.withColumn("_tag", tag).join(groups.withColumn("_tag", tag), [key, "_tag"], how).drop("_tag")


def bit_is_set(bits: str, position: str) -> Column:
    """Whether a bitmap has the bit at a position."""
    byte = F.substring(F.col(bits), F.shiftright(position, 3).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, F.col(position).bitwiseAND(7).cast("int")) == 1
