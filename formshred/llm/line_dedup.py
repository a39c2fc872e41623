"""Line deduplication that can be extended and taken back.

An index keeps two tables. ``references`` counts exactly which documents hold
a line. ``filters`` holds, in cuckoo filters of many shards, the lines that
more than one document holds. Adding and removing documents updates both, and
only the shards whose lines changed are rebuilt. To clean documents, their
lines are probed in the small filters first, and only the lines found there
are checked against the exact table.
"""

from __future__ import annotations

import hashlib
from array import array
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.rows import SPACES, field, join_groups, pack, read_documents, unpack
from formshred.session import shared_dir

# Lines with fewer code points are never dropped.
SHORTEST = 10
SHARDS = 256
# Filters are broadcast in turns of at most this many bytes.
TURN_BYTES = 64 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTERS = "shard int, table int, slots binary"


class LineIndex(NamedTuple):
    references: DataFrame  # line binary, doc_id long: one row for each document that holds a line
    filters: DataFrame  # shard int, table int, slots binary: see Cuckoo


class Cuckoo:
    """A cuckoo filter of 16-bit fingerprints, four to a bucket, in one or more tables.

    A full table is followed by one twice as large, so an insertion never fails.
    """

    WIDTH = 4
    MOST_MOVES = 200

    def __init__(self, tables: list[bytes], expected: int = 0):
        self.tables = [array("H", table) for table in tables]
        if not tables:
            self._grow(expected)

    def _grow(self, expected: int) -> None:
        buckets = 1 << max(2, int(expected / self.WIDTH / 0.8)).bit_length()
        self.tables.append(array("H", bytes(2 * self.WIDTH * buckets)))

    @staticmethod
    def places(key: int, buckets: int) -> tuple[int, int, int]:
        """A key's fingerprint and its two buckets; each follows from the other and the fingerprint."""
        mark = (key & 0xFFFF) or 1
        first = (key >> 16) & (buckets - 1)
        return mark, first, first ^ (mark * 0x5BD1 & (buckets - 1))

    def add(self, key: int) -> None:
        table = self.tables[-1]
        buckets = len(table) // self.WIDTH
        mark, one, two = self.places(key, buckets)
        for bucket in (one, two):
            if self._replace(table, bucket, 0, mark):
                return
        moved = []
        for turn in range(self.MOST_MOVES):
            slot = two * self.WIDTH + (mark + turn) % self.WIDTH
            moved.append((slot, table[slot]))
            table[slot], mark = mark, table[slot]
            two ^= mark * 0x5BD1 & (buckets - 1)
            if self._replace(table, two, 0, mark):
                return
        for slot, before in reversed(moved):
            table[slot] = before
        self._grow(2 * len(table))
        self.add(key)

    def remove(self, key: int) -> None:
        """Take out a key that was added before."""
        for table in self.tables:
            mark, one, two = self.places(key, len(table) // self.WIDTH)
            if self._replace(table, one, mark, 0) or self._replace(table, two, mark, 0):
                return

    def _replace(self, table: array, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * self.WIDTH, (bucket + 1) * self.WIDTH):
            if table[slot] == old:
                table[slot] = new
                return True
        return False


def may_hold(tables: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Which keys some table of a shard may hold: false for none that was added."""
    found = np.zeros(len(keys), dtype=bool)
    for slots in tables:
        rows = slots.reshape(-1, Cuckoo.WIDTH)
        marks = np.maximum(keys & 0xFFFF, 1)
        one = (keys >> 16) & (len(rows) - 1)
        two = one ^ (marks * 0x5BD1 & (len(rows) - 1))
        found |= ((rows[one] == marks[:, None]) | (rows[two] == marks[:, None])).any(axis=1)
    return found


def line_key(line: Column) -> Column:
    """What makes lines equal: the MD5 of the line in lower case (A-Z), without white space at its ends."""
    return F.unhex(F.md5(F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER).cast("binary")))


def _long_lines(text: Column) -> Column:
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    long_ones = F.filter(lines, lambda line: F.length(F.btrim(line, F.lit(SPACES))) >= SHORTEST)
    return F.array_distinct(F.transform(long_ones, line_key))


def _id(column: Column) -> Column:
    """Documents without an id count as one document after all others."""
    return F.coalesce(column.cast("long"), F.lit(2**63 - 1))


def _hash(line: Column | str) -> Column:
    """48 bits of a line's key, for its shard's filter; the shard takes others."""
    return F.shiftrightunsigned(F.xxhash64(line), 16)


def _shard(line: Column | str) -> Column:
    return F.xxhash64(line).bitwiseAND(SHARDS - 1).cast("int")


def shared_lines(references: DataFrame) -> DataFrame:
    """Lines that at least two documents hold, with the number of references and the first document."""
    held = references.groupBy("line").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return held.filter("first < last").drop("last")


def empty_index(spark: SparkSession) -> LineIndex:
    return LineIndex(spark.createDataFrame([], "line binary, doc_id long"), spark.createDataFrame([], FILTERS))


def add_documents(index: LineIndex, docs: DataFrame, text: str = "text", order: str = "doc_id") -> LineIndex:
    """The index with the documents' lines."""
    new = docs.select(F.explode(_long_lines(F.col(text))).alias("line"), _id(F.col(order)).alias("doc_id"))
    return _moved(index, index.references.unionByName(new))


def remove_documents(index: LineIndex, docs: DataFrame, order: str = "doc_id") -> LineIndex:
    """The index as if the documents with these ids had never been added."""
    gone = docs.select(_id(F.col(order)).alias("doc_id")).distinct()
    return _moved(index, index.references.join(gone, "doc_id", "left_anti"))


def _moved(index: LineIndex, references: DataFrame) -> LineIndex:
    """Store the new references, and update the filters by the lines that became shared or ceased to be."""
    shared_dir(references.sparkSession)
    references = references.select("line", "doc_id").checkpoint()
    # Lines whose shared state stays the same cancel out, so untouched lines need no filter of their own.
    before = shared_lines(index.references).select("line", F.lit(-1).alias("sign"))
    after = shared_lines(references).select("line", F.lit(1).alias("sign"))
    changes = before.union(after).groupBy("line").agg(F.sum("sign").alias("sign")).filter("sign <> 0")
    keyed = changes.select(_shard("line").alias("shard"), _hash("line").alias("key"), "sign")

    def update(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        shard = (old if len(old) else new).shard.iloc[0]
        cuckoo = Cuckoo(old.sort_values("table").slots.tolist(), len(new))
        for key, sign in zip(new.key.tolist(), new.sign.tolist(), strict=True):
            (cuckoo.add if sign > 0 else cuckoo.remove)(key)
        rows = [(shard, i, table.tobytes()) for i, table in enumerate(cuckoo.tables)]
        return pd.DataFrame(rows, columns=["shard", "table", "slots"])

    filters = index.filters.groupBy("shard").cogroup(keyed.groupBy("shard")).applyInPandas(update, FILTERS)
    return LineIndex(references, filters.checkpoint())


def _probed(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows whose ``line`` the filters may hold. Shards are broadcast in turns of bounded size."""
    spark = lines.sparkSession
    sizes = filters.groupBy("shard").agg(F.sum(F.octet_length("slots")).alias("bytes")).orderBy("shard").collect()
    turns: list[list[int]] = []
    room = 0
    for shard, size in sizes:
        if size > room:
            turns.append([])
            room = max(TURN_BYTES, size)
        turns[-1].append(shard)
        room -= size
    found = lines.limit(0)
    for shards in turns:
        tables: dict[int, list[np.ndarray]] = {}
        for row in filters.filter(F.col("shard").isin(shards)).collect():
            tables.setdefault(row.shard, []).append(np.frombuffer(row.slots, dtype=np.uint16))
        held = spark.sparkContext.broadcast(tables)

        @F.pandas_udf("boolean")
        def may_be_shared(shard: pd.Series, key: pd.Series) -> pd.Series:
            result = np.zeros(len(key), dtype=bool)
            for one, rows in shard.groupby(shard).indices.items():
                result[rows] = may_hold(held.value.get(one, []), key.to_numpy()[rows])
            return pd.Series(result)

        own = lines.filter(_shard("line").isin(shards))
        found = found.unionByName(own.filter(may_be_shared(_shard("line"), _hash("line"))))
    return found


def drop_shared_lines(docs: DataFrame, index: LineIndex, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Drop each line that an earlier document holds, by ``order``, from the text.

    Lines are equal apart from white space at their ends and the case of A-Z.
    Lines of fewer than ten code points stay, and so do all places of a line
    in the first document that holds it. Adds ``n_lines`` (before) and
    ``n_dropped``. Null texts count as one empty line and become empty.
    Documents that share an id count as one.
    """
    shared_dir(docs.sparkSession)
    # Rows that agree in id and text lose the same lines, so both together identify what is dropped.
    own = F.xxhash64(field(order), field(text))
    rows = pack(docs).withColumn("own", own)
    # Plain columns first: a field of the packed row would take the whole row, text included, along with each line.
    plain = rows.select("own", _id(field(order)).alias("doc_id"), field(text).alias("text"))
    lines = plain.select("own", "doc_id", F.explode(_long_lines(F.col("text"))).alias("line"))
    shared = shared_lines(index.references).select("line", "first")
    later = join_groups(_probed(lines, index.filters), shared, "line").filter("first < doc_id")
    dropped = later.groupBy("own").agg(F.collect_set("line").alias("dropped"))

    @F.pandas_udf("text string, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, d) for t, d in zip(texts, drops, strict=True)], columns=["text", "n_dropped"])

    body = F.coalesce(field(text), F.lit(""))
    joined = join_groups(rows, dropped, "own", "left")
    kept = joined.withColumn("kept", without(F.when(F.col("dropped").isNotNull(), body), F.col("dropped")))
    return unpack(
        kept,
        **{text: F.coalesce("kept.text", body)},
        n_lines=F.size(F.split(body, "\n")).cast("long"),
        n_dropped=F.coalesce("kept.n_dropped", F.lit(0).cast("long")),
    )


def _without(text: str | None, dropped: np.ndarray | None) -> tuple[str | None, int]:
    """The text without the lines whose keys are given, and their number."""
    if dropped is None:
        return text, 0
    keys, lines = {bytes(key) for key in dropped}, text.split("\n")
    blank = SPACES.encode()
    kept = [x for x in lines if hashlib.md5(x.encode().strip(blank).lower()).digest() not in keys]
    return "\n".join(kept), len(lines) - len(kept)


def deduplicate_lines(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``drop_shared_lines`` by an index of the documents themselves."""
    return drop_shared_lines(docs, add_documents(empty_index(docs.sparkSession), docs, text, order), text, order)


def documents_without_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """For each document, its lines, those dropped and a digest of what stays."""
    kept = deduplicate_lines(read_documents(spark, base).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
