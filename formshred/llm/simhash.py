"""Near-duplicate groups by SimHash fingerprints.

A fingerprint's eight bytes are indexed by position. Two fingerprints that
differ in at most three bits share at least five of their eight positional
bytes. Any five positions hold three of the first four or three of the last
four, so every such pair meets in one of eight posting lists, each keyed by
three positional bytes. Pairs in a list are kept if they share five bytes or
more, and are then verified by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.components import connected_components
from formshred.llm.rows import field, join_groups, pack, read_documents, unpack
from formshred.session import shared_dir

WIDTH = 3
MOST_BITS = 3
# Positions (from the lowest byte) that key the posting lists.
POSTINGS = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def simhash(text: str | None, width: int = WIDTH) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words.

    Words are split at ASCII white space, with A-Z in lower case. A text with
    fewer words than ``width`` is one shingle. A bit is set if more than half
    of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, width: int = WIDTH) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")

    return of(text)


def near(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether fingerprints share five positional bytes (the count filter) and differ in three bits at most."""
    differ = one ^ other
    shared = (differ.reshape(-1, 1).view(np.uint8) == 0).sum(axis=1)
    found = shared >= 8 - MOST_BITS
    found[found] = np.bitwise_count(differ[found].view(np.uint64)) <= MOST_BITS
    return found


def link_list(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint of one posting list, a fingerprint that stands for all it is linked to there.

    Neighbours in sorted order are linked first. Then every fingerprint
    outside the largest class is compared with the whole list. Pairs inside
    that class are connected already, so a large group of near copies needs
    no comparison of all its pairs.
    """
    roots = np.arange(len(prints))

    def join(i: int, others: np.ndarray) -> None:
        classes = np.unique(roots[np.append(others, i)])
        if len(classes) > 1:
            roots[np.isin(roots, classes[1:])] = classes[0]

    for i in np.flatnonzero(near(prints[1:], prints[:-1])):
        roots[i + 1] = roots[i]
    largest = np.bincount(roots).argmax()
    for i in np.flatnonzero(roots != largest):
        join(i, np.flatnonzero(near(prints, prints[i : i + 1])))
    return prints[roots]


def _link_postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links inside each posting list. Rows come sorted by list, and a list may span batches."""
    kept = pd.DataFrame({"posting": pd.Series(dtype="int64"), "print": pd.Series(dtype="int64")})
    for batch in batches:
        rows = pd.concat([kept, batch], ignore_index=True)
        open_list = rows.posting == rows.posting.iloc[-1] if len(rows) else slice(0)
        kept = rows[open_list]
        yield _links(rows[~open_list])
    yield _links(kept)


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    prints, postings = rows["print"].to_numpy(), rows.posting.to_numpy()
    starts = np.flatnonzero(np.diff(postings, prepend=postings[:1] - 1))
    ends = np.append(starts[1:], len(postings))
    many = ends - starts > 1
    found = [(prints[s:e], link_list(prints[s:e])) for s, e in zip(starts[many], ends[many], strict=True)]
    a, b = (np.concatenate([pair[i] for pair in found]) if found else np.empty(0, np.int64) for i in (0, 1))
    return pd.DataFrame({"a": a[a != b], "b": b[a != b]})


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every distinct fingerprint (column ``print``) that has another one near it."""

    def posting(number: int, positions: tuple[int, ...]) -> Column:
        key = F.lit(number).cast("long")
        for position in positions:
            key = key * 256 + F.shiftrightunsigned("print", 8 * position).bitwiseAND(255)
        return key

    keys = F.array(*[posting(i, positions) for i, positions in enumerate(POSTINGS)])
    postings = prints.select(F.explode(keys).alias("posting"), "print")
    sorted_lists = postings.repartition("posting").sortWithinPartitions("posting", "print")
    return connected_components(sorted_lists.mapInPandas(_link_postings, "a long, b long"))


def group_near_copies(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Adds ``fingerprint`` (16 hex digits), ``component_id`` (the smallest
    ``order`` of the group) and ``component`` (a number for the group, which
    is there even if all of its ``order`` are null). Null and empty texts have
    the fingerprint zero and are linked like any other.
    """
    shared_dir(docs.sparkSession)
    printed = docs.select(F.col(order).alias("id"), fingerprint(F.col(text)).alias("print"))
    prints = printed.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    roots = link_fingerprints(prints).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = join_groups(rooted.select("print", "root"), firsts, "root")
    marked = join_groups(pack(docs).withColumn("print", fingerprint(field(text))), classes, "print")
    return unpack(
        marked,
        fingerprint=F.lower(F.lpad(F.hex("print"), 16, "0")),
        component_id=F.col("component_id"),
        component=F.col("root"),
    )


def keep_one_of_each(grouped: DataFrame, order: str = "doc_id") -> DataFrame:
    """The first document of each group, without the columns that ``group_near_copies`` added."""
    first = grouped.filter(F.col(order).eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["component"]).drop("fingerprint", "component_id", "component")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    grouped = group_near_copies(read_documents(spark, base).select("doc_id", "text"))
    return grouped.select("doc_id", "fingerprint", "component_id")
