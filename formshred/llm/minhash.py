"""Near-duplicate groups of documents by the MinHash signatures of their shingle sets.

Documents with the same set of word shingles count as one. Each distinct set
is posted under several bands of its signature, and sets that agree in all
coordinates of a band form a list. Alike sets meet in some list almost surely,
others seldom.

* Pairs of alike sets meet in many lists, and most of these have the same
  members. One list of each kind stays.
* The full sets of each list are compared with each other in one task. A long
  list is dealt to several tasks so that any two of its sets meet in one.
* A task returns only as many links as it takes to join what it found alike.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.components import connected_components
from formshred.llm.rows import BITMAP_BITS, bit_is_set, join_groups, read_documents
from formshred.session import saved, shared_dir

WIDTH = 2
# Least similarity in hundredths: shared shingles of all shingles of both documents.
LEAST = 80
# Coordinates of a band, and the chance that two sets of the least similarity agree in no band.
BAND = 4
MISSED = 1e-6
# Sets of a list that a task compares with as many others at most, and shingles that it looks at together.
MEMBERS = 1000
COLUMNS = 2048
# Bits of the filter that keeps documents without candidates out of a shuffle: 16 MB.
FILTER_BITS = 1 << 27

MIXER = np.uint64(0x9E3779B97F4A7C15)


def band_count(least: int) -> int:
    """Bands after which a pair of the least similarity is missed with a chance of ``MISSED``."""
    agreed = min((least / 100) ** BAND, 1 - MISSED)
    return math.ceil(math.log(MISSED) / math.log1p(-agreed))


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    Words are split at ASCII white space, with A-Z in lower case. Fewer words
    than ``width`` are one shingle; no words leave an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    mixed = hashes[: len(hashes) - width + 1]
    for i in range(1, width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIXER + hashes[i : len(hashes) - width + 1 + i]
    return np.unique(mixed)


def band_keys(hashes: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of the MinHash signature of a set that isn't empty.

    Each coordinate is the least of the hashes after a multiplication and an addition of its own.
    """
    chance = np.random.default_rng(12)
    factors = chance.integers(0, 2**31, (bands * BAND, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = chance.integers(0, 2**32, (bands * BAND, 1), dtype=np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [short[start : start + 2048] for start in range(0, len(short), 2048)]
    least = np.min([(factors * part + offsets).min(axis=1) for part in parts], axis=0).astype(np.uint64)
    keys = np.arange(bands, dtype=np.uint64)
    for values in least.reshape(bands, BAND).T:
        keys = (keys ^ (keys >> np.uint64(31))) * MIXER + values
    return (keys ^ (keys >> np.uint64(31))) * MIXER


def _profile(width: int, bands: int):
    @F.pandas_udf("n_shingles long, digest binary, bands array<long>")
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_set(text, width)
            if len(hashes):
                digest = xxhash.xxh3_128_digest(hashes.tobytes())
                rows.append((len(hashes), digest, band_keys(hashes, bands).view(np.int64)))
            else:
                rows.append((0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])

    return profile


def _shingles(width: int):
    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, width).view(np.int64) for text in texts], dtype=object)

    return shingles


def shared_counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many hashes each two sets share; the sets stand one after the other in ``hashes``."""
    order = np.argsort(hashes)
    ranked, owner = hashes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    same = ranked[1:] == ranked[:-1]
    often = np.append(same, False) | np.insert(same, 0, False)
    column = np.cumsum(~np.insert(same, 0, False)[often]) - 1
    owner = owner[often]
    shared = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        first, last = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((len(sizes), column[last - 1] + 1 - start), dtype=np.float32)
        held[owner[first:last], column[first:last] - start] = 1
        shared += held @ held.T
    return shared


def joined_sets(shared: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """The first set that each set reaches by links: shared / (one + other - shared) >= least / 100."""
    roots = np.arange(len(sizes))
    left = roots
    while len(left):
        root, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            both = shared[np.ix_(reached, left)].astype(np.int64)
            alike = (both * (100 + least) >= (sizes[reached, None] + sizes[left]) * least).any(axis=0)
            reached, left = left[alike], left[~alike]
            roots[reached] = root
    return roots


def _links(least: int):
    def links(members: pa.Table) -> pa.Table:
        nodes, sets = members["node"].to_numpy(), members["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        roots = joined_sets(shared_counts(sets.flatten().to_numpy(), sizes), sizes, least)
        linked = roots != np.arange(len(roots))
        return pa.table({"a": nodes[roots[linked]], "b": nodes[linked]})

    return links


def candidate_lists(sets: DataFrame) -> DataFrame:
    """``token``, ``size`` and ``node`` for the lists of two sets or more, one of all lists with the same members."""
    tokens = sets.select("node", F.explode("bands").alias("token"))
    members = [F.count("*").alias("size"), F.min("node").alias("least"), F.bit_xor(F.xxhash64("node")).alias("all")]
    lists = tokens.groupBy("token").agg(*members).filter("size > 1")
    lists = lists.groupBy("size", "least", "all").agg(F.min("token").alias("token"))
    return join_groups(tokens, lists.select("token", "size"), "token")


def dealt_lists(lists: DataFrame) -> DataFrame:
    """``token``, ``part`` and ``node``: lists of over ``MEMBERS`` sets in parts, so that any two sets share one.

    The sets of a long list are dealt into stacks, and each part has two of the stacks.
    """
    stacks = F.ceil(F.col("size") / MEMBERS)
    dealt = lists.withColumn("stacks", stacks).withColumn("own", F.pmod(F.xxhash64("node"), "stacks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("stacks") - 1), lambda x: (x != F.col("own")) | (F.col("stacks") == 1))
    parts = F.transform(others, lambda x: F.least(x, "own") * F.col("stacks") + F.greatest(x, "own"))
    return dealt.select("token", "node", F.explode(parts).alias("part"))


def shingles_of(nodes: DataFrame, sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``node`` and ``shingles`` of the nodes, from the text of one document each.

    A filter of bounded size, with a bit for each wanted document, keeps most
    others out of the shuffle.
    """
    wanted = saved(nodes.join(sets.select("node", "own"), "node"))
    bit = F.pmod("own", F.lit(FILTER_BITS))
    place = {"block": F.floor(bit / BITMAP_BITS), "bit": F.pmod("own", F.lit(BITMAP_BITS))}
    bits = wanted.withColumns(place).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    near = texts.withColumns(place).join(F.broadcast(bits), "block").filter(bit_is_set("bits", "bit"))
    found = near.select("own", "text").join(wanted, "own").dropDuplicates(["own", "node"])
    return found.select("node", _shingles(width)("text").alias("shingles"))


def near_copy_groups(
    docs: DataFrame, text: str = "text", order: str = "doc_id", width: int = WIDTH, least: int = LEAST
) -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Documents are linked if their sets of word shingles share ``least``
    hundredths of all their shingles, and groups hold all that links reach.
    Returns ``order``, ``n_shingles``, ``component_id`` (the smallest ``order``
    of the group, nulls aside) and ``kept`` (whether the document has it).
    Other columns play no part. Null texts and texts without words have no
    shingles and are linked with nothing. Repeated rows stay and are linked.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(order).alias("id"), F.col(text).alias("text")).withColumn("own", F.xxhash64("id", "text"))
    profile = _profile(width, band_count(least))("text").alias("set")
    profiles = saved(texts.select("id", "own", profile).select("id", "own", "set.*"))
    parts = [F.min("id").alias("first"), F.min("own").alias("own"), F.first("bands").alias("bands")]
    sets = profiles.filter("n_shingles > 0").groupBy("digest").agg(*parts)
    sets = saved(sets.withColumn("node", F.monotonically_increasing_id()))

    lists = saved(candidate_lists(sets))
    shingles = shingles_of(lists.select("node").distinct(), sets, texts, width)
    members = dealt_lists(lists).join(shingles, "node")
    links = members.groupBy("token", "part").applyInArrow(_links(least), "a long, b long")
    roots = connected_components(saved(links))

    rooted = sets.join(roots, "node", "left").select("digest", "first", F.coalesce("root", "node").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = join_groups(rooted.select("digest", "root"), firsts, "root").select("digest", "component_id")
    marked = join_groups(profiles.select("id", "n_shingles", "digest"), classes, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    found = marked.select(F.col("id"), "n_shingles", component.alias("component_id"))
    return found.select(F.col("id").alias(order), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each document's number of word pairs and the smallest document of its near-duplicate group."""
    return near_copy_groups(read_documents(spark, base))
