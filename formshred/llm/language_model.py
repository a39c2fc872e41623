"""Language-model scores from a Bloom filter of n-gram counts.

Counts of words and word pairs are rounded to powers of a base. A filter
holds one entry for every level that an n-gram's count reaches, and probing
level after level until one is missing gives the count back. The filter grows
with its entries. Workers keep it on disk and read it in turns of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm.rows import SPACES, field, pack, read_documents, unpack
from formshred.session import shared_dir

BASE = 1.5
PROBES = 4
# About one in a hundred n-grams that were never added is found at this size.
ENTRY_BITS = 10
# Parts of the filter: as many for words as for pairs.
SEGMENTS = 1024
# A worker holds about this much of the filter at a time.
TURN_BYTES = 64 << 20
PAIR_WEIGHT = 0.3
# Tokens counted together, and tokens looked up together.
CHUNK = 1 << 21
LOOKED_UP = 1 << 20
# Exact counts of at most this many frequent words are sent to every worker.
FREQUENT = 1 << 18

END = np.uint64(0x9AE16A3B2F90404E)
GRAMS = "segment int, gram long, count long"


class Model(NamedTuple):
    turns: tuple[Broadcast, ...]  # the filter's segments: where each starts, its number of bits, and all packed bits
    tokens: int
    words: int


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it; a text's first token follows an end. The lowest bit marks pairs."""
    before = np.roll(tokens, 1)
    return _mix(_mix(before) + tokens) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hasher:
    """Hashes of all words of many texts at once, as polynomials in their bytes."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        codes = np.arange(256)
        lower = np.where((codes >= ord("A")) & (codes <= ord("Z")), codes + 32, codes).astype(np.uint64)
        self.values = _mix(lower + np.uint64(1))
        self.space = np.isin(codes, list(SPACES.encode()))
        self._grow(1 << 20)

    def _grow(self, count: int) -> None:
        self.up, self.down = _powers(self.BASE, count), _powers(pow(self.BASE, -1, 2**64), count)

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of the texts in a row, and how many each text has.

        Tokens are the words between ASCII white space, with A-Z in lower
        case, and one end for each text. Their lowest bit is 0.
        """
        encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        codes = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
        if len(codes) >= len(self.up):
            self._grow(2 * len(codes))
        borders = np.flatnonzero(np.diff(self.space[codes], prepend=True))
        starts, ends = borders[0::2], borders[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[codes] * self.up[: len(codes)])])
        words = _mix((sums[ends] - sums[starts]) * self.down[starts]) & ~np.uint64(1)
        text_ends = np.cumsum([len(text) + 1 for text in encoded])
        last = np.searchsorted(starts, text_ends)
        return np.insert(words, last, END), np.diff(last, prepend=0) + 1


def _blocks(texts: Iterator[str | None], most: int = 1 << 20) -> Iterator[list[str | None]]:
    """Texts in lists of about a million characters, so that memory stays bounded."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def _counts_of(docs: DataFrame, text: str, pairs: bool) -> DataFrame:
    """How often each word, or each word pair, stands in the texts, by the hash."""

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"segment": _segment(grams), "gram": grams.view(np.int64), "count": counts})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, held = Hasher(), []
        for block in _blocks(text for batch in batches for text in batch.iloc[:, 0]):
            tokens, _ = hasher.tokens(block)
            held.append(_pairs(tokens) if pairs else tokens)
            if sum(map(len, held)) >= CHUNK:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    found = docs.select(text).mapInPandas(count, GRAMS)
    return found.repartition("segment").groupBy("segment", "gram").agg(F.sum("count").alias("count"))


def _segment(grams: np.ndarray) -> np.ndarray:
    """Even segments hold words, odd ones pairs."""
    return ((grams >> np.uint64(55) << np.uint64(1)) | (grams & np.uint64(1))).astype(np.int32)


def _positions(grams: np.ndarray, level: int, bits: int | np.ndarray) -> np.ndarray:
    """The bits of one level's entries inside their segments, one row for each probe."""
    first = _mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = (first >> np.uint64(32)) | np.uint64(1)
    bits = np.asarray(bits, dtype=np.uint64)
    return np.stack([(first + np.uint64(i) * step) % bits for i in range(PROBES)]).astype(np.int64)


def _levels(counts: np.ndarray) -> np.ndarray:
    """How many levels a count reaches."""
    return 1 + np.floor(np.log(counts) / math.log(BASE) + 1e-9).astype(np.int64)


def train(docs: DataFrame, text: str = "text", filter_bits: int = 0) -> tuple[Model, DataFrame]:
    """Count the documents' words and word pairs, and put them all in a filter.

    Returns the model and the exact counts of words (``gram``, ``count``).
    Each segment of the filter has ``ENTRY_BITS`` for every entry, so that a
    large corpus doesn't make rare n-grams look frequent. ``filter_bits`` is
    the least size of the whole filter.
    """
    shared_dir(docs.sparkSession)
    words = _counts_of(docs, text, pairs=False).checkpoint()
    pairs = _counts_of(docs, text, pairs=True)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(b.gram.to_numpy().view(np.uint64), _levels(b["count"].to_numpy()).astype(np.uint8)) for b in batches]
        if not held:
            return
        grams, levels = (np.concatenate(part) for part in zip(*held, strict=True))
        segments = _segment(grams)
        order = np.argsort(segments, kind="stable")
        found, starts = np.unique(segments[order], return_index=True)
        for segment, rows in zip(found.tolist(), np.split(order, starts[1:]), strict=True):
            own, reached = grams[rows], levels[rows]
            size = -(-max(filter_bits // SEGMENTS, ENTRY_BITS * int(reached.sum(dtype=np.int64))) // 8)
            filled = np.zeros(8 * size, dtype=bool)
            for level in range(1, reached.max(initial=0) + 1):
                filled[_positions(own[reached >= level], level, 8 * size)] = True
            yield pd.DataFrame({"segment": [segment], "bits": [np.packbits(filled, bitorder="little").tobytes()]})

    # Each table is dealt by segment, so that one task sees all entries of a segment and can size it.
    filled = [grams.mapInPandas(fill, "segment int, bits binary") for grams in (words, pairs)]
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    return Model(_turns(filled[0].union(filled[1]).checkpoint()), *total), words


def _turns(filters: DataFrame) -> tuple[Broadcast, ...]:
    """Send the filter to the workers, so many segments at a time that the driver never holds it whole."""
    turns: dict[int, list[int]] = {}
    before = 0
    for segment, size in filters.select("segment", F.octet_length("bits")).collect():
        turns.setdefault(before // TURN_BYTES, []).append(segment)
        before += size
    sent = []
    for segments in turns.values():
        rows = filters.filter(F.col("segment").isin(segments)).collect()
        starts, bits = np.zeros(SEGMENTS, dtype=np.int64), np.zeros(SEGMENTS, dtype=np.int64)
        own, sizes = [row.segment for row in rows], [len(row.bits) for row in rows]
        starts[own], bits[own] = np.cumsum(sizes) - sizes, np.multiply(sizes, 8)
        packed = np.frombuffer(b"".join(row.bits for row in rows), dtype=np.uint8)
        sent.append(filters.sparkSession.sparkContext.broadcast((starts, bits, packed)))
    return tuple(sent)


def _read(turn: Broadcast, keep: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A turn's segments. ``Broadcast.value`` stays in memory, so only a filter of one turn is read by it."""
    path = getattr(turn, "_path", None)
    return turn.value if keep or path is None else turn.load_from_path(path)


def _look_up(grams: np.ndarray, model: Model) -> np.ndarray:
    """The counts of distinct n-grams, as near as their levels tell; 0 for those not found."""
    reached = np.zeros(len(grams), dtype=np.int64)
    segments = _segment(grams)
    for turn in model.turns:
        starts, bits, packed = _read(turn, keep=len(model.turns) == 1)
        rest, level = np.flatnonzero(bits[segments]), 1
        while len(rest):
            own = segments[rest]
            places = _positions(grams[rest], level, bits[own])
            there = ((packed[starts[own] + (places >> 3)] >> (places & 7)) & 1).all(axis=0)
            rest = rest[there]
            reached[rest] = level
            level += 1
    # A level spans counts from one power of the base to the next; a whole number near its middle stands for it.
    middle = np.maximum(np.round(BASE ** (reached - 0.5)), np.ceil(BASE ** (reached - 1.0)))
    return np.where(reached > 0, middle, 0)


def _counts(grams: np.ndarray, model: Model) -> np.ndarray:
    distinct, places = np.unique(grams, return_inverse=True)
    return _look_up(distinct, model)[places]


def _log_probabilities(tokens: np.ndarray, model: Model) -> np.ndarray:
    """log10 of each token's probability after the one before it, smoothed by the word's own."""
    counts = np.minimum(_counts(tokens, model), model.tokens)
    single = (counts + 1) / (model.tokens + model.words + 1)
    before = np.roll(counts, 1)
    follows = np.minimum(_counts(_pairs(tokens), model) / np.maximum(before, 1), 1)
    return np.log10(np.where(before > 0, PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * single, single))


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, the model's log10 probability of each text, and ``n_tokens``.

    Every text ends with a token for its end, also null and empty texts.
    """

    def scores(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        tokens, sizes = (np.concatenate(part) for part in zip(*held, strict=True))
        found = _log_probabilities(tokens, model)
        return pd.DataFrame({"score": np.add.reduceat(found, np.cumsum(sizes) - sizes), "n_tokens": sizes})

    @F.pandas_udf("score double, n_tokens long")
    def score(texts: pd.Series) -> pd.DataFrame:
        hasher, held, rows = Hasher(), [], []
        for block in _blocks(iter(texts)):
            held.append(hasher.tokens(block))
            if sum(len(tokens) for tokens, _ in held) >= LOOKED_UP:
                rows.append(scores(held))
                held = []
        if held:
            rows.append(scores(held))
        return pd.concat(rows, ignore_index=True) if rows else pd.DataFrame({"score": [], "n_tokens": []})

    scored = pack(docs).withColumn("scored", score(field(text)))
    return unpack(scored, score=F.col("scored.score"), n_tokens=F.col("scored.n_tokens"))


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words that fit in ``FREQUENT``, sorted by hash, with their counts."""
    step = F.floor(F.log2("count") * 8).cast("int")
    left, least = FREQUENT, None
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row.step
    top = words.filter(step >= least).select("gram", "count").toPandas() if least is not None else None
    if top is None:
        return np.array([-1]), np.array([0])  # no token has this hash
    top = top.sort_values("gram")
    return top.gram.to_numpy(), top["count"].to_numpy()


def add_word_scores(docs: DataFrame, words: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text with ``word_score`` and ``n_known``, from the exact counts of single words.

    ``word_score`` is the sum of log10((c + 1) / (N + V + 1)) over the text's tokens, where c
    is a token's count, N all tokens and V all distinct ones; ``n_known`` counts tokens with
    c > 0. Frequent words are looked up in place. The others are joined with
    the table of counts, each text's own words only.
    """
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    held = docs.sparkSession.sparkContext.broadcast(_frequent(words))

    @F.pandas_udf("logs double, known long, rare array<long>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        grams, counts = held.value
        hasher, rows = Hasher(), []
        for block in _blocks(iter(texts)):
            tokens, sizes = hasher.tokens(block)
            tokens = tokens.view(np.int64)
            places = np.minimum(np.searchsorted(grams, tokens), len(grams) - 1)
            there = grams[places] == tokens
            starts = np.cumsum(sizes) - sizes
            logs = np.add.reduceat(np.where(there, np.log10(counts[places] + 1.0), 0), starts)
            known = np.add.reduceat(there.astype(np.int64), starts)
            rare = np.split(tokens[~there], np.cumsum(sizes - known)[:-1])
            rows.append(pd.DataFrame({"logs": logs, "known": known, "rare": rare}))
        return pd.concat(rows, ignore_index=True) if rows else pd.DataFrame({"logs": [], "known": [], "rare": []})

    rows = docs.withColumn("_found", look_up(F.col(text))).drop(text)
    rows = rows.withColumn("_number", F.monotonically_increasing_id()).checkpoint()
    rare = rows.select("_number", F.explode("_found.rare").alias("gram")).join(words.select("gram", "count"), "gram")
    sums = rare.groupBy("_number").agg(F.sum(F.log10(F.col("count") + 1)).alias("_logs"), F.count("*").alias("_known"))
    return rows.join(sums, "_number", "left").select(
        *[c for c in rows.columns if c not in ("_found", "_number")],
        (
            F.col("_found.logs")
            + F.coalesce("_logs", F.lit(0.0))
            - F.col("n_tokens") * math.log10(total + distinct + 1)
        ).alias("word_score"),
        (F.col("_found.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
    )


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the rows that nothing is learnt from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == part


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a model of those that aren't held out, and with exact word counts beside it."""
    documents = read_documents(spark, base).select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "text")
    model, words = train(documents.filter("not held_out"))
    scored = add_word_scores(score_texts(documents, model), words)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )
