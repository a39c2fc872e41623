"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

Each word has a tree whose leaves hold the merge ranks of its adjacent
symbols. The root is the lowest rank, and of equal ranks the leftmost. That
pair is merged, the leaves around it are updated, and so on until no pair can
be merged. All new words of a batch take their steps together.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formshred.llm.rows import field, pack, read_documents, unpack

NONE = np.int64(2**62)
# Texts of together so many characters are split into words before their new words are encoded.
BLOCK_CHARS = 1 << 19
# Leaves of all trees that are built at once, and new stretches after which those not met since are forgotten.
MOST_LEAVES = 1 << 18
MOST_KNOWN = 1 << 17


class WordEncoder:
    """Token ids of words, by a tokenizer file's vocabulary and merges."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model["type"] != "BPE" or model["byte_fallback"] or model["ignore_merges"] or model["unk_token"]:
            raise ValueError("only plain BPE vocabularies are supported")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        ids = np.array([[self.vocabulary[part] for part in (a, b, a + b)] for a, b in merges], dtype=np.int64)
        keys = ids[:, 0] << 32 | ids[:, 1]
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.merged = keys[self.order], ids[:, 2]
        # The ids of single characters by code point, inside a word and at its end; -1 for none.
        inside = {ord(part): i for part, i in self.vocabulary.items() if len(part) == 1}
        last = {ord(part[0]): i for part, i in self.vocabulary.items() if part[1:] == self.suffix}
        self.characters = np.full((2, max(inside | last) + 2), -1, dtype=np.int64)
        for row, known in enumerate((inside, last)):
            self.characters[row, list(known)] = list(known.values())

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """The words' ids as 32-bit integers."""
        found: dict[str, bytes] = {}
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(1 << max(1, (len(word) - 1).bit_length()), []).append(word)
        for width, same in by_width.items():
            step = max(1, MOST_LEAVES // width)
            for start in range(0, len(same), step):
                found |= self._merge_all(same[start : start + step], width)
        return found

    def _ranks(self, left: np.ndarray, right: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """Leaves for pairs of symbols: rank first, then place; ``NONE`` for pairs that don't merge."""
        keys = left << 32 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        merges = (self.keys[found] == keys) & (left >= 0) & (right >= 0)
        return np.where(merges, self.order[found] * width + places, NONE)

    def _characters(self, words: list[str], width: int) -> np.ndarray:
        """One row of character ids for each word. A character without an id of its own leaves no token."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.zeros(len(codes), dtype=np.int64)
        ends[np.cumsum(lengths) - 1] = 1
        ids = self.characters[ends, np.minimum(codes, self.characters.shape[1] - 1)]
        rows = np.repeat(np.arange(len(words)), lengths)[ids >= 0]
        counts = np.bincount(rows, minlength=len(words))
        symbols = np.full((len(words), width + 1), -1, dtype=np.int64)
        symbols[rows, np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]] = ids[ids >= 0]
        return symbols

    def _merge_all(self, words: list[str], width: int) -> dict[str, bytes]:
        symbols = self._characters(words, width)
        places = np.arange(width)
        tree = np.full((len(words), 2 * width), NONE)
        tree[:, width:] = self._ranks(symbols[:, :-1], symbols[:, 1:], places, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (len(words), 1))
        before = np.tile(np.arange(-1, width), (len(words), 1))

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, place = np.divmod(tree[rows, 1], width)
            gone = after[rows, place]
            following, previous = after[rows, gone], before[rows, place]
            symbols[rows, place], symbols[rows, gone] = self.merged[rank], -1
            after[rows, place], before[rows, following] = following, place
            self._update(tree, rows, gone, np.full(len(rows), NONE), width)
            right = self._ranks(symbols[rows, place], symbols[rows, following], place, width)
            self._update(tree, rows, place, right, width)
            first = previous < 0
            left = self._ranks(symbols[rows, previous], symbols[rows, place], previous, width)
            self._update(tree, rows[~first], previous[~first], left[~first], width)
            rows = rows[tree[rows, 1] < NONE]
        kept = symbols >= 0
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        ids = symbols[kept].astype(np.int32).tobytes()
        return {word: ids[start:end] for word, start, end in zip(words, [0, *ends], ends, strict=False)}

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, places: np.ndarray, values: np.ndarray, width: int) -> None:
        node = places + width
        tree[rows, node] = values
        while width > 1:
            node, width = node >> 1, width >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


class TextEncoder:
    """Token ids of texts: special tokens first, then the file's own rules for words, then merges.

    No rule looks across a space or a line end, so the stretches between
    them are encoded once and remembered.
    """

    def __init__(self, file: str):
        definition = json.loads(file)
        # The library gets the rules without the vocabulary, which would take memory in every Python worker.
        model = definition["model"] | {"vocab": {}, "merges": []}
        rules = Tokenizer.from_str(json.dumps(definition | {"model": model, "added_tokens": [], "post_processor": None}))
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {token["content"]: np.int32(token["id"]).tobytes() for token in definition["added_tokens"]}
        self.between = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = WordEncoder(definition)
        self.known, self.older = dict(self.special), {}
        # Most stretches are ASCII letters, with a mark behind them or none. Where the rules only lower-case the
        # letters and part them from the mark, they needn't run for each.
        lower = ascii_letters.lower()
        self.marks = {m: self.words.encode({m})[m] for m in ",." if self._split(ascii_letters + m) == [lower, m]}
        if self._split(ascii_letters) == [lower]:
            self.marks[""] = b""

    def _split(self, stretch: str) -> list[str]:
        return [word for word, _ in self.split(self.normalize(stretch))]

    def _stretches(self, text: str) -> list[str]:
        stretches = text.replace("\n", " ").split(" ")
        if self.between and self.between.search(text):
            stretches = [part for own in stretches for part in self.between.split(own)]
        return stretches

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        rows = [self._stretches(text) for text in texts]
        parts = set(chain.from_iterable(rows))
        if len(self.known) > MOST_KNOWN:
            self.older, self.known = self.known, dict(self.special)
        self.known |= {part: self.older[part] for part in parts if part in self.older}
        plain, words = [], {}
        for part in [part for part in parts if part not in self.known]:
            mark = part[-1:] if part[-1:] in self.marks else ""
            letters = part[:-1] if mark else part
            if mark in self.marks and letters.isascii() and letters.isalpha():
                plain.append((part, letters.lower(), mark))
            else:
                words[part] = self._split(part)
        self.known |= self.words.encode({word for _, word, _ in plain if word not in self.known})
        self.known |= {part: self.known[word] + self.marks[mark] for part, word, mark in plain}
        ids = self.words.encode(set(chain.from_iterable(words.values())))
        self.known |= {part: b"".join([ids[word] for word in own]) for part, own in words.items()}
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in rows]


def text_encoder(file: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, which keeps the stretches it remembers.

    This function is shipped by value, so its globals last for one task only;
    a registered module lasts as long as the worker.
    """
    held = vars(sys.modules.setdefault("formshred_encoder", ModuleType("formshred_encoder")))
    if held.get("file") != file:
        held.update(file=file, encoder=TextEncoder(file))
    return held["encoder"]


def id_lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each text by a tokenizer file's text.

    The ids are those of the ``tokenizers`` library without added special
    tokens, truncation or padding; special tokens in a text are recognised.
    Null and empty texts have no ids.
    """
    file = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A Python worker still holds what the tasks before this one took.
        pa.default_memory_pool().release_unused()
        encoder = text_encoder(file.value)
        for texts in batches:
            held, size = [], 0
            for one in texts:
                held.append(one.as_py() or "")
                size += len(held[-1])
                if size >= BLOCK_CHARS:
                    yield id_lists(encoder.encode(held))
                    held, size = [], 0
            yield id_lists(encoder.encode(held))

    return unpack(pack(docs).withColumn("ids", ids(field(text))), ids=F.col("ids"))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the tokens of the ids with one space between them; null ids give an empty text.

    This is what the library gives for a file without a decoder. Ids that the
    file doesn't know leave no token.
    """
    definition = json.loads(tokenizer)
    if definition["decoder"]:
        raise ValueError("only files without a decoder are supported")
    tokens = {i: token for token, i in definition["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in definition["added_tokens"]}
    names = F.from_json(F.lit(json.dumps([tokens.get(i) for i in range(max(tokens) + 1)])), "array<string>")
    text = F.array_join(F.transform(field(ids), lambda i: F.get(names, i)), " ")
    return unpack(pack(encoded), decoded=F.coalesce(text, F.lit("")))


def token_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of the text decoded from them."""
    decoded = decode(encode(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def read_tokenizer(folder: str | None = None) -> str:
    """The text of ``word_bpe_49k.json`` in a folder on the driver, by default ``TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """``token_documents`` of the whole table of documents."""
    return token_documents(read_documents(spark, base), read_tokenizer())
