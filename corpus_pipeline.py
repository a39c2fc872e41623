"""From raw documents to shuffled token ids for training.

Low-quality documents go, lines that earlier documents hold are dropped, one
document of each group of near copies stays, sources are mixed to their
target weights, and the mix is encoded. Every stage takes a table of documents
and returns one with the same columns; the last returns token ids. Columns
besides ``doc_id`` and ``text`` pass through unchanged, whatever their names;
``n_chars`` follows the text. Null texts count as empty, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.llm import bpe, line_dedup, mixing, quality, simhash
from formshred.session import scratch_dir


def _pass_others(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator to ``doc_id``, ``text`` and one struct of all other columns."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    packed = F.struct(*[F.col(f"`{name}`") for name in others], F.lit(0).alias("_end")).alias("others")
    done = operator(docs.select("doc_id", "text", packed))
    own = [F.col(n) if n in ("doc_id", "text") else F.col("others").getField(n).alias(n) for n in docs.columns]
    return done.select(*own)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _pass_others(docs, lambda rows: quality.keep_good(rows, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines of ten characters or more that an earlier document holds."""
    done = _pass_others(docs, line_dedup.deduplicate_lines)
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _pass_others(docs, lambda rows: simhash.keep_one_of_each(simhash.group_near_copies(rows)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into a mix by source weight; some repeat, some are left out."""

    def mixed(rows: DataFrame) -> DataFrame:
        mix = mixing.Mix()
        source = F.col("others").getField("source")
        sized = rows.withColumns({"size": mixing.word_count(F.col("text")), "source": source})
        return mixing.mixed_rows(mixing.draw_mix(sized, "size", "source", "doc_id", mix), mix.shards)

    return _pass_others(docs, mixed)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text of the mix."""
    return bpe.token_documents(docs, bpe.read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each one's output stored in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
