"""Document-level views of the append-only stored tables: versions, shapes, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshred.functions.timeparts import utc_hour_start
from formshred.schemas import XML_ATTRIBUTE
from formshred.session import scratch_dir
from formshred.sources import stored


def reingested_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents ingested more than once, with their count of distinct versions."""
    roots = stored.records(spark, base).where(F.col("parent_record_id").isNull())
    return (
        roots.groupBy("source_table", "doc_id")
        .agg(
            F.count_distinct("run_id", "ingest_ts").alias("ingests"),
            F.count_distinct("content_hash").alias("versions"),
            F.count_distinct("run_id").alias("runs"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("ingests") >= 2)
    )


def document_shape_variants(spark: SparkSession, base: str) -> DataFrame:
    """Document versions grouped by their sorted set of record paths."""
    rec = stored.records(spark, base)
    # Paths are made distinct per version first; a shape holds one entry per
    # distinct path, which the form's structure bounds.
    shapes = (
        rec.select("source_table", "doc_id", "content_hash", "path")
        .distinct()
        .groupBy("source_table", "doc_id", "content_hash")
        .agg(F.sort_array(F.collect_list("path")).alias("shape"))
    )
    return shapes.groupBy("source_table", "shape").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("doc_id").alias("documents"),
    )


def record_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Record ids that name more than one element, where id-only joins mix values."""
    rec = stored.records(spark, base)
    element = F.struct("source_table", "doc_id", "parent_record_id", "path", "sibling_index", "field")
    return (
        rec.groupBy("record_id")
        .agg(
            F.count_distinct(element).alias("elements"),
            F.count_distinct("source_table", "doc_id").alias("documents"),
            F.count_distinct("source_table").alias("source_tables"),
            F.count_distinct("tag").alias("tags"),
        )
        .where(F.col("elements") >= 2)
    )


def ingest_volume_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Documents stored and rows quarantined per source table and UTC hour."""
    docs = (
        stored.records(spark, base)
        .where(F.col("parent_record_id").isNull())
        .groupBy("source_table", utc_hour_start(F.col("ingest_ts")).alias("hour_start"))
        .agg(F.count_distinct("doc_id", "ingest_ts").alias("documents"))
    )
    errors = (
        stored.parse_errors(spark, base)
        .groupBy("source_table", utc_hour_start(F.col("processed_utc")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )
    return docs.join(errors, ["source_table", "hour_start"], "full").select(
        "source_table",
        "hour_start",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce("errors", F.lit(0)).alias("errors"),
    )


def latest_leaf_rows(attributes: DataFrame) -> DataFrame:
    """Leaf rows of each document's most recent ingest only.

    The latest time is found per document by aggregation, then joined back
    on (table, document, time); a document re-ingested in many runs is
    spread over as many join keys instead of sorted in one task.
    """
    keys = ["source_table", "doc_id"]
    latest = attributes.groupBy(*keys).agg(F.max("ingest_ts").alias("ingest_ts"))
    return attributes.join(latest, keys + ["ingest_ts"], "left_semi").select(
        "source_table", "doc_id", "record_id", "field", "value", "kind", "path", "ingest_ts"
    )


def latest_document_snapshot(
    spark: SparkSession, base: str, output: str | None = None
) -> DataFrame:
    """Write the latest version of every document as a Parquet table and return it.

    The table at ``output`` is replaced on every run.
    """
    output = output or scratch_dir(spark, "latest-snapshot")
    latest_leaf_rows(stored.attributes(spark, base)).write.mode("overwrite").parquet(output)
    return spark.read.schema(_snapshot_schema()).parquet(output)


def _snapshot_schema() -> T.StructType:
    order = ["source_table", "doc_id", "record_id", "field", "value", "kind", "path", "ingest_ts"]
    return T.StructType([XML_ATTRIBUTE[name] for name in order])


def sample_documents(attributes: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Every leaf row of a seeded random choice of whole documents.

    Each (table, document) is chosen independently with probability
    ``fraction`` by hashing it with the seed, so the choice needs no shuffle,
    keeps documents whole and is the same for the same seed.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    h = F.xxhash64(F.lit(int(seed)), F.col("source_table"), F.col("doc_id"))
    # Map the hash to a uniform number in [0, 1) using 62 of its bits.
    u = F.shiftright(h, 1).bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF)).cast("double") / float(2**62)
    return attributes.where(u < F.lit(float(fraction)))


def document_review_sample(
    spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 20250101
) -> DataFrame:
    """A reproducible random sample of whole documents with all their leaf rows."""
    return sample_documents(stored.attributes(spark, base), fraction, seed)


# Reference SQL (DuckDB).
REINGESTED_DOCUMENTS_SQL = """
SELECT source_table, doc_id, count(DISTINCT (run_id, ingest_ts)) AS ingests,
       count(DISTINCT content_hash) AS versions, count(DISTINCT run_id) AS runs,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM xml_record WHERE parent_record_id IS NULL
GROUP BY source_table, doc_id HAVING count(DISTINCT (run_id, ingest_ts)) >= 2
"""

DOCUMENT_SHAPE_VARIANTS_SQL = """
WITH v AS (
  SELECT source_table, doc_id, content_hash, list_sort(list_distinct(list(path))) AS shape
  FROM xml_record GROUP BY source_table, doc_id, content_hash
)
SELECT source_table, shape, count(*) AS versions, count(DISTINCT doc_id) AS documents
FROM v GROUP BY source_table, shape
"""

RECORD_ID_COLLISIONS_SQL = """
SELECT record_id,
  count(DISTINCT (source_table, doc_id, parent_record_id, path, sibling_index, field)) AS elements,
  count(DISTINCT (source_table, doc_id)) AS documents,
  count(DISTINCT source_table) AS source_tables, count(DISTINCT tag) AS tags
FROM xml_record GROUP BY record_id
HAVING count(DISTINCT (source_table, doc_id, parent_record_id, path, sibling_index, field)) >= 2
"""

INGEST_VOLUME_BY_HOUR_SQL = """
WITH d AS (
  SELECT source_table, date_trunc('hour', ingest_ts) AS hour_start,
         count(DISTINCT (doc_id, ingest_ts)) AS documents
  FROM xml_record WHERE parent_record_id IS NULL GROUP BY 1, 2
), e AS (
  SELECT source_table, date_trunc('hour', processed_utc) AS hour_start, count(*) AS errors
  FROM xml_parse_error GROUP BY 1, 2
)
SELECT coalesce(d.source_table, e.source_table) AS source_table,
       coalesce(d.hour_start, e.hour_start) AS hour_start,
       coalesce(d.documents, 0) AS documents, coalesce(e.errors, 0) AS errors
FROM d FULL OUTER JOIN e ON d.source_table = e.source_table AND d.hour_start = e.hour_start
"""

LATEST_DOCUMENT_SNAPSHOT_SQL = """
SELECT source_table, doc_id, record_id, field, value, kind, path, ingest_ts
FROM xml_attribute a
WHERE ingest_ts = (SELECT max(ingest_ts) FROM xml_attribute b
                   WHERE b.source_table = a.source_table AND b.doc_id = a.doc_id)
"""


def orphan_leaves(spark: SparkSession, base: str) -> DataFrame:
    """Leaf rows whose record id names no record row of the same document ingest.

    The three tables of a run are written one after another, so an
    interrupted run can leave leaves without their records; this lists them
    per (table, document, ingest time, record id) with their row count.
    """
    keys = ["source_table", "doc_id", "ingest_ts", "record_id"]
    records = stored.records(spark, base).select(*keys).distinct()
    return (
        stored.attributes(spark, base)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("leaves"))
        .join(records, keys, "left_anti")
    )


ORPHAN_LEAVES_SQL = """
SELECT a.source_table, a.doc_id, a.ingest_ts, a.record_id, count(*) AS leaves
FROM xml_attribute a
WHERE NOT EXISTS (SELECT 1 FROM xml_record r WHERE r.source_table = a.source_table
                  AND r.doc_id = a.doc_id AND r.ingest_ts = a.ingest_ts AND r.record_id = a.record_id)
GROUP BY 1, 2, 3, 4
"""
