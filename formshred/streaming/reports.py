"""Reports kept current while shredded rows stream in.

* :func:`stream_field_coverage` and :func:`stream_parse_error_counts` are
  streaming aggregations. Exact distinct counts come from a streaming
  de-duplication feeding a second count, so only new (group, value) pairs
  raise them; all state lives in the checkpoint.
* :func:`stream_incident_refresh` folds record and leaf rows into two keyed
  state tables as they arrive, in either order, and rewrites the incident
  rows of exactly the documents a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.functions.timeparts import utc_hour_start
from formshred.plans.reporting import INCIDENT_FIELDS
from formshred.session import scratch_dir
from formshred.streaming.sources import landing_stream, run_stream

NULL_SAFE_KEYS = ("source_table", "field")


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _complete_to(path: str, df: DataFrame, checkpoint: str, available_now: bool) -> None:
    """Keep the complete aggregate ``df`` as a Parquet table at ``path`` (empty until data lands)."""
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).write.mode("append").parquet(path)
    writer = (
        df.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(path))
        .option("checkpointLocation", checkpoint)
    )
    run_stream(writer, available_now)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def stream_field_coverage(
    spark: SparkSession,
    landing: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    layout: str = "landing",
) -> DataFrame:
    """Field coverage of leaf rows streaming in, exact, across stops and restarts.

    ``layout='table'`` follows the stored attribute table under ``landing``
    as ingest runs append to it.
    """
    sink = sink or scratch_dir(spark, "stream-coverage")
    checkpoint = checkpoint or scratch_dir(spark, "stream-coverage-checkpoint")
    leaves = landing_stream(spark, landing, "xml_attribute", layout=layout)
    counts = leaves.groupBy("source_table", "field").agg(F.count(F.lit(1)).alias("field_count"))
    documents = (
        leaves.dropDuplicates(["source_table", "field", "doc_id"])
        .groupBy("source_table", "field")
        .agg(F.count(F.lit(1)).alias("document_count"))
    )
    _complete_to(f"{sink}/field_counts", counts, f"{checkpoint}/field_counts", available_now)
    _complete_to(f"{sink}/document_counts", documents, f"{checkpoint}/document_counts", available_now)
    counted = spark.read.schema("source_table string, field string, field_count long").parquet(
        f"{sink}/field_counts"
    )
    docs = spark.read.schema("source_table string, field string, document_count long").parquet(
        f"{sink}/document_counts"
    )
    return _join_null_safe(counted, docs, NULL_SAFE_KEYS, "left").select(
        "source_table", "field", "field_count", F.coalesce("document_count", F.lit(0)).alias("document_count")
    )


def stream_parse_error_counts(
    spark: SparkSession,
    landing: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    layout: str = "landing",
) -> DataFrame:
    """Quarantined rows per source table and UTC hour, late rows counted in their own hour."""
    sink = sink or scratch_dir(spark, "stream-error-counts")
    checkpoint = checkpoint or scratch_dir(spark, "stream-error-counts-checkpoint")
    errors = landing_stream(spark, landing, "xml_parse_error", layout=layout).withColumn(
        "window_start", utc_hour_start(F.col("processed_utc"))
    )
    counts = errors.groupBy("source_table", "window_start").agg(F.count(F.lit(1)).alias("errors"))
    keys = (
        errors.where(F.col("source_record_key").isNotNull())
        .dropDuplicates(["source_table", "window_start", "source_record_key"])
        .groupBy("source_table", "window_start")
        .agg(F.count(F.lit(1)).alias("distinct_keys"))
    )
    _complete_to(f"{sink}/errors", counts, f"{checkpoint}/errors", available_now)
    _complete_to(f"{sink}/distinct_keys", keys, f"{checkpoint}/distinct_keys", available_now)
    counted = spark.read.schema("source_table string, window_start timestamp, errors long").parquet(
        f"{sink}/errors"
    )
    distinct = spark.read.schema(
        "source_table string, window_start timestamp, distinct_keys long"
    ).parquet(f"{sink}/distinct_keys")
    return counted.join(distinct, ["source_table", "window_start"], "left").select(
        "source_table", "window_start", "errors", F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys")
    )


# Incident rows kept current from record and leaf streams.
PIVOT_NAMES = [name for name, _ in INCIDENT_FIELDS]
ANCHOR_SCHEMA = "record_id string, doc_id string, source_table string, ingest_ts timestamp, bucket int"
LEAF_SCHEMA = (
    "record_id string, "
    + ", ".join(f"{n} string" for n in PIVOT_NAMES)
    + ", has_date boolean, bucket int"
)
INCIDENT_SCHEMA = (
    "source_table string, incident_id string, "
    + ", ".join(f"{n} string" for n in PIVOT_NAMES)
    + ", ingest_ts timestamp, bucket int"
)
INCIDENT_TABLES = ("forms_va", "forms_vc")


def _bucket(buckets: int, *cols: str):
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def _replace_buckets(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def _upsert_greatest(spark, path, schema, new_rows, keys, values, buckets, bucket_cols):
    """Fold ``new_rows`` into the bucketed table at ``path``, keeping per key the greatest values."""
    new_rows = new_rows.withColumn("bucket", _bucket(buckets, *bucket_cols))
    touched = new_rows.select("bucket").distinct()
    current = spark.read.schema(schema).parquet(path).join(touched, "bucket", "left_semi")
    merged = (
        current.unionByName(new_rows)
        .groupBy(*keys, "bucket")
        .agg(*[F.max(v).alias(v) for v in values])
        .checkpoint(eager=True)
    )
    _replace_buckets(merged, path)


def _refresh_batch(spark: SparkSession, sink: str, buckets: int):
    anchors_path, leaves_path, incidents_path = (f"{sink}/{n}" for n in ("anchors", "leaves", "incidents"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_anchors = (
            batch.where(F.col("kind") == "anchor")
            .groupBy("record_id", "doc_id", "source_table")
            .agg(F.max("ingest_ts").alias("ingest_ts"))
        )
        new_leaves = (
            batch.where(F.col("kind") == "leaf")
            .groupBy("record_id")
            .agg(*[F.max(n).alias(n) for n in PIVOT_NAMES], F.max("has_date").alias("has_date"))
        )
        _upsert_greatest(
            spark, anchors_path, ANCHOR_SCHEMA, new_anchors,
            ["record_id", "doc_id", "source_table"], ["ingest_ts"], buckets, ["record_id"],
        )
        _upsert_greatest(
            spark, leaves_path, LEAF_SCHEMA, new_leaves,
            ["record_id"], PIVOT_NAMES + ["has_date"], buckets, ["record_id"],
        )
        anchors = spark.read.schema(ANCHOR_SCHEMA).parquet(anchors_path)
        leaves = spark.read.schema(LEAF_SCHEMA).parquet(leaves_path)
        # Documents whose incident row may change: new anchors, and anchors of new leaves.
        affected = (
            new_anchors.select("source_table", "doc_id")
            .unionByName(anchors.join(new_leaves.select("record_id"), "record_id", "left_semi")
                         .select("source_table", "doc_id"))
            .distinct()
        )
        incidents = (
            anchors.join(affected, ["source_table", "doc_id"], "left_semi")
            .drop("bucket")
            .join(leaves.drop("bucket"), "record_id")
            .groupBy("source_table", "doc_id")
            .agg(
                *[F.max(n).alias(n) for n in PIVOT_NAMES],
                F.max("ingest_ts").alias("ingest_ts"),
                F.max("has_date").alias("has_date"),
            )
            .where(F.col("has_date"))
            .select(
                "source_table",
                F.col("doc_id").alias("incident_id"),
                *PIVOT_NAMES,
                "ingest_ts",
            )
            .withColumn("bucket", _bucket(buckets, "source_table", "incident_id"))
        )
        touched = incidents.select("bucket").distinct()
        kept = (
            spark.read.schema(INCIDENT_SCHEMA)
            .parquet(incidents_path)
            .join(touched, "bucket", "left_semi")
            .join(
                affected.withColumnRenamed("doc_id", "incident_id"),
                ["source_table", "incident_id"],
                "left_anti",
            )
        )
        _replace_buckets(kept.unionByName(incidents).checkpoint(eager=True), incidents_path)
        batch.unpersist()

    return refresh


def stream_incident_refresh(
    spark: SparkSession,
    landing: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    buckets: int = 64,
    available_now: bool = True,
    layout: str = "landing",
) -> DataFrame:
    """Incident rows of both variants, maintained as record and leaf rows stream in.

    A record may land before or after its leaves. Anchor records (tag
    CompoundRecord of either variant) and leaves are folded into keyed
    state tables; each batch then recomputes and replaces the incident rows
    of the documents it touched.
    """
    sink = sink or scratch_dir(spark, "stream-incidents")
    checkpoint = checkpoint or scratch_dir(spark, "stream-incidents-checkpoint")
    for name, schema in (("anchors", ANCHOR_SCHEMA), ("leaves", LEAF_SCHEMA), ("incidents", INCIDENT_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("bucket").parquet(f"{sink}/{name}")
    null = F.lit(None)
    records = (
        landing_stream(spark, landing, "xml_record", layout=layout)
        .where((F.col("tag") == "CompoundRecord") & F.col("source_table").isin(*INCIDENT_TABLES))
        .select(
            F.lit("anchor").alias("kind"),
            "record_id",
            "doc_id",
            "source_table",
            "ingest_ts",
            *[null.cast("string").alias(n) for n in PIVOT_NAMES],
            null.cast("boolean").alias("has_date"),
        )
    )
    leaves = landing_stream(spark, landing, "xml_attribute", layout=layout).select(
        F.lit("leaf").alias("kind"),
        "record_id",
        null.cast("string").alias("doc_id"),
        null.cast("string").alias("source_table"),
        null.cast("timestamp").alias("ingest_ts"),
        *[F.when(F.col("field") == f, F.col("value")).alias(n) for n, f in INCIDENT_FIELDS],
        (F.col("field") == "IncidentDate").alias("has_date"),
    )
    writer = (
        records.unionByName(leaves)
        .writeStream.foreachBatch(_refresh_batch(spark, sink, buckets))
        .option("checkpointLocation", checkpoint)
    )
    run_stream(writer, available_now)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(f"{sink}/incidents").drop("bucket")


# Reference SQL (DuckDB) for the final state of the report streams.
STREAM_PARSE_ERROR_COUNTS_SQL = """
SELECT source_table, date_trunc('hour', processed_utc) AS window_start, count(*) AS errors,
       count(DISTINCT source_record_key) AS distinct_keys
FROM xml_parse_error GROUP BY 1, 2
"""
