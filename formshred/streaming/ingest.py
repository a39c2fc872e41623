"""Continuous ingest of payload tables and landed files.

Each micro-batch is shredded as one run whose id is derived from the
checkpoint folder and the batch number. The batch's rows are written by
replacing that run's partitions, so a batch that is replayed after a crash
rewrites its own output instead of appending a second copy: every source
row's output is stored exactly once across stops and restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.operators.shred import utc_now
from formshred.plans.ingest import SHREDDED_TABLES, ensure_tables, ingest_payloads
from formshred.schemas import SOURCE_TABLES, TABLE_SCHEMAS
from formshred.session import scratch_dir
from formshred.sources.files import select_xml_files
from formshred.sources.payloads import payload_bytes
from formshred.sources.tables import read_table
from formshred.streaming.sources import landing_stream, run_stream


def batch_run_id(checkpoint: str, batch_id: int) -> str:
    """A run id that is the same every time this batch of this stream is processed."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{checkpoint}#{batch_id}"))


def _payload_stream(spark: SparkSession, folder: str, table: str, max_files: int | None) -> DataFrame:
    rows = landing_stream(spark, folder, table, max_files)
    return rows.select(
        F.lit(table).alias("source_table"),
        "export_seq",
        F.col("source_record_key").cast("string").alias("source_record_key"),
        payload_bytes("payload", TABLE_SCHEMAS[table]["payload"].dataType).alias("payload_bytes"),
    )


def _ingest_each_batch(warehouse: str, checkpoint: str):
    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_payloads(
            batch,
            warehouse,
            run_id=batch_run_id(checkpoint, batch_id),
            ingest_ts=utc_now(),
            mode="replace_run",
        )

    return ingest_batch


def warehouse_counts(
    spark: SparkSession, warehouse: str, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Per source table: rows shredded, parsed, quarantined, records and attributes, over all runs."""
    rec = read_table(spark, warehouse, "xml_record")
    parts = [
        rec.where(F.col("parent_record_id").isNull())
        .groupBy("source_table")
        .agg(F.count(F.lit(1)).alias("documents_parsed")),
        read_table(spark, warehouse, "xml_parse_error")
        .groupBy("source_table")
        .agg(F.count(F.lit(1)).alias("documents_errored")),
        rec.groupBy("source_table").agg(F.count(F.lit(1)).alias("records")),
        read_table(spark, warehouse, "xml_attribute")
        .groupBy("source_table")
        .agg(F.count(F.lit(1)).alias("attributes")),
    ]
    out = spark.createDataFrame([(t,) for t in tables], "source_table string")
    for part in parts:
        out = out.join(part, "source_table", "left")
    counts = ["documents_parsed", "documents_errored", "records", "attributes"]
    out = out.select("source_table", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return out.select(
        "source_table",
        (F.col("documents_parsed") + F.col("documents_errored")).alias("source_rows"),
        *counts,
    )


def stream_ingest_forms(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Ingest both payload tables continuously from a landing folder; report totals.

    Rows are processed as their files land, late ones included; nothing is
    dropped for lateness. Returns counts per source table over everything
    stored so far.
    """
    warehouse = warehouse or scratch_dir(spark, "stream-warehouse")
    checkpoint = checkpoint or scratch_dir(spark, "stream-forms-checkpoint")
    ensure_tables(spark, warehouse)
    va, vc = (_payload_stream(spark, landing, t, max_files_per_trigger) for t in SOURCE_TABLES)
    writer = (
        va.unionByName(vc)
        .writeStream.foreachBatch(_ingest_each_batch(warehouse, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    run_stream(writer, available_now)
    return warehouse_counts(spark, warehouse)


def stream_ingest_files(
    spark: SparkSession,
    landing: str,
    warehouse: str | None = None,
    checkpoint: str | None = None,
    source_table: str = "forms_va",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Shred newly landed XML files continuously and append their three tables; report totals."""
    warehouse = warehouse or scratch_dir(spark, "stream-files-warehouse")
    checkpoint = checkpoint or scratch_dir(spark, "stream-files-checkpoint")
    ensure_tables(spark, warehouse)
    files = select_xml_files(
        landing_stream(spark, landing, "xml_files", max_files_per_trigger), source_table
    )
    writer = files.writeStream.foreachBatch(_ingest_each_batch(warehouse, checkpoint)).option(
        "checkpointLocation", checkpoint
    )
    run_stream(writer, available_now)
    totals = warehouse_counts(spark, warehouse, tables=(source_table,))
    return totals.select(
        F.col("source_rows").alias("files_read"),
        "documents_parsed",
        "documents_errored",
        "records",
        "attributes",
    )


__all__ = ["stream_ingest_forms", "stream_ingest_files", "warehouse_counts", "SHREDDED_TABLES"]
