"""Hold source forms against what is stored: store only new ones, and find lost and failed ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshred.functions.parse import document_counts
from formshred.operators.shred import Shredded, new_run_id, shred, utc_now
from formshred.plans.ingest import ensure_tables, mark_complete, run_report, write_run
from formshred.schemas import SOURCE_TABLES
from formshred.session import scratch_dir
from formshred.sources import scan_payload_tables, stored

# What makes two deliveries of a form the same document.
IDENTITY = ("source_table", "source_record_key", "content_hash")


def _same(columns: Sequence[str]) -> Column:
    """Whether rows ``own`` and ``other`` agree in the columns, where null equals null."""
    same = F.lit(True)
    for name in columns:
        same &= F.col(f"own.{name}").eqNullSafe(F.col(f"other.{name}"))
    return same


def ingest_unseen(
    payloads: DataFrame,
    records: DataFrame,
    warehouse: str,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
) -> Shredded:
    """Shred the payloads whose document no row of ``records`` holds, each once, and append them.

    Known documents are told by their hash, before parsing. A payload that
    can't be parsed is never known; each of its deliveries is quarantined. A
    run that was interrupted can be repeated under its id: rows that it left
    don't count as known and are replaced.
    """
    ensure_tables(payloads.sparkSession, warehouse)
    run_id, ingest_ts = run_id or new_run_id(), ingest_ts or utc_now()
    delivered = shred(payloads, run_id, ingest_ts).payloads.groupBy(*IDENTITY).agg(
        F.first("payload_bytes").alias("payload_bytes"), F.count(F.lit(1)).alias("deliveries")
    )
    known = records.where(F.col("run_id") != run_id).select(*IDENTITY).distinct()
    unseen = delivered.alias("own").join(known.alias("other"), _same(IDENTITY), "left_anti")
    shredded = shred(unseen.drop("content_hash"), run_id, ingest_ts).stage()
    failed = shredded.staged.where(F.col("error_message").isNotNull())
    times = delivered.select(*IDENTITY, "deliveries").alias("other")
    failed = failed.alias("own").join(times, _same(IDENTITY)).select("own.*", F.explode(F.sequence(F.lit(1), "deliveries")).alias("delivery"))
    shredded.staged = shredded.nodes().unionByName(failed.drop("delivery"))
    write_run(shredded, warehouse, mode="replace_run")
    mark_complete(shredded, warehouse)
    return shredded


def ingest_unseen_documents(
    spark: SparkSession,
    base: str,
    warehouse: str | None = None,
    read_until: Sequence[datetime | None] = (datetime(2025, 7, 1, tzinfo=timezone.utc), None),
) -> DataFrame:
    """One run for each time in ``read_until``, over the rows landed before it (None: all), storing only new documents.

    Documents are known if ``xml_record`` under ``base`` or an earlier run holds them.
    """
    warehouse = warehouse or scratch_dir(spark, "unseen-warehouse")
    ensure_tables(spark, warehouse)
    reports = None
    for number, until in enumerate(read_until, 1):
        payloads = scan_payload_tables(spark, base)
        if until is not None:
            payloads = payloads.where(F.col("landed_utc") < F.lit(until))
        records = stored.records(spark, base).unionByName(stored.records(spark, warehouse))
        run = ingest_unseen(payloads, records, warehouse)
        report = run_report(spark, warehouse, run.run_id, SOURCE_TABLES, read=payloads).select(
            F.lit(number).alias("run_no"),
            "source_table",
            "source_rows",
            (F.col("source_rows") - F.col("documents_parsed") - F.col("documents_errored")).alias("documents_known"),
            "documents_parsed",
            "documents_errored",
            "records",
            "attributes",
        )
        reports = report if reports is None else reports.unionByName(report)
    return reports


def with_outcome(payloads: DataFrame) -> DataFrame:
    """The payloads with their ``content_hash`` and whether each ``parses``, without their bytes."""
    parsed = document_counts(F.col("payload_bytes"), F.col("source_record_key")).getField("doc_id").isNotNull()
    hashed = payloads.withColumns({"content_hash": F.sha2("payload_bytes", 256), "parses": parsed})
    return hashed.drop("payload_bytes")


def unaccounted_rows(payloads: DataFrame, records: DataFrame, errors: DataFrame) -> DataFrame:
    """Source rows that left no trace: neither their document is stored nor their failure.

    A row that parses needs a record with its table, key and hash; one that
    fails, a parse error with its table and key. Null keys equal each other.
    """
    rows = with_outcome(payloads)
    traces = records.select(*IDENTITY, F.lit(True).alias("parses")).distinct()
    failures = errors.select("source_table", "source_record_key", F.lit(None).cast("string").alias("content_hash"), F.lit(False).alias("parses"))
    # A failed row is looked up by table and key alone.
    looked_up = rows.withColumn("trace", F.when(F.col("parses"), F.col("content_hash")))
    traces = traces.unionByName(failures.distinct()).withColumnRenamed("content_hash", "trace")
    same = _same(("source_table", "source_record_key", "trace", "parses"))
    missing = looked_up.alias("own").join(traces.alias("other"), same, "left_anti")
    return missing.select("source_table", "export_seq", "source_record_key", "landed_utc", "parses")


def failed_form_followup(spark: SparkSession, base: str) -> DataFrame:
    """For each source row that can't be shredded, whether another export of its form can.

    ``recovered``: a later export parses, the first of them is named.
    ``outdated``: only an earlier one does. ``missing``: none. A row without a
    key has no other exports.
    """
    rows = with_outcome(scan_payload_tables(spark, base)).select("source_table", "export_seq", "source_record_key", "parses")
    # A row without a key is a form of its own, so that such rows don't meet in one task.
    alone = F.when(F.col("source_record_key").isNull(), F.monotonically_increasing_id())
    form = Window.partitionBy("source_table", "source_record_key", "alone").orderBy("export_seq")
    good = F.when(F.col("parses"), F.col("export_seq"))
    marked = rows.withColumn("alone", alone).select(
        "*",
        F.min(good).over(form.rangeBetween(1, Window.unboundedFollowing)).alias("recovered_by"),
        F.min(good).over(form.rangeBetween(Window.unboundedPreceding, -1)).alias("earlier"),
    )
    status = F.when(F.col("recovered_by").isNotNull(), "recovered").when(F.col("earlier").isNotNull(), "outdated")
    return marked.where(~F.col("parses")).select(
        "source_table", "export_seq", "source_record_key", "recovered_by", status.otherwise("missing").alias("status")
    )
