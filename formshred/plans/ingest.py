"""Ingest runs: shred payload tables or landed files and store the three tables.

Stored tables are Parquet folders partitioned by ``source_table`` and
``run_id``. A run is appended; a repeated run replaces exactly its own
partitions (dynamic partition overwrite), so an interrupted run can be
re-run under the same id without touching other runs. The parsed stage is
stored once as flat node rows, so the three writes parse every
document once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.operators.pivot import entity_pivot
from formshred.operators.shred import Shredded, shred
from formshred.plans import reporting
from formshred.schemas import SOURCE_TABLES, STORED_SCHEMAS
from formshred.session import scratch_dir
from formshred.sources import scan_payload_tables, scan_xml_directory, scan_xml_files
from formshred.sources.tables import read_table, table_path

SHREDDED_TABLES = ("xml_record", "xml_attribute", "xml_parse_error")
PARTITION_COLUMNS = ("source_table", "run_id")
# One row for each run whose three tables are written in full.
COMPLETE_RUNS = "complete_run"


def shredded_tables(sh: Shredded) -> dict[str, DataFrame]:
    return {
        "xml_record": sh.records(),
        "xml_attribute": sh.attributes(with_run_id=True),
        "xml_parse_error": sh.errors(),
    }


def _readable(spark: SparkSession, path: str, fmt: str) -> bool:
    """Whether a table exists and its files tell their schema."""
    try:
        spark.read.format(fmt).load(path)
        return True
    except AnalysisException:
        return False


def ensure_tables(spark: SparkSession, warehouse: str, fmt: str = "parquet") -> None:
    """Create any of the three shredded tables that does not exist yet, with its full schema.

    A file without rows beside the partitions holds the schema, so a table
    that no run has written rows to can be read like any other. Existing
    tables are only looked up, not written.
    """
    for name in SHREDDED_TABLES:
        path = table_path(warehouse, name)
        if not _readable(spark, path, fmt):
            spark.createDataFrame([], STORED_SCHEMAS[name]).write.format(fmt).mode("append").save(path)


def write_run(
    sh: Shredded,
    warehouse: str,
    mode: str = "append",
    fmt: str = "parquet",
    tables: Sequence[str] = SHREDDED_TABLES,
) -> None:
    """Write a run's tables: ``append``, or ``replace_run`` to overwrite only its partitions."""
    if mode not in ("append", "replace_run"):
        raise ValueError("mode must be 'append' or 'replace_run'")
    outputs = shredded_tables(sh)
    for name in tables:
        writer = outputs[name].write.format(fmt).partitionBy(*PARTITION_COLUMNS)
        if mode == "replace_run":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.save(table_path(warehouse, name))


def _run_rows(
    spark: SparkSession, warehouse: str, name: str, run_id: str, fmt: str = "parquet"
) -> DataFrame:
    return read_table(spark, warehouse, name, stored=True, fmt=fmt).where(F.col("run_id") == run_id)


def _tables_frame(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in tables], "source_table string")


def run_report(
    spark: SparkSession,
    warehouse: str,
    run_id: str,
    tables: Sequence[str] = SOURCE_TABLES,
    fmt: str = "parquet",
    read: DataFrame | None = None,
) -> DataFrame:
    """Counts per source table of one stored run, read back from the written tables.

    ``source_rows`` counts the rows of ``read``, the payloads that the run was
    given, so rows lost on the way show up as a difference. Without it, it is
    the documents parsed plus the documents quarantined.
    """
    key = ["source_table"]
    rec = _run_rows(spark, warehouse, "xml_record", run_id, fmt)
    parts = [
        rec.where(F.col("parent_record_id").isNull())
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("documents_parsed")),
        _run_rows(spark, warehouse, "xml_parse_error", run_id, fmt)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("documents_errored")),
        rec.groupBy(*key).agg(F.count(F.lit(1)).alias("records")),
        _run_rows(spark, warehouse, "xml_attribute", run_id, fmt)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("attributes")),
    ]
    out = _tables_frame(spark, tables)
    for part in parts:
        out = out.join(part, key, "left")
    counts = ["documents_parsed", "documents_errored", "records", "attributes"]
    if read is None:
        source_rows = F.coalesce("documents_parsed", F.lit(0)) + F.coalesce("documents_errored", F.lit(0))
    else:
        out = out.join(read.groupBy(*key).agg(F.count(F.lit(1)).alias("read")), key, "left")
        source_rows = F.coalesce("read", F.lit(0))
    found = [source_rows.cast("long").alias("source_rows")]
    return out.select("source_table", *found, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def ingest_payloads(
    payloads: DataFrame,
    warehouse: str,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
    mode: str = "append",
    fmt: str = "parquet",
) -> Shredded:
    """Shred ``payloads`` under one run, write the three tables, then mark the run as complete."""
    spark = payloads.sparkSession
    ensure_tables(spark, warehouse, fmt)
    sh = shred(payloads, run_id, ingest_ts).stage()
    write_run(sh, warehouse, mode=mode, fmt=fmt)
    mark_complete(sh, warehouse, fmt)
    return sh


def mark_complete(sh: Shredded, warehouse: str, fmt: str = "parquet") -> None:
    marker = sh.payloads.sparkSession.createDataFrame([(sh.run_id,)], "run_id string")
    marker.write.format(fmt).mode("append").save(table_path(warehouse, COMPLETE_RUNS))


def complete_runs(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    """``run_id`` of the runs that ended, or None for tables without such marks."""
    path = table_path(base, COMPLETE_RUNS)
    return spark.read.format(fmt).load(path).distinct() if _readable(spark, path, fmt) else None


def ingest_source_tables(
    spark: SparkSession,
    base: str,
    warehouse: str | None = None,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
    fmt: str = "parquet",
    encoding: str = "plain",
) -> DataFrame:
    """Shred every row of both payload tables under one run, append, and report counts.

    ``warehouse`` is where the shredded tables live (default: a new folder
    under the session's shared folder). ``encoding`` says how the payload
    column holds its document: ``plain``, ``base64`` or ``escaped``.
    """
    warehouse = warehouse or scratch_dir(spark, "warehouse")
    payloads = scan_payload_tables(spark, base, encoding=encoding)
    sh = ingest_payloads(payloads, warehouse, run_id, ingest_ts, fmt=fmt)
    return run_report(spark, warehouse, sh.run_id, fmt=fmt, read=payloads)


def rerun_ingest_run(
    spark: SparkSession,
    base: str,
    warehouse: str,
    run_id: str,
    ingest_ts: datetime,
    fmt: str = "parquet",
    encoding: str = "plain",
) -> DataFrame:
    """Repeat a run under the same id, replacing only that run's partitions.

    Rows an interrupted attempt left behind are replaced by one complete
    copy of the run; other runs are untouched; repeating it changes nothing.
    Reports the run's rows per stored table and source table afterwards.
    """
    payloads = scan_payload_tables(spark, base, encoding=encoding)
    ingest_payloads(payloads, warehouse, run_id, ingest_ts, mode="replace_run", fmt=fmt)
    grid = spark.createDataFrame(
        [(t, s) for t in SHREDDED_TABLES for s in SOURCE_TABLES],
        "table_name string, source_table string",
    )
    counts = None
    for name in SHREDDED_TABLES:
        part = (
            _run_rows(spark, warehouse, name, run_id, fmt)
            .groupBy("source_table")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(name))
        )
        counts = part if counts is None else counts.unionByName(part)
    return grid.join(counts, ["table_name", "source_table"], "left").select(
        "table_name", "source_table", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def snapshot_files(
    payloads: DataFrame,
    warehouse: str,
    source_table: str,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Shred landed files of one source table into a record and attribute snapshot; report counts.

    The record and attribute tables are replaced by this run's rows; parse
    errors are appended to the error table.
    """
    spark = payloads.sparkSession
    sh = shred(payloads, run_id, ingest_ts).stage()
    for name, df in (("xml_record", sh.records()), ("xml_attribute", sh.attributes(with_run_id=True))):
        (
            df.write.format(fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*PARTITION_COLUMNS)
            .save(table_path(warehouse, name))
        )
    write_run(sh, warehouse, fmt=fmt, tables=("xml_parse_error",))
    ensure_tables(spark, warehouse, fmt)
    report = run_report(spark, warehouse, sh.run_id, tables=(source_table,), fmt=fmt)
    return report.select(
        F.col("source_rows").alias("files_read"),
        "documents_parsed",
        "documents_errored",
        "records",
        "attributes",
    )


def ingest_xml_files(
    spark: SparkSession,
    base: str,
    warehouse: str | None = None,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
    source_table: str = "forms_va",
    fmt: str = "parquet",
) -> DataFrame:
    """Shred the ``.xml`` files of the landed files table into a snapshot; report counts."""
    warehouse = warehouse or scratch_dir(spark, "files-snapshot")
    payloads = scan_xml_files(spark, base, source_table)
    return snapshot_files(payloads, warehouse, source_table, run_id, ingest_ts, fmt)


def ingest_xml_directory(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
    source_table: str = "forms_va",
    fmt: str = "parquet",
) -> DataFrame:
    """Shred the ``*.xml`` files under a landing folder into a snapshot; report counts.

    Files are read with Spark's binary file source, which skips names that
    start with '_' or '.'.
    """
    warehouse = warehouse or scratch_dir(spark, "folder-snapshot")
    payloads = scan_xml_directory(spark, folder, source_table)
    return snapshot_files(payloads, warehouse, source_table, run_id, ingest_ts, fmt)


def _shredded(spark: SparkSession, base: str, run_id: str | None, ingest_ts: datetime | None) -> Shredded:
    return shred(scan_payload_tables(spark, base), run_id, ingest_ts)


def shred_records(
    spark: SparkSession, base: str, run_id: str | None = None, ingest_ts: datetime | None = None
) -> DataFrame:
    """Record rows of every parseable payload of both tables, without storing them."""
    return _shredded(spark, base, run_id, ingest_ts).records()


def shred_attributes(
    spark: SparkSession, base: str, run_id: str | None = None, ingest_ts: datetime | None = None
) -> DataFrame:
    """Leaf rows of every parseable payload of both tables, without storing them."""
    return _shredded(spark, base, run_id, ingest_ts).attributes()


def quarantine_errors(
    spark: SparkSession, base: str, run_id: str | None = None, ingest_ts: datetime | None = None
) -> DataFrame:
    """One error row per payload that cannot be shredded."""
    return _shredded(spark, base, run_id, ingest_ts).errors()


def document_index(spark: SparkSession, base: str) -> DataFrame:
    """One row per source row: document id, content hash, outcome and row counts."""
    return _shredded(spark, base, None, None).document_index()


def shred_incidents(
    payloads: DataFrame, run_id: str | None = None, ingest_ts: datetime | None = None
) -> DataFrame:
    """Shred a payload frame and list the incidents of both form variants.

    The flat parsed stage is stored once, so every payload is parsed
    once; both incident views then read the record and attribute rows from it.
    """
    spark = payloads.sparkSession
    sh = shred(payloads, run_id, ingest_ts).stage()
    return entity_pivot(spark, reporting.BOTH_INCIDENTS, sh.records(), sh.attributes())


def scan_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Every row of both payload tables as one frame of bytes ready to parse."""
    return scan_payload_tables(spark, base)


def scan_landed_files(spark: SparkSession, base: str, source_table: str = "forms_va") -> DataFrame:
    """Landed files whose names end in ``.xml``, keyed by base name."""
    return scan_xml_files(spark, base, source_table)


def decode_payloads(spark: SparkSession, base: str, encoding: str = "plain") -> DataFrame:
    """Each source row's payload as the bytes the parser reads, with length and SHA-256."""
    payloads = scan_payload_tables(spark, base, encoding=encoding)
    return payloads.select(
        "source_table",
        "export_seq",
        "source_record_key",
        "payload_bytes",
        F.length("payload_bytes").cast("long").alias("byte_length"),
        F.sha2("payload_bytes", 256).alias("content_hash"),
    )


def shred_documents(
    spark: SparkSession, base: str, run_id: str | None = None, ingest_ts: datetime | None = None
) -> DataFrame:
    """The parser's flat output: one row per record or leaf node, one per failed source row.

    Each node carries its pre-order position, role, tag, attributes, path and
    sibling index; a record node its record id and its parent's, a leaf the
    id of the record that owns it, its kind and its value.
    """
    return _shredded(spark, base, run_id, ingest_ts).flat()
