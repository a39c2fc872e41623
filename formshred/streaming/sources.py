"""File-stream sources over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formshred.schemas import STORED_SCHEMAS, TABLE_SCHEMAS
from formshred.sources.tables import table_path

LAYOUTS = ("landing", "table")


def landing_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
    layout: str = "landing",
) -> DataFrame:
    """A stream of the rows of ``table`` as Parquet files arrive.

    ``layout='landing'``: files named ``{table}*.parquet`` directly in
    ``folder`` belong to the table. ``layout='table'``: the table is the
    partitioned folder ``{folder}/{table}.parquet`` that this library's
    ingest jobs append to. Each file is read once, oldest first, with the
    table's declared schema; columns come back in declared order.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    schema = STORED_SCHEMAS.get(table, TABLE_SCHEMAS[table]) if layout == "table" else TABLE_SCHEMAS[table]
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if layout == "table":
        return reader.parquet(table_path(folder, table)).select(*TABLE_SCHEMAS[table].fieldNames())
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def run_stream(writer, available_now: bool = True, timeout_seconds: float | None = None):
    """Start a configured stream writer; with ``available_now`` wait until it has caught up."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_seconds)
    return query
