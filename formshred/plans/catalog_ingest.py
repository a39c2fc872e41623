"""Shred catalog tables of any layout into catalog tables of any storage format.

A :class:`FormTable` says where the forms of one source lie and how they are
written: the table, its key and payload columns, the payload's encoding, and
the tags that form records and hold values. The shredded rows go to three
tables of a target schema, partitioned by source table and run. Readers find
new rows at once, because Spark's catalog learns of each write.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.functions.xmlwalk import CONTAINER_TAGS, LEAF_TAGS
from formshred.operators.shred import new_run_id, shred, utc_now
from formshred.plans.ingest import PARTITION_COLUMNS, SHREDDED_TABLES, shredded_tables
from formshred.schemas import STORED_SCHEMAS
from formshred.session import shared_dir
from formshred.sources.payloads import Decoder, payload_bytes


@dataclass(frozen=True)
class FormTable:
    """A catalog table that holds one form in each row. ``name`` is its ``source_table`` in the results."""

    name: str
    table: str
    key: str
    payload: str
    encoding: Decoder = "plain"
    containers: frozenset[str] = CONTAINER_TAGS
    leaves: frozenset[str] = LEAF_TAGS

    def payloads(self, spark: SparkSession) -> DataFrame:
        rows = spark.table(self.table)
        return rows.select(
            F.lit(self.name).alias("source_table"),
            F.col(self.key).cast("string").alias("source_record_key"),
            payload_bytes(self.payload, rows.schema[self.payload].dataType, self.encoding).alias("payload_bytes"),
        )


def create_shredded_tables(spark: SparkSession, schema: str, fmt: str = "parquet") -> None:
    """Create the schema and its three shredded tables where they are missing."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{shared_dir(spark)}/catalog/{schema}.db'")
    for name in SHREDDED_TABLES:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_SCHEMAS[name].fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{schema}`.`{name}` ({columns}) USING {fmt} "
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
        )


def ingest_catalog_tables(
    spark: SparkSession,
    sources: Sequence[FormTable],
    schema: str,
    fmt: str = "parquet",
    run_id: str | None = None,
    ingest_ts: datetime | None = None,
) -> DataFrame:
    """Shred every row of the source tables under one run, append, and report counts per source.

    ``source_rows`` is counted on the source table, so it can be held against
    the documents parsed and errored, which are counted on what was stored.
    """
    run_id, ingest_ts = run_id or new_run_id(), ingest_ts or utc_now()
    create_shredded_tables(spark, schema, fmt)
    read = []
    for source in sources:
        read.append((source.name, spark.table(source.table).count()))
        shredded = shred(source.payloads(spark), run_id, ingest_ts, source.containers, source.leaves).stage()
        for name, rows in shredded_tables(shredded).items():
            rows.write.mode("append").format(fmt).partitionBy(*PARTITION_COLUMNS).saveAsTable(f"`{schema}`.`{name}`")

    def stored(name: str, **counts) -> DataFrame:
        rows = spark.table(f"`{schema}`.`{name}`").where(F.col("run_id") == run_id)
        return rows.groupBy("source_table").agg(*[count.alias(column) for column, count in counts.items()])

    report = spark.createDataFrame(read, "source_table string, source_rows long")
    every = F.count(F.lit(1))
    roots = F.count_if(F.col("parent_record_id").isNull())
    for part in (
        stored("xml_record", documents_parsed=roots, records=every),
        stored("xml_parse_error", documents_errored=every),
        stored("xml_attribute", attributes=every),
    ):
        report = report.join(part, "source_table", "left")
    counts = ("documents_parsed", "documents_errored", "records", "attributes")
    return report.select("source_table", "source_rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
