"""What changes in stored documents: leaves that come and go, and documents that expire."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshred.plans.ingest import PARTITION_COLUMNS, SHREDDED_TABLES
from formshred.session import scratch_dir
from formshred.sources import stored
from formshred.sources.tables import read_table, table_path

DOCUMENT = ("source_table", "doc_id")
LEAF = ("record_id", "path", "field", "kind", "value")


def leaf_changes(attributes: DataFrame) -> DataFrame:
    """Leaves whose number of copies differs between an ingest of a document and the one before it.

    Every ingest's leaves count as ``copies_after`` there and as
    ``copies_before`` at the next ingest, so that leaves which were removed
    show up too. A document of many ingests is spread over tasks by ingest.
    """
    ingests = attributes.select(*DOCUMENT, "ingest_ts").distinct()
    following = F.lead("ingest_ts").over(Window.partitionBy(*DOCUMENT).orderBy("ingest_ts"))
    copies = attributes.groupBy(*DOCUMENT, "ingest_ts", *LEAF).agg(F.count(F.lit(1)).alias("copies"))
    dated = copies.join(ingests.withColumn("next_ts", following), [*DOCUMENT, "ingest_ts"])
    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("ingest_ts").alias("at"), none.alias("copies_before"), F.col("copies").alias("copies_after")),
        F.struct(F.col("next_ts").alias("at"), F.col("copies").alias("copies_before"), none.alias("copies_after")),
    )
    both = dated.select(*DOCUMENT, *LEAF, F.inline(sides)).where(F.col("at").isNotNull())
    summed = both.groupBy(*DOCUMENT, F.col("at").alias("ingest_ts"), *LEAF).agg(
        F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after")
    )
    return summed.where("copies_before <> copies_after")


def downstream_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Leaf rows that each ingest adds to or removes from a document."""
    return leaf_changes(stored.attributes(spark, base))


def purge_expired_documents(
    spark: SparkSession,
    base: str,
    location: str | None = None,
    cutoff: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Write the stored tables anew under ``location``, without documents last ingested before the cut-off.

    A document goes with all its versions, or stays with all of them; parse
    errors go by their own time. The tables under ``base`` stay as they are,
    so an interrupted purge loses nothing. Once it ends, readers switch to
    ``location``, for instance by publishing the views over it. Reports the
    rows removed and kept per table and source table.
    """
    location = location or scratch_dir(spark, "purged")
    limit = F.lit(cutoff)
    tables = {}
    for name in SHREDDED_TABLES:
        by_run = "run_id" in spark.read.parquet(table_path(base, name)).columns
        tables[name] = read_table(spark, base, name, stored=by_run)
    times = [tables[name].select(*DOCUMENT, "ingest_ts") for name in ("xml_record", "xml_attribute")]
    last = times[0].unionByName(times[1]).groupBy(*DOCUMENT).agg(F.max("ingest_ts").alias("last"))
    expired = last.where(F.col("last") < limit).select(*DOCUMENT).checkpoint()
    reports = []
    for name, rows in tables.items():
        if name == "xml_parse_error":
            kept = rows.where(F.col("processed_utc") >= limit)
        else:
            kept = rows.join(expired, list(DOCUMENT), "left_anti").select(*rows.columns)
        layout = [column for column in PARTITION_COLUMNS if "run_id" in rows.columns]
        kept.write.mode("overwrite").partitionBy(*layout).parquet(table_path(location, name))
        before = rows.groupBy("source_table").agg(F.count(F.lit(1)).alias("rows"))
        after = read_table(spark, location, name).groupBy("source_table").agg(F.count(F.lit(1)).alias("kept"))
        left = F.coalesce("kept", F.lit(0)).cast("long")
        reports.append(
            before.join(after, "source_table", "left").select(
                F.lit(name).alias("table_name"), "source_table", (F.col("rows") - left).alias("rows_removed"), left.alias("rows_kept")
            )
        )
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
