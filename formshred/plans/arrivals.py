"""Profiles of the raw payload tables: landing delays, repeats and key versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshred.sources import scan_payload_tables

# Rows landing more than this long after export count as late.
LATE_AFTER_SECONDS = 86_400


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return scan_payload_tables(spark, base)


def landing_delay_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per source table: rows, late rows, the longest delay and rows landing out of export order.

    A row is out of order when some row of its table landed strictly earlier
    but was exported later. Rows are first folded to one per distinct landing
    time (a bulk load landing at one instant becomes one row), then the
    running maximum of export times is taken in two levels -- within each
    landing minute, then over minutes -- and joined back to the rows on
    (table, landing time).
    """
    rows = _payloads(spark, base).select(
        "source_table",
        "exported_utc",
        "landed_utc",
        (
            (F.unix_micros("landed_utc") - F.unix_micros("exported_utc")) / F.lit(1_000_000)
        ).cast("long").alias("delay"),
    )
    per_instant = (
        rows.groupBy("source_table", "landed_utc")
        .agg(F.max("exported_utc").alias("instant_max"))
        .withColumn("minute", F.date_trunc("minute", "landed_utc"))
    )
    earlier_minutes = (
        per_instant.groupBy("source_table", "minute")
        .agg(F.max("instant_max").alias("minute_max"))
        .withColumn(
            "before_minute",
            F.max("minute_max").over(
                Window.partitionBy("source_table")
                .orderBy("minute")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("minute_max")
    )
    within_minute = (
        Window.partitionBy("source_table", "minute")
        .orderBy("landed_utc")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = (
        per_instant.withColumn("before_in_minute", F.max("instant_max").over(within_minute))
        .join(earlier_minutes, ["source_table", "minute"], "left")
        .select(
            "source_table",
            "landed_utc",
            F.greatest("before_in_minute", "before_minute").alias("exported_before"),
        )
    )
    flagged = rows.join(running, ["source_table", "landed_utc"], "left").withColumn(
        "out_of_order", F.col("exported_utc") < F.col("exported_before")
    )
    return flagged.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
        F.count_if(F.coalesce(F.col("out_of_order"), F.lit(False))).alias("out_of_order_rows"),
    )


def duplicate_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Identical payload bytes delivered more than once, within or across tables."""
    hashed = (
        _payloads(spark, base)
        .where(F.col("payload_bytes").isNotNull())
        .select("source_table", "source_record_key", F.sha2("payload_bytes", 256).alias("content_hash"))
    )
    return (
        hashed.groupBy("content_hash")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_record_key").alias("distinct_keys"),
            F.count_distinct("source_table").alias("source_tables"),
        )
        .where(F.col("rows") >= 2)
    )


def source_key_versions(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries, form versions and distinct payloads per source key."""
    p = _payloads(spark, base)
    return p.groupBy("source_table", "source_record_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("form_version").alias("versions"),
        F.count_distinct(F.sha2("payload_bytes", 256)).alias("distinct_payloads"),
        F.min("exported_utc").alias("first_exported_utc"),
        F.max("landed_utc").alias("last_landed_utc"),
    )


# Reference SQL (DuckDB).
_BOTH = """
WITH p AS (
  SELECT 'forms_va' AS source_table, source_record_key, encode(payload) AS payload, form_version,
         exported_utc, landed_utc FROM forms_va
  UNION ALL
  SELECT 'forms_vc', source_record_key, payload, form_version, exported_utc, landed_utc FROM forms_vc
)
"""

LANDING_DELAY_PROFILE_SQL = _BOTH + """
, d AS (
  SELECT *, CAST(trunc((epoch_us(landed_utc) - epoch_us(exported_utc)) / 1000000) AS BIGINT) AS delay,
    max(exported_utc) OVER (PARTITION BY source_table ORDER BY epoch_us(landed_utc)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM p
)
SELECT source_table, count(*) AS rows, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE exported_utc < before) AS out_of_order_rows
FROM d GROUP BY source_table
"""

DUPLICATE_PAYLOADS_SQL = _BOTH + """
SELECT sha256(payload) AS content_hash, count(*) AS rows,
       count(DISTINCT source_record_key) AS distinct_keys, count(DISTINCT source_table) AS source_tables
FROM p WHERE payload IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

SOURCE_KEY_VERSIONS_SQL = _BOTH + """
SELECT source_table, source_record_key, count(*) AS rows, count(DISTINCT form_version) AS versions,
       count(DISTINCT payload) AS distinct_payloads, min(exported_utc) AS first_exported_utc,
       max(landed_utc) AS last_landed_utc
FROM p GROUP BY source_table, source_record_key
"""
