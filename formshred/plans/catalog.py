"""Catalog publication, materialised reporting tables and the merged incident table.

* :func:`publish_views` publishes the validation and reporting views over the
  stored tables, whose files are looked up at each read, so views always read
  the current stored rows.
* :func:`materialize_reporting_views` stores each reporting view as a
  Parquet table and registers it, for readers that should not recompute
  the joins.
* :func:`refresh_incident_table` keeps an incident table current by
  appending the incidents of new runs, which readers fold to one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.operators.pivot import EntitySpec, entity_pivot, pivot_sql
from formshred.plans import reporting as rp
from formshred.plans import validation as vd
from formshred.plans.ingest import complete_runs
from formshred.schemas import TABLE_SCHEMAS
from formshred.session import scratch_dir, shared_dir
from formshred.sources import stored
from formshred.sources.tables import CATALOG, catalog_name, table_path

STORE_SCHEMA = "formshred_store"
VALIDATION_SCHEMA = "formshred_validation"
REPORTING_SCHEMA = "formshred_reporting"
STORED_TABLES = ("xml_record", "xml_attribute", "xml_parse_error", "known_structure")


def _create_schema(spark: SparkSession, schema: str) -> None:
    location = f"{shared_dir(spark)}/catalog/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")


def register_stored_tables(spark: SparkSession, base: str, schema: str = STORE_SCHEMA, fmt: str = "parquet") -> dict[str, str]:
    """Name the shredded tables under ``base`` in the catalog, and return the qualified names.

    A folder's tables become views over their files, so that rows which a
    later run adds show up without a refresh.
    """
    if base.startswith(CATALOG):
        return {name: catalog_name(base, name) for name in STORED_TABLES}
    _create_schema(spark, schema)
    names = {}
    for name in STORED_TABLES:
        names[name] = f"`{schema}`.`{name}`"
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in TABLE_SCHEMAS[name].fields)
        spark.sql(f"CREATE OR REPLACE VIEW {names[name]} AS SELECT {columns} FROM {fmt}.`{table_path(base, name)}`")
    return names


def publish_views(
    spark: SparkSession,
    base: str,
    store_schema: str = STORE_SCHEMA,
    validation_schema: str = VALIDATION_SCHEMA,
    reporting_schema: str = REPORTING_SCHEMA,
    fmt: str = "parquet",
) -> DataFrame:
    """Publish the five validation and seven reporting views over the stored tables.

    Views are created or replaced, so publishing twice changes nothing.
    Returns one row per view: schema_kind, view_name, column_count.
    """
    tables = register_stored_tables(spark, base, store_schema, fmt)
    _create_schema(spark, validation_schema)
    _create_schema(spark, reporting_schema)
    published = []
    for name, (template, _) in vd.VALIDATION_TEMPLATES.items():
        view = f"`{validation_schema}`.`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {template.format(**tables)}")
        published.append(("validation", name, view))
    for name, spec in rp.REPORTING_SPECS.items():
        view = f"`{reporting_schema}`.`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {pivot_sql(spec).format(**tables)}")
        published.append(("reporting", name, view))
    rows = [(kind, name, len(spark.table(view).columns)) for kind, name, view in published]
    return spark.createDataFrame(rows, "schema_kind string, view_name string, column_count int")


def materialize_view(spark: SparkSession, rows: DataFrame, path: str, qualified: str) -> DataFrame:
    """Store ``rows`` as a Parquet table at ``path`` (replacing it) and register it as ``qualified``."""
    rows.write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return spark.table(qualified)


def materialize_reporting_views(
    spark: SparkSession,
    base: str,
    location: str | None = None,
    schema: str = REPORTING_SCHEMA + "_stored",
) -> DataFrame:
    """Store every reporting view as a Parquet table under ``location``, replacing earlier copies.

    Each table is registered in the catalog at its location. Returns one
    row per view with the stored row count.
    """
    location = location or scratch_dir(spark, "reporting-tables")
    records = stored.records(spark, base)
    attributes = stored.attributes(spark, base)
    _create_schema(spark, schema)
    counts = None
    for name, spec in rp.REPORTING_SPECS.items():
        path = f"{location.rstrip('/')}/{name}"
        table = materialize_view(
            spark, entity_pivot(spark, spec, records, attributes), path, f"`{schema}`.`{name}`"
        )
        count = table.groupBy().count().select(
            F.lit(name).alias("view_name"), F.col("count").alias("rows")
        )
        counts = count if counts is None else counts.unionByName(count)
    return counts


INCIDENT_COLUMNS = ("incident_date", "storm_urn", "force", "ingest_ts")
INCIDENT_TABLE_SCHEMA = (
    "source_table string, incident_id string, incident_date string, storm_urn string, force string, ingest_ts timestamp"
)


def _run_incident_spec() -> EntitySpec:
    """Incidents of both variants per run, with leaves linked to records of the same ingest."""
    both = rp.BOTH_INCIDENTS
    return EntitySpec(
        anchor_column=both.anchor_column,
        anchor_value=both.anchor_value,
        pivots=both.pivots,
        scope=both.scope,
        grain=both.grain,
        source_tables=both.source_tables,
        required_field=both.required_field,
        links="ingest",
        keys=both.keys,
        latest_ingest=True,
        partition_by=("run_id", "source_table"),
    )


def run_incidents(spark: SparkSession, records: DataFrame, attributes: DataFrame) -> DataFrame:
    """Incidents of both variants per run, each computed from that run's own record rows."""
    return entity_pivot(spark, _run_incident_spec(), records, attributes)


def stored_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The incident table at ``table``: one row per incident, each column the greatest that any run gave it."""
    rows = spark.read.schema(INCIDENT_TABLE_SCHEMA).parquet(f"{table}/increments")
    return rows.groupBy("source_table", "incident_id").agg(*[F.max(c).alias(c) for c in INCIDENT_COLUMNS])


def refresh_incident_table(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Add the incidents of runs that the table at ``table`` doesn't hold yet, and return the table.

    Only the new runs' records and the leaves of their ingest times are read.
    Their incidents are appended, and then the runs are logged beside them. An
    interrupted refresh starts again with the runs not logged; rows that it
    left change nothing, because readers take the greatest value of each
    column, in whatever order runs are merged. A run that is still being
    written waits until it is marked as complete. In tables without such marks
    every run counts as complete.
    """
    table = table or scratch_dir(spark, "incident-table")
    shared_dir(spark)
    log = f"{table}/merged_runs"
    spark.createDataFrame([], INCIDENT_TABLE_SCHEMA).write.mode("append").parquet(f"{table}/increments")
    spark.createDataFrame([], "run_id string").write.mode("append").parquet(log)

    runs = complete_runs(spark, base)
    records = stored.records(spark, base)
    runs = records.select("run_id").distinct() if runs is None else runs
    pending = runs.join(spark.read.schema("run_id string").parquet(log), "run_id", "left_anti").checkpoint()
    new = records.join(pending, "run_id", "left_semi")
    first, last = new.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
    if first is not None:
        leaves = stored.attributes(spark, base).where(F.col("ingest_ts").between(F.lit(first), F.lit(last)))
        found = run_incidents(spark, new, leaves).select("source_table", "incident_id", *INCIDENT_COLUMNS)
        found.write.mode("append").parquet(f"{table}/increments")
    pending.write.mode("append").parquet(log)
    return stored_incidents(spark, table)
