"""Incident-level reports built on the reporting views.

Each report starts from the view rows (``va_incident``, ``person_role``,
...) as DataFrames, so it inherits their exact semantics, and folds them
with aggregations keyed by (source_table, incident_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshred.functions.text import blank_text, normalised_postcode, usable_date
from formshred.operators.pivot import entity_pivot
from formshred.plans import reporting as rp
from formshred.sources import stored


class _Views:
    """The reporting views over one set of stored tables."""

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.records = stored.records(spark, base)
        self.attributes = stored.attributes(spark, base)

    def view(self, name: str) -> DataFrame:
        return entity_pivot(self.spark, rp.REPORTING_SPECS[name], self.records, self.attributes)

    def incidents(self) -> DataFrame:
        """Incidents of both variants, each tagged with its source table, in one pass."""
        return entity_pivot(self.spark, rp.BOTH_INCIDENTS, self.records, self.attributes)


def incident_overview(spark: SparkSession, base: str) -> DataFrame:
    """One row per incident with its date, force, location and people counts and self-harm flag."""
    v = _Views(spark, base)
    keys = ["source_table", "incident_id"]
    locations = v.view("incident_location").groupBy(*keys).agg(F.count(F.lit(1)).alias("locations"))
    people = v.view("person_role").groupBy(*keys).agg(F.count(F.lit(1)).alias("people"))
    harm = v.view("risk_assessment").groupBy(*keys).agg(
        F.bool_or(F.coalesce(F.col("self_harm") == "Yes", F.lit(False))).alias("any_self_harm")
    )
    return (
        v.incidents()
        .join(locations, keys, "left")
        .join(people, keys, "left")
        .join(harm, keys, "left")
        .select(
            "source_table",
            "incident_id",
            "incident_date",
            "force",
            F.coalesce("locations", F.lit(0)).alias("locations"),
            F.coalesce("people", F.lit(0)).alias("people"),
            F.coalesce("any_self_harm", F.lit(False)).alias("any_self_harm"),
        )
    )


def force_incident_counts(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per force and variant, how many carry a real date, and the dates' range."""
    incidents = _Views(spark, base).incidents().withColumn("d", usable_date(F.col("incident_date")))
    return incidents.groupBy("source_table", "force").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count("d").alias("dated"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


def person_incident_history(spark: SparkSession, base: str) -> DataFrame:
    """For each person identifier: incidents, appearances, roles and variants."""
    roles = _Views(spark, base).view("person_role").where(F.col("person_id").isNotNull())
    return roles.groupBy("person_id").agg(
        F.count_distinct("source_table", "incident_id").alias("incidents"),
        F.count(F.lit(1)).alias("appearances"),
        F.sort_array(F.collect_set("role")).alias("roles"),
        F.count_distinct("source_table").alias("source_tables"),
    )


def repeat_locations(spark: SparkSession, base: str) -> DataFrame:
    """Normalised postcodes linked to two or more incidents."""
    locs = (
        _Views(spark, base)
        .view("incident_location")
        .where(F.col("postcode").isNotNull())
        .withColumn("pc", normalised_postcode(F.col("postcode")))
        .where(F.col("pc") != "")
    )
    return (
        locs.groupBy("pc")
        .agg(
            F.count_distinct("source_table", "incident_id").alias("incidents"),
            F.count_distinct("town").alias("towns"),
            F.count(F.lit(1)).alias("locations"),
        )
        .where(F.col("incidents") >= 2)
        .select(F.col("pc").alias("postcode"), "incidents", "towns", "locations")
    )


RISK_QUESTIONS = ("self_harm", "socially_isolated", "harm_type", "vulnerability_flag")


def risk_flag_summary(spark: SparkSession, base: str) -> DataFrame:
    """Answer counts per vulnerability question and variant; a null answer counts too."""
    ra = _Views(spark, base).view("risk_assessment")
    answers = F.array(
        *[F.struct(F.lit(q).alias("question"), F.col(q).alias("answer")) for q in RISK_QUESTIONS]
    )
    return (
        ra.select("source_table", F.inline(answers))
        .groupBy("source_table", "question", "answer")
        .agg(F.count(F.lit(1)).alias("assessments"))
    )


def role_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Person appearances, incidents and persons per involvement role and variant."""
    roles = _Views(spark, base).view("person_role")
    return roles.groupBy("source_table", "role").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_distinct("incident_id").alias("incidents"),
        F.count_distinct("person_id").alias("persons"),
    )


def unreported_persons(spark: SparkSession, base: str) -> DataFrame:
    """Person records that the person views drop: no child record of theirs holds a leaf."""
    rec = stored.records(spark, base)
    attrs = stored.attributes(spark, base)
    anchors = (
        rec.where(F.col("field") == "Person")
        .select("source_table", "doc_id", "record_id")
        .distinct()
    )
    leaf_ids = attrs.select("record_id").distinct()
    parents_reached = (
        rec.where(F.col("parent_record_id").isNotNull())
        .select("parent_record_id", "record_id")
        .join(leaf_ids, "record_id", "left_semi")
        .select(F.col("parent_record_id").alias("record_id"))
        .distinct()
    )
    reported = anchors.join(parents_reached, "record_id", "left_anti")
    own = attrs.groupBy("source_table", "doc_id", "record_id").agg(F.count(F.lit(1)).alias("own_leaves"))
    return reported.join(own, ["source_table", "doc_id", "record_id"], "left").select(
        "source_table",
        F.col("doc_id").alias("incident_id"),
        F.col("record_id").alias("person_record_id"),
        F.coalesce("own_leaves", F.lit(0)).alias("own_leaves"),
    )


def incident_version_changes(spark: SparkSession, base: str) -> DataFrame:
    """Ingests of a document whose incident date, reference or force changed from the one before."""
    rec = stored.records(spark, base)
    attrs = stored.attributes(spark, base)
    ingest_keys = ["source_table", "doc_id", "ingest_ts"]
    compound = (
        rec.where(F.col("tag") == "CompoundRecord")
        .select(*ingest_keys, "record_id")
        .distinct()
    )
    fields = {"incident_date": "IncidentDate", "storm_urn": "StormURN", "force": "IncidentForce"}
    wanted = attrs.where(F.col("field").isin(list(fields.values())))
    folded = wanted.groupBy(*ingest_keys, "record_id").agg(
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(c) for c, f in fields.items()]
    )
    per_ingest = (
        compound.join(folded, ingest_keys + ["record_id"], "left")
        .groupBy(*ingest_keys)
        .agg(*[F.max(c).alias(c) for c in fields])
    )
    w = Window.partitionBy("source_table", "doc_id").orderBy("ingest_ts")
    with_prev = per_ingest.select(
        *ingest_keys,
        F.lag("ingest_ts").over(w).alias("prev_ingest_ts"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in fields],
        *fields,
    )
    changed = None
    for c in fields:
        diff = ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
        changed = diff if changed is None else (changed | diff)
    return with_prev.where(F.col("prev_ingest_ts").isNotNull() & changed).select(
        "source_table",
        F.col("doc_id").alias("incident_id"),
        "ingest_ts",
        "prev_ingest_ts",
        "prev_incident_date",
        "incident_date",
        "prev_storm_urn",
        "storm_urn",
        "prev_force",
        "force",
    )


def person_associations(spark: SparkSession, base: str, least: int = 2) -> DataFrame:
    """Pairs of people recorded together in at least ``least`` incidents.

    Repeated rows and ingests of an incident count once. People in fewer
    incidents than that have no such pair and leave before pairs are formed;
    adaptive execution splits an incident with many people among tasks.
    """
    v = _Views(spark, base)
    incident = ["source_table", "incident_id"]
    details = entity_pivot(spark, rp.PERSON_DETAILS_SCOPED, v.records, v.attributes)
    people = details.where((F.col("person_id") != "") & ~blank_text(F.col("person_id"))).select(*incident, "person_id").distinct()
    often = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("incidents")).where(F.col("incidents") >= least)
    met = people.join(often.select("person_id"), "person_id", "left_semi")
    one, other = met.withColumnRenamed("person_id", "person_a"), met.withColumnRenamed("person_id", "person_b")
    pairs = one.join(other, incident).where("person_a < person_b")
    by_table = pairs.groupBy("person_a", "person_b", "source_table").agg(F.count(F.lit(1)).alias("incidents"))
    together = by_table.groupBy("person_a", "person_b").agg(
        F.sum("incidents").alias("incidents"), F.count(F.lit(1)).alias("source_tables")
    )
    return together.where(F.col("incidents") >= least)


# Reference SQL (DuckDB) over the reporting views, which are there under their own names.
def _with_incidents(body: str) -> str:
    return (
        "WITH inc AS (SELECT 'forms_va' AS source_table, incident_id, incident_date, force FROM va_incident\n"
        "        UNION ALL SELECT 'forms_vc', incident_id, incident_date, force FROM vc_incident)\n" + body
    )


INCIDENT_OVERVIEW_SQL = _with_incidents(
    """
SELECT i.source_table, i.incident_id, i.incident_date, i.force,
  (SELECT count(*) FROM incident_location l WHERE l.incident_id = i.incident_id AND l.source_table = i.source_table) AS locations,
  (SELECT count(*) FROM person_role p WHERE p.incident_id = i.incident_id AND p.source_table = i.source_table) AS people,
  EXISTS (SELECT 1 FROM risk_assessment r WHERE r.incident_id = i.incident_id AND r.source_table = i.source_table
          AND r.self_harm = 'Yes') AS any_self_harm
FROM inc i
"""
)

_USABLE = """
CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          THEN CAST(try_strptime(incident_date, '%Y-%m-%d') AS DATE)
     WHEN regexp_full_match(incident_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
          THEN CAST(try_strptime(incident_date, '%d/%m/%Y') AS DATE) END
"""

FORCE_INCIDENT_COUNTS_SQL = _with_incidents(
    f"""
, d AS (SELECT *, {_USABLE} AS d FROM inc)
SELECT source_table, force, count(*) AS incidents, count(d) AS dated, min(d) AS first_date,
       max(d) AS last_date
FROM d GROUP BY source_table, force
"""
)

PERSON_INCIDENT_HISTORY_SQL = _with_incidents(
    """
SELECT person_id, count(DISTINCT (source_table, incident_id)) AS incidents, count(*) AS appearances,
       list_sort(list_distinct(coalesce(list(role) FILTER (WHERE role IS NOT NULL), []))) AS roles,
       count(DISTINCT source_table) AS source_tables
FROM person_role WHERE person_id IS NOT NULL GROUP BY person_id
"""
)

REPEAT_LOCATIONS_SQL = _with_incidents(
    """
, n AS (
  SELECT *, upper(regexp_replace(postcode, '[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]', '', 'g')) AS pc
  FROM incident_location WHERE postcode IS NOT NULL
)
SELECT pc AS postcode, count(DISTINCT (source_table, incident_id)) AS incidents,
       count(DISTINCT town) AS towns, count(*) AS locations
FROM n WHERE pc <> '' GROUP BY pc HAVING count(DISTINCT (source_table, incident_id)) >= 2
"""
)

RISK_FLAG_SUMMARY_SQL = _with_incidents(
    """
, a AS (
  SELECT source_table, 'self_harm' AS question, self_harm AS answer FROM risk_assessment
  UNION ALL SELECT source_table, 'socially_isolated', socially_isolated FROM risk_assessment
  UNION ALL SELECT source_table, 'harm_type', harm_type FROM risk_assessment
  UNION ALL SELECT source_table, 'vulnerability_flag', vulnerability_flag FROM risk_assessment
)
SELECT source_table, question, answer, count(*) AS assessments FROM a GROUP BY 1, 2, 3
"""
)

ROLE_DISTRIBUTION_SQL = _with_incidents(
    """
SELECT source_table, role, count(*) AS appearances, count(DISTINCT incident_id) AS incidents,
       count(DISTINCT person_id) AS persons
FROM person_role GROUP BY source_table, role
"""
)

PERSON_ASSOCIATIONS_SQL = r"""
WITH details AS (
  SELECT p.source_table, p.doc_id, p.record_id, max(a.value) AS person_id
  FROM xml_record p
  JOIN xml_record c ON c.source_table = p.source_table AND c.doc_id = p.doc_id AND c.parent_record_id = p.record_id
  JOIN xml_attribute a ON a.source_table = c.source_table AND a.doc_id = c.doc_id AND a.record_id = c.record_id
  WHERE p.field = 'Person' AND a.field = 'ConnectPersonGroupRef'
  GROUP BY p.source_table, p.doc_id, p.record_id
), people AS (
  SELECT DISTINCT source_table, doc_id, person_id FROM details
  WHERE NOT regexp_full_match(person_id, '[\s\x0B\x1C-\x1F\x{85}\p{Z}]*')
)
SELECT a.person_id AS person_a, b.person_id AS person_b, count(*) AS incidents,
  count(DISTINCT a.source_table) AS source_tables
FROM people a JOIN people b ON b.source_table = a.source_table AND b.doc_id = a.doc_id AND a.person_id < b.person_id
GROUP BY a.person_id, b.person_id HAVING count(*) >= 2
"""

UNREPORTED_PERSONS_SQL = """
WITH anchors AS (
  SELECT DISTINCT source_table, doc_id, record_id FROM xml_record WHERE field = 'Person'
)
SELECT p.source_table, p.doc_id AS incident_id, p.record_id AS person_record_id,
  (SELECT count(*) FROM xml_attribute a WHERE a.record_id = p.record_id
     AND a.source_table = p.source_table AND a.doc_id = p.doc_id) AS own_leaves
FROM anchors p
WHERE NOT EXISTS (
  SELECT 1 FROM xml_record c JOIN xml_attribute a ON a.record_id = c.record_id
  WHERE c.parent_record_id = p.record_id)
"""

INCIDENT_VERSION_CHANGES_SQL = """
WITH ingests AS (
  SELECT DISTINCT source_table, doc_id, ingest_ts FROM xml_record WHERE tag = 'CompoundRecord'
), vals AS (
  SELECT i.source_table, i.doc_id, i.ingest_ts,
    (SELECT max(a.value) FROM xml_attribute a WHERE a.source_table = i.source_table AND a.doc_id = i.doc_id
       AND a.ingest_ts = i.ingest_ts AND a.field = 'IncidentDate' AND a.record_id IN
       (SELECT r.record_id FROM xml_record r WHERE r.tag = 'CompoundRecord' AND r.source_table = i.source_table
          AND r.doc_id = i.doc_id AND r.ingest_ts = i.ingest_ts)) AS incident_date,
    (SELECT max(a.value) FROM xml_attribute a WHERE a.source_table = i.source_table AND a.doc_id = i.doc_id
       AND a.ingest_ts = i.ingest_ts AND a.field = 'StormURN' AND a.record_id IN
       (SELECT r.record_id FROM xml_record r WHERE r.tag = 'CompoundRecord' AND r.source_table = i.source_table
          AND r.doc_id = i.doc_id AND r.ingest_ts = i.ingest_ts)) AS storm_urn,
    (SELECT max(a.value) FROM xml_attribute a WHERE a.source_table = i.source_table AND a.doc_id = i.doc_id
       AND a.ingest_ts = i.ingest_ts AND a.field = 'IncidentForce' AND a.record_id IN
       (SELECT r.record_id FROM xml_record r WHERE r.tag = 'CompoundRecord' AND r.source_table = i.source_table
          AND r.doc_id = i.doc_id AND r.ingest_ts = i.ingest_ts)) AS force
  FROM ingests i
), lagged AS (
  SELECT *,
    lag(ingest_ts) OVER w AS prev_ingest_ts, lag(incident_date) OVER w AS prev_incident_date,
    lag(storm_urn) OVER w AS prev_storm_urn, lag(force) OVER w AS prev_force
  FROM vals WINDOW w AS (PARTITION BY source_table, doc_id ORDER BY ingest_ts)
)
SELECT source_table, doc_id AS incident_id, ingest_ts, prev_ingest_ts, prev_incident_date, incident_date,
       prev_storm_urn, storm_urn, prev_force, force
FROM lagged
WHERE prev_ingest_ts IS NOT NULL AND (incident_date IS DISTINCT FROM prev_incident_date
   OR storm_urn IS DISTINCT FROM prev_storm_urn OR force IS DISTINCT FROM prev_force)
"""
