"""Profiles of the stored leaf table: fields, values, kinds and formats.

All are aggregations over ``xml_attribute``. Counts of distinct documents
are exact unless the job's name says approximate; grouping keys are
shuffled together with the distinct value, so one hot field is spread over
many tasks rather than counted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formshred.functions.xmlwalk import CONTAINER_TAGS, LEAF_TAGS
from formshred.functions.text import UNICODE_SPACE_CLASS, blank_text, date_format_class, value_length
from formshred.functions.timeparts import utc_month_start
from formshred.operators.topk import top_k_per_group
from formshred.sources import stored

# Record-forming tags; a leaf directly below one of them is not behind a wrapper.
# Leaf fields that hold dates as text.
DATE_FIELDS = ("IncidentDate", "DateOfBirth", "EntryDate")


def _one() -> Column:
    return F.lit(1)


def field_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Every (table, field, path, kind) seen, with volumes and first and last sighting."""
    return (
        stored.attributes(spark, base)
        .groupBy("source_table", "field", "path", "kind")
        .agg(
            F.count(_one()).alias("leaf_count"),
            F.count_distinct("doc_id").alias("document_count"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )


def field_usage_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly leaf, document and non-empty counts per table and field."""
    attrs = stored.attributes(spark, base)
    return (
        attrs.withColumn("month", utc_month_start(F.col("ingest_ts")))
        .groupBy("source_table", "field", "month")
        .agg(
            F.count(_one()).alias("leaf_count"),
            F.count_distinct("doc_id").alias("document_count"),
            F.count_if(F.col("value") != "").alias("non_empty"),
        )
    )


def empty_value_rate(spark: SparkSession, base: str) -> DataFrame:
    """How many leaf values per table and field are empty or only white space."""
    attrs = stored.attributes(spark, base)
    return (
        attrs.groupBy("source_table", "field")
        .agg(
            F.count(_one()).alias("leaf_count"),
            F.count_if(F.col("value") == "").alias("empty_count"),
            F.count_if((F.col("value") != "") & blank_text(F.col("value"))).alias("blank_count"),
        )
        .withColumn("empty_share", F.col("empty_count") / F.col("leaf_count"))
    )


def date_value_check(spark: SparkSession, base: str) -> DataFrame:
    """Formats of the text held in date fields: empty, iso, dmy or other."""
    attrs = stored.attributes(spark, base).where(F.col("field").isin(*DATE_FIELDS))
    return (
        attrs.withColumn("format", date_format_class(F.col("value")))
        .groupBy("source_table", "field", "format")
        .agg(
            F.count(_one()).alias("leaf_count"),
            F.count_distinct("doc_id").alias("document_count"),
        )
    )


def variant_field_differences(spark: SparkSession, base: str) -> DataFrame:
    """Field names used by only one of the two form variants."""
    per_table = (
        stored.attributes(spark, base)
        .where(F.col("field").isNotNull() & F.col("source_table").isin("forms_va", "forms_vc"))
        .groupBy("field", "source_table")
        .agg(
            F.count(_one()).alias("leaf_count"),
            F.count_distinct("doc_id").alias("document_count"),
        )
    )
    return (
        per_table.groupBy("field")
        .agg(
            F.count(_one()).alias("tables"),
            F.max("source_table").alias("only_in"),
            F.max("leaf_count").alias("leaf_count"),
            F.max("document_count").alias("document_count"),
        )
        .where(F.col("tables") == 1)
        .select("field", "only_in", "leaf_count", "document_count")
    )


def top_field_values(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each field per table, ranked without ties."""
    counts = (
        stored.attributes(spark, base)
        .where(F.col("field").isNotNull())
        .groupBy("source_table", "field", "value")
        .agg(F.count(_one()).alias("leaf_count"))
    )
    ranked = top_k_per_group(
        counts,
        ["source_table", "field"],
        [F.col("leaf_count").desc(), F.col("value").asc()],
        k,
        bucket_cols=["value"],
    )
    return ranked.select("source_table", "field", "value", "leaf_count", F.col("rank").cast("int"))


def kind_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Fields recorded under two or more different kinds in one table."""
    return (
        stored.attributes(spark, base)
        .where(F.col("field").isNotNull())
        .groupBy("source_table", "field")
        .agg(
            F.sort_array(F.collect_set("kind")).alias("kinds"),
            F.count(_one()).alias("leaf_count"),
        )
        .where(F.size("kinds") >= 2)
    )


def multi_valued_fields(spark: SparkSession, base: str) -> DataFrame:
    """Fields holding several different values within one record of one ingest."""
    groups = (
        stored.attributes(spark, base)
        .where(F.col("field").isNotNull())
        .groupBy("source_table", "doc_id", "ingest_ts", "record_id", "field")
        .agg(F.count_distinct("value").alias("values"))
        .where(F.col("values") >= 2)
    )
    return groups.groupBy("source_table", "field").agg(
        F.count(_one()).alias("groups"),
        F.count_distinct("doc_id").alias("documents"),
        F.max("values").alias("max_values"),
    )


def wrapper_tag(path: Column) -> Column:
    """The segment before a path's final 'Primitive' when it is a wrapper, else null."""
    segs = F.split(path, "/")
    before = F.element_at(segs, -2)
    return F.when(
        (F.size(segs) >= 3)
        & F.element_at(segs, -1).isin(*sorted(LEAF_TAGS))
        & ~before.isin(*sorted(CONTAINER_TAGS)),
        before,
    )


def wrapper_leaves(spark: SparkSession, base: str) -> DataFrame:
    """Leaves reached through wrapper elements, per table, wrapper tag and field."""
    return (
        stored.attributes(spark, base)
        .withColumn("wrapper_tag", wrapper_tag(F.col("path")))
        .where(F.col("wrapper_tag").isNotNull())
        .groupBy("source_table", "wrapper_tag", "field")
        .agg(
            F.count(_one()).alias("leaf_count"),
            F.count_distinct("doc_id").alias("document_count"),
        )
    )


def largest_documents(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` documents with the most stored leaf rows."""
    per_doc = (
        stored.attributes(spark, base)
        .groupBy("source_table", "doc_id")
        .agg(
            F.count(_one()).alias("leaves"),
            F.count_distinct("ingest_ts").alias("ingests"),
            F.count_distinct("field").alias("distinct_fields"),
        )
    )
    order = [F.col("leaves").desc(), F.col("source_table").asc(), F.col("doc_id").asc()]
    top = per_doc.orderBy(*order).limit(k)
    # At most k rows remain, so one window over them is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def value_length_quantiles(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value length per field."""
    lengths = stored.attributes(spark, base).withColumn("len", value_length(F.col("value")))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("source_table", "field")
        .agg(F.max("len").alias("max_length"), q.alias("q"))
        .select(
            "source_table",
            "field",
            F.col("max_length").cast("int"),
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_field_coverage(spark: SparkSession, base: str, precision: int = 14) -> DataFrame:
    """Field coverage with HyperLogLog estimates of distinct documents."""
    return (
        stored.attributes(spark, base)
        .groupBy("source_table", "field")
        .agg(
            F.count(_one()).alias("field_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("doc_id", precision)).alias("document_count_estimate"),
        )
    )


def approx_distinct_values(spark: SparkSession, base: str, precision: int = 14) -> DataFrame:
    """Estimated distinct values per field, to tell pick lists from free text."""
    return (
        stored.attributes(spark, base)
        .groupBy("source_table", "field")
        .agg(
            F.count(_one()).alias("leaf_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("value", precision)).alias("distinct_values_estimate"),
        )
    )


def record_field_map(spark: SparkSession, base: str) -> DataFrame:
    """Each record's leaves folded into one map from field name to greatest value.

    Leaves are first reduced to one row per (record, field), so the map is
    built from at most one entry per distinct field of a record.
    """
    per_field = (
        stored.attributes(spark, base)
        .groupBy("source_table", "doc_id", "record_id", "field")
        .agg(F.max("value").alias("value"), F.count(_one()).alias("n"))
    )
    entry = F.when(F.col("field").isNotNull(), F.struct("field", "value"))
    return per_field.groupBy("source_table", "doc_id", "record_id").agg(
        F.map_from_entries(F.coalesce(F.collect_list(entry), F.array())).alias("fields"),
        F.sum("n").alias("leaves"),
    )


# Reference SQL (DuckDB) for the exact queries above.
FIELD_DICTIONARY_SQL = """
SELECT source_table, field, path, kind, count(*) AS leaf_count,
       count(DISTINCT doc_id) AS document_count, min(ingest_ts) AS first_seen,
       max(ingest_ts) AS last_seen
FROM xml_attribute GROUP BY source_table, field, path, kind
"""

FIELD_USAGE_BY_MONTH_SQL = """
SELECT source_table, field, CAST(date_trunc('month', ingest_ts) AS DATE) AS month,
       count(*) AS leaf_count, count(DISTINCT doc_id) AS document_count,
       count(*) FILTER (WHERE value <> '') AS non_empty
FROM xml_attribute GROUP BY 1, 2, 3
"""

EMPTY_VALUE_RATE_SQL = f"""
SELECT source_table, field, count(*) AS leaf_count,
       count(*) FILTER (WHERE value = '') AS empty_count,
       count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '{UNICODE_SPACE_CLASS}+')) AS blank_count,
       (count(*) FILTER (WHERE value = ''))::DOUBLE / count(*) AS empty_share
FROM xml_attribute GROUP BY source_table, field
"""

DATE_VALUE_CHECK_SQL = """
SELECT source_table, field,
  CASE WHEN value = '' THEN 'empty'
       WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(value, '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match(value, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            AND try_strptime(value, '%d/%m/%Y') IS NOT NULL THEN 'dmy'
       ELSE 'other' END AS format,
  count(*) AS leaf_count, count(DISTINCT doc_id) AS document_count
FROM xml_attribute
WHERE field IN ('IncidentDate', 'DateOfBirth', 'EntryDate')
GROUP BY 1, 2, 3
"""

VARIANT_FIELD_DIFFERENCES_SQL = """
WITH per AS (
  SELECT field, source_table, count(*) AS leaf_count, count(DISTINCT doc_id) AS document_count
  FROM xml_attribute
  WHERE field IS NOT NULL AND source_table IN ('forms_va', 'forms_vc')
  GROUP BY field, source_table
)
SELECT field, source_table AS only_in, leaf_count, document_count
FROM per
WHERE field IN (SELECT field FROM per GROUP BY field HAVING count(*) = 1)
"""

TOP_FIELD_VALUES_SQL = """
WITH counts AS (
  SELECT source_table, field, value, count(*) AS leaf_count
  FROM xml_attribute WHERE field IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_table, field
                               ORDER BY leaf_count DESC, value ASC) AS rank
  FROM counts
)
SELECT source_table, field, value, leaf_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 10
"""

KIND_CONFLICTS_SQL = """
SELECT source_table, field,
       list_sort(list_distinct(list(kind) FILTER (WHERE kind IS NOT NULL))) AS kinds,
       count(*) AS leaf_count
FROM xml_attribute WHERE field IS NOT NULL
GROUP BY source_table, field
HAVING count(DISTINCT kind) >= 2
"""

MULTI_VALUED_FIELDS_SQL = """
WITH g AS (
  SELECT source_table, doc_id, ingest_ts, record_id, field, count(DISTINCT value) AS n
  FROM xml_attribute WHERE field IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT value) >= 2
)
SELECT source_table, field, count(*) AS groups, count(DISTINCT doc_id) AS documents,
       max(n) AS max_values
FROM g GROUP BY source_table, field
"""

WRAPPER_LEAVES_SQL = """
WITH s AS (
  SELECT *, string_split(path, '/') AS segs FROM xml_attribute
), w AS (
  SELECT *, CASE WHEN len(segs) >= 3 AND segs[len(segs)] = 'Primitive'
                  AND segs[len(segs) - 1] NOT IN
                      ('CompoundRecord', 'SimpleRecord', 'CompoundList', 'SimpleList', 'List')
             THEN segs[len(segs) - 1] END AS wrapper_tag
  FROM s
)
SELECT source_table, wrapper_tag, field, count(*) AS leaf_count,
       count(DISTINCT doc_id) AS document_count
FROM w WHERE wrapper_tag IS NOT NULL
GROUP BY source_table, wrapper_tag, field
"""

LARGEST_DOCUMENTS_SQL = """
WITH d AS (
  SELECT source_table, doc_id, count(*) AS leaves, count(DISTINCT ingest_ts) AS ingests,
         count(DISTINCT field) AS distinct_fields
  FROM xml_attribute GROUP BY source_table, doc_id
)
SELECT source_table, doc_id, leaves, ingests, distinct_fields,
       CAST(row_number() OVER (ORDER BY leaves DESC, source_table, doc_id) AS INTEGER) AS rank
FROM d ORDER BY leaves DESC, source_table, doc_id LIMIT 100
"""

RECORD_FIELD_MAP_SQL = """
WITH f AS (
  SELECT source_table, doc_id, record_id, field, max(value) AS value, count(*) AS n
  FROM xml_attribute GROUP BY 1, 2, 3, 4
)
SELECT source_table, doc_id, record_id,
       map_from_entries(coalesce(list(struct_pack(k := field, v := value))
                                 FILTER (WHERE field IS NOT NULL), [])) AS fields,
       sum(n)::BIGINT AS leaves
FROM f GROUP BY 1, 2, 3
"""
