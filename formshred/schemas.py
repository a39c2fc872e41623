"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so that an
empty batch or an all-null column keeps its type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FORMS_VA = _schema(
    ("source_record_key", S),
    ("payload", S),
    ("export_seq", L),
    ("form_version", T.IntegerType()),
    ("exported_utc", TS),
    ("landed_utc", TS),
)

FORMS_VC = _schema(
    ("source_record_key", S),
    ("payload", T.BinaryType()),
    ("export_seq", L),
    ("form_version", T.IntegerType()),
    ("exported_utc", TS),
    ("landed_utc", TS),
)

XML_FILES = _schema(
    ("file_path", S),
    ("modified_utc", TS),
    ("size_bytes", L),
    ("content", T.BinaryType()),
)

XML_RECORD = _schema(
    ("record_id", S),
    ("parent_record_id", S),
    ("doc_id", S),
    ("source_table", S),
    ("source_record_key", S),
    ("run_id", S),
    ("content_hash", S),
    ("tag", S),
    ("field", S),
    ("record_type", S),
    ("path", S),
    ("sibling_index", L),
    ("ingest_ts", TS),
)

XML_ATTRIBUTE = _schema(
    ("record_id", S),
    ("doc_id", S),
    ("source_table", S),
    ("field", S),
    ("value", S),
    ("kind", S),
    ("path", S),
    ("ingest_ts", TS),
)

# Stored attribute rows also carry their run, so that one run's partitions
# can be replaced on a re-run.
XML_ATTRIBUTE_STORED = _schema(*[(f.name, f.dataType) for f in XML_ATTRIBUTE.fields], ("run_id", S))

XML_PARSE_ERROR = _schema(
    ("run_id", S),
    ("source_table", S),
    ("source_record_key", S),
    ("error_message", S),
    ("processed_utc", TS),
)

KNOWN_STRUCTURE = _schema(
    ("structure_id", L),
    ("source_table", S),
    ("parent_tag", S),
    ("tag", S),
    ("approved_utc", TS),
)

# The form payload tables and the variant each holds.
SOURCE_TABLES = ("forms_va", "forms_vc")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "forms_va": FORMS_VA,
    "forms_vc": FORMS_VC,
    "xml_files": XML_FILES,
    "xml_record": XML_RECORD,
    "xml_attribute": XML_ATTRIBUTE,
    "xml_parse_error": XML_PARSE_ERROR,
    "known_structure": KNOWN_STRUCTURE,
}

# Column order of each shredded table as written; partition columns last.
STORED_SCHEMAS: dict[str, T.StructType] = {
    "xml_record": XML_RECORD,
    "xml_attribute": XML_ATTRIBUTE_STORED,
    "xml_parse_error": XML_PARSE_ERROR,
}
