"""Changes between ingests and expired documents, on rows made up for the tests."""

import tempfile
from collections import Counter
from datetime import datetime, timezone

from formshred.plans import changes, documents
from formshred.plans.incidents import person_associations
from formshred.schemas import XML_ATTRIBUTE, XML_PARSE_ERROR, XML_RECORD
from formshred.sources.tables import read_table, table_path
from tests.helpers import spark_rows


def day(month: int) -> datetime:
    return datetime(2025, month, 1, tzinfo=timezone.utc)


def leaf(doc, month, field, value, record="R"):
    return (record, doc, "forms_va", field, value, None, "S/Primitive", day(month))


def test_changes_of_leaves(spark):
    rows = [leaf("D", 3, "Town", "Ayr"), leaf("D", 1, "Town", "Ayr"), leaf("D", 1, "Town", "Ayr"), leaf("D", 1, None, "x"),
            leaf("D", 2, "Town", "Ayr"), leaf("D", 2, "Town", "Ayr"), leaf("D", 2, None, "x"), leaf("E", 2, "Town", "Oban")]
    found = changes.leaf_changes(spark.createDataFrame(rows, XML_ATTRIBUTE)).collect()
    assert sorted((r.doc_id, r.ingest_ts.month, r.value, r.copies_before, r.copies_after) for r in found) == [
        ("D", 1, "Ayr", 0, 2), ("D", 1, "x", 0, 1), ("D", 3, "Ayr", 2, 1), ("D", 3, "x", 1, 0), ("E", 2, "Oban", 0, 1),
    ]


def test_changes_add_up_to_the_latest_snapshot(spark, odd):
    leaves = ("source_table", "doc_id", *changes.LEAF)
    total = Counter()
    for row in changes.downstream_change_feed(spark, odd).collect():
        total[tuple(row[c] for c in leaves)] += row.copies_after - row.copies_before
    latest = Counter(tuple(row[c] for c in leaves) for row in documents.latest_document_snapshot(spark, odd).collect())
    assert +total == latest and min(total.values()) >= 0


def record(doc, month):
    return ("R", None, doc, "forms_va", "k", "run", "hash", "S", None, None, "S", 1, day(month))


def test_purge_keeps_whole_documents(spark):
    base, purged, again = (tempfile.mkdtemp(prefix="formshred-purge-") for _ in range(3))
    tables = {
        "xml_record": ([record("old", 1), record("old", 2), record("kept", 1), record("leaf", 1)], XML_RECORD),
        "xml_attribute": ([leaf("old", 1, "Town", "Ayr"), leaf("kept", 7, "Town", "Ayr"), leaf("leaf", 8, "Town", "Ayr")] * 2, XML_ATTRIBUTE),
        "xml_parse_error": ([("run", "forms_vc", None, "broken", day(m)) for m in (6, 7)], XML_PARSE_ERROR),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(base, name))
    assert spark_rows(changes.purge_expired_documents(spark, base, purged)) == [
        ("xml_attribute", "forms_va", 2, 4), ("xml_parse_error", "forms_vc", 1, 1), ("xml_record", "forms_va", 2, 2),
    ]
    for name in tables:
        before = spark_rows(read_table(spark, base, name))
        kept = [row for row in before if "old" not in row and day(6).replace(tzinfo=None) not in row]
        assert spark_rows(read_table(spark, purged, name)) == kept
    assert {row[2] for row in spark_rows(changes.purge_expired_documents(spark, purged, again))} == {0}


def test_people_met_twice(spark):
    base = tempfile.mkdtemp(prefix="formshred-people-")
    met = {"I1": "abc", "I2": "ab", "I3": "bc ", "I4": "a"}
    records, leaves = [], []
    for doc, people in met.items():
        for person in people * 2:
            own = f"{doc}{person}"
            for name, parent, field in ((own, None, "Person"), (f"{own}-details", own, "Details")):
                records.append((name, parent, doc, "forms_va", "k", "run", "hash", "CompoundRecord", field, None, "S", 1, day(1)))
            leaves.append(leaf(doc, 1, "ConnectPersonGroupRef", person, f"{own}-details"))
    spark.createDataFrame(records, XML_RECORD).write.parquet(table_path(base, "xml_record"))
    spark.createDataFrame(leaves, XML_ATTRIBUTE).write.parquet(table_path(base, "xml_attribute"))
    assert spark_rows(person_associations(spark, base)) == [("a", "b", 2, 1), ("b", "c", 2, 1)]
