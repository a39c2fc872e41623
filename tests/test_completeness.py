"""Source forms held against what is stored (all forms are made up for the tests)."""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from formshred.plans import completeness as cp
from formshred.plans import ingest
from formshred.schemas import FORMS_VA, FORMS_VC
from formshred.sources import scan_payload_tables, stored
from formshred.sources.tables import table_path

DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)
LATE = datetime(2025, 8, 1, tzinfo=timezone.utc)
GOOD = '<StoredReport ID="{}"><Primitive field="Town">Ayr</Primitive></StoredReport>'
ROWS = [
    # key, payload, export number, landed
    ("a", "<broken", 1, DAY),
    ("a", GOOD.format("A"), 2, DAY),
    ("a", GOOD.format("A"), 3, LATE),
    ("a", GOOD.format("A2"), 4, LATE),
    ("b", GOOD.format("B"), 5, DAY),
    ("b", "<broken", 6, DAY),
    ("b", "<broken", 6, DAY),
    ("c", None, 7, LATE),
    (None, GOOD.format("N"), 8, LATE),
    (None, GOOD.format("N"), 9, LATE),
    (None, None, 10, LATE),
]


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="formshred-complete-")
    rows = [(key, payload, number, 1, landed, landed) for key, payload, number, landed in ROWS]
    spark.createDataFrame(rows, FORMS_VA).write.parquet(table_path(folder, "forms_va"))
    spark.createDataFrame([], FORMS_VC).write.parquet(table_path(folder, "forms_vc"))
    ingest.ensure_tables(spark, folder)
    return folder


def test_followup_of_failed_forms(spark, base):
    rows = sorted((r.export_seq, r.recovered_by, r.status) for r in cp.failed_form_followup(spark, base).collect())
    assert rows == [(1, 2, "recovered"), (6, None, "outdated"), (6, None, "outdated"), (7, None, "missing"), (10, None, "missing")]


def test_only_unseen_documents_are_stored(spark, base):
    warehouse = tempfile.mkdtemp(prefix="formshred-unseen-")
    cutoff = datetime(2025, 7, 1, tzinfo=timezone.utc)
    report = cp.ingest_unseen_documents(spark, base, warehouse, (cutoff, None, None))
    found = {r.run_no: tuple(r)[2:] for r in report.where("source_table = 'forms_va'").collect()}
    # Rows read, documents known, parsed and errored, records, attributes.
    assert found == {1: (5, 0, 2, 3, 2, 2), 2: (11, 4, 2, 5, 2, 2), 3: (11, 6, 0, 5, 0, 0)}
    assert {tuple(r)[2:] for r in report.where("source_table = 'forms_vc'").collect()} == {(0, 0, 0, 0, 0, 0)}


def test_rows_without_a_trace(spark, base):
    payloads, warehouse = scan_payload_tables(spark, base), tempfile.mkdtemp(prefix="formshred-lost-")

    def missing():
        lost = cp.unaccounted_rows(payloads, stored.records(spark, warehouse), stored.parse_errors(spark, warehouse))
        return sorted((r.export_seq, r.parses) for r in lost.collect())

    ingest.ingest_payloads(payloads.where(F.col("landed_utc") < F.lit(LATE)), warehouse)
    assert missing() == [(4, True), (7, False), (8, True), (9, True), (10, False)]
    ingest.ingest_payloads(payloads, warehouse)
    assert missing() == []
