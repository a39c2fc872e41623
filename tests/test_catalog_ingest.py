"""Ingest from catalog tables of any layout (all forms are made up for the tests)."""

import base64
import uuid
from datetime import datetime, timezone
from xml.sax.saxutils import escape

import pytest
from formshred.plans import reporting as rp
from formshred.plans.catalog_ingest import FormTable, ingest_catalog_tables
from formshred.session import shared_dir

FORM = (
    '<StoredReport ID="D{0}"><Officer><Primitive field="Name">A&amp;B</Primitive></Officer><CompoundRecord ID="C{0}">'
    '<Primitive field="IncidentDate">2024-01-0{0}</Primitive><Answer field="Town">Ayr</Answer></CompoundRecord></StoredReport>'
)


@pytest.fixture()
def schema(spark):
    name = f"test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{shared_dir(spark)}/{name}.db'")
    return name


def counts(rows):
    return {r[0]: tuple(r)[1:] for r in rows.collect()}


def test_reports_read_the_catalog_tables_as_they_grow(spark, schema):
    base = f"catalog:{schema}_out"
    for number in (1, 2):
        spark.createDataFrame([("k", FORM.format(number))], "ref string, body string").write.saveAsTable(f"{schema}.t{number}")
        ingest_catalog_tables(spark, [FormTable("forms_va", f"{schema}.t{number}", "ref", "body")], f"{schema}_out", "orc")
        shown = {(r.incident_id, r.incident_date) for r in rp.va_incident(spark, base).collect()}
        assert shown == {(f"D{i}", f"2024-01-0{i}") for i in range(1, number + 1)}
