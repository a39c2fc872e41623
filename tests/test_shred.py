"""Shredding rules on small hand-written forms (all values made up for the tests)."""

import gc
import hashlib
import os
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

TS = datetime(2024, 1, 1, tzinfo=timezone.utc)

GOLDEN = """<StoredReport ID="D1" type="Form">
  <UserDetails><Primitive field="Badge">007</Primitive></UserDetails>
  <DefaultPoleReportData><ExportedDocument><Document><DocumentBody>
    <CompoundRecord ID="I1" field="Incident">
      <Primitive field="IncidentDate" kind="SingleValue"> 2024-03-05 </Primitive>
      <Primitive field="IncidentForce" kind="Structured" text="North">
        <StructuredPickItem><PickValue name="Code">N</PickValue></StructuredPickItem>
      </Primitive>
      <Primitive field="StormURN"/>
      <CompoundRecord ID="L1" field="Location"><Primitive field="Town">Exampleton</Primitive></CompoundRecord>
      <CompoundRecord ID="RA1" field="VAQuestions"><Primitive field="SelfHarm" text="No"/></CompoundRecord>
      <CompoundList field="People">
        <CompoundRecord ID="P1" field="Person"><SimpleRecord field="Details">
          <Primitive field="Forename">Ann</Primitive><Primitive field="Surname">Young</Primitive>
          <Primitive field="Involvement">Caller</Primitive>
        </SimpleRecord></CompoundRecord>
        <CompoundRecord ID="P2" field="Person"><SimpleRecord field="Details">
          <Primitive field="Forename">Zed</Primitive><Primitive field="Surname">Abel</Primitive>
          <Primitive field="Involvement">Witness</Primitive>
        </SimpleRecord></CompoundRecord>
      </CompoundList>
    </CompoundRecord>
  </DocumentBody></Document></ExportedDocument></DefaultPoleReportData>
</StoredReport>"""

BODY = "StoredReport/DefaultPoleReportData/ExportedDocument/Document/DocumentBody"


def payload_frame(spark, rows):
    """rows: (source_table, key, payload bytes or None)."""
    return spark.createDataFrame(
        rows, "source_table string, source_record_key string, payload_bytes binary"
    ).withColumn("export_seq", F.lit(1).cast("long"))


def test_payload_encodings(spark):
    import base64

    from formshred.sources.payloads import payload_bytes
    from pyspark.sql import types as T

    doc = '<StoredReport ID="D"><Primitive field="a">x &amp; y</Primitive></StoredReport>'
    escaped = doc.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")
    rows = [(base64.b64encode(doc.encode()).decode(), escaped, doc)]
    df = spark.createDataFrame(rows, "b64 string, esc string, plain string")
    got = df.select(
        payload_bytes("b64", T.StringType(), "base64").alias("a"),
        payload_bytes("esc", T.StringType(), "escaped").alias("b"),
        payload_bytes("plain", T.StringType()).alias("c"),
        payload_bytes(F.lit("not base64!"), T.StringType(), "base64").alias("d"),
    ).first()
    assert bytes(got.a) == bytes(got.b) == bytes(got.c) == doc.encode()
    assert got.d is None
