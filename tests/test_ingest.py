"""Ingest runs write, append and replace the three shredded tables."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F
from formshred.plans import ingest
from formshred.sources import scan_payload_tables
from formshred.sources.tables import read_table

TS1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
TS2 = datetime(2024, 1, 2, tzinfo=timezone.utc)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="formshred-ingest-")


def as_dict(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_ingest_counts_and_append(spark, sf001):
    wh = fresh()
    first = as_dict(ingest.ingest_source_tables(spark, sf001, wh, "run-1", TS1), ["source_table"])
    payloads = scan_payload_tables(spark, sf001)
    assert set(first) == {("forms_va",), ("forms_vc",)}
    for (table,), row in first.items():
        n = payloads.where(F.col("source_table") == table).count()
        assert row["source_rows"] == n
        assert row["documents_parsed"] + row["documents_errored"] == n
        assert row["records"] >= row["documents_parsed"]
    rec = read_table(spark, wh, "xml_record")
    total = rec.count()
    ingest.ingest_source_tables(spark, sf001, wh, "run-2", TS2)
    assert read_table(spark, wh, "xml_record").count() == 2 * total
    assert read_table(spark, wh, "xml_record").where("run_id = 'run-1'").count() == total


def test_empty_batch_leaves_three_tables(spark):
    wh = fresh()
    empty = spark.createDataFrame(
        [], "source_table string, source_record_key string, payload_bytes binary, export_seq long"
    )
    ingest.ingest_payloads(empty, wh, "run-1", TS1)
    for name in ingest.SHREDDED_TABLES:
        df = read_table(spark, wh, name)
        assert df.count() == 0 and len(df.columns) > 3


def test_file_snapshot_is_replaced(spark, sf001):
    wh = fresh()
    a = ingest.ingest_xml_files(spark, sf001, wh, "run-1", TS1).collect()[0]
    b = ingest.ingest_xml_files(spark, sf001, wh, "run-2", TS2).collect()[0]
    assert a == b
    assert a.files_read == a.documents_parsed + a.documents_errored
    assert read_table(spark, wh, "xml_record").count() == a.records
    assert read_table(spark, wh, "xml_parse_error").count() == 2 * a.documents_errored
    files = read_table(spark, sf001, "xml_files")
    names = files.select(F.element_at(F.split("file_path", "/"), -1).alias("n"))
    assert a.files_read == names.where(F.col("n").endswith(".xml")).count()


def test_ingest_in_another_format(spark, sf001):
    wh = fresh()
    report = as_dict(ingest.ingest_source_tables(spark, sf001, wh, "run-1", TS1, fmt="orc"), ["source_table"])
    assert sum(r["records"] for r in report.values()) == read_table(spark, wh, "xml_record", fmt="orc").count()
    assert all(r["documents_parsed"] + r["documents_errored"] == r["source_rows"] for r in report.values())


def test_ingest_base64_payload_tables(spark, sf001):
    import base64
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    encoded = tempfile.mkdtemp(prefix="formshred-b64-")
    for name in ("forms_va", "forms_vc"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        column = table.column("payload")
        texts = []
        for value in column.to_pylist():
            if value is None:
                texts.append(None)
            else:
                raw = value.encode("utf-8") if isinstance(value, str) else value
                texts.append(base64.b64encode(raw).decode("ascii"))
        values = pa.array(texts, pa.string()) if pa.types.is_string(column.type) else pa.array(
            [None if t is None else t.encode("ascii") for t in texts], pa.binary()
        )
        table = table.set_column(table.schema.get_field_index("payload"), "payload", values)
        pq.write_table(table, os.path.join(encoded, f"{name}.parquet"))
    plain = as_dict(ingest.ingest_source_tables(spark, sf001, fresh(), "r", TS1), ["source_table"])
    decoded = as_dict(
        ingest.ingest_source_tables(spark, encoded, fresh(), "r", TS1, encoding="base64"), ["source_table"]
    )
    assert decoded == plain


def test_batch_without_errors_still_has_an_error_table(spark):
    wh = fresh()
    good = spark.createDataFrame(
        [("forms_va", 1, "k1", b'<StoredReport ID="D"><CompoundRecord/></StoredReport>')],
        "source_table string, export_seq long, source_record_key string, payload_bytes binary",
    )
    ingest.ingest_payloads(good, wh, "run-1", TS1)
    assert read_table(spark, wh, "xml_record").count() == 2
    errors = read_table(spark, wh, "xml_parse_error")
    assert errors.count() == 0 and errors.columns == [
        "run_id", "source_table", "source_record_key", "error_message", "processed_utc"
    ]
    path = f"{wh}/xml_parse_error.parquet"
    assert sorted(spark.read.parquet(path).columns) == sorted(errors.columns)
    bad = good.withColumn("payload_bytes", F.lit(b"<"))
    ingest.ingest_payloads(bad, wh, "run-2", TS2)
    found = spark.read.parquet(path)
    assert sorted(found.columns) == sorted(errors.columns) and [r.run_id for r in found.collect()] == ["run-2"]
