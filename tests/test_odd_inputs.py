"""Small made-up tables with hot keys, nulls and repeats, checked against reference SQL."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from formshred.plans import arrivals as ar
from tests.helpers import assert_same, duck

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def forms_table(rows, binary: bool) -> pa.Table:
    keys, payloads, seqs, versions, exported, landed = zip(*rows)
    return pa.table(
        {
            "source_record_key": pa.array(keys, pa.string()),
            "payload": pa.array(payloads, pa.binary() if binary else pa.string()),
            "export_seq": pa.array(seqs, pa.int64()),
            "form_version": pa.array(versions, pa.int32()),
            "exported_utc": pa.array(exported, pa.timestamp("us", tz="UTC")),
            "landed_utc": pa.array(landed, pa.timestamp("us", tz="UTC")),
        }
    )


def test_landing_profile_with_a_hot_landing_instant(spark):
    base = tempfile.mkdtemp(prefix="formshred-odd-")
    bulk = T0 + timedelta(days=3)
    # Made-up deliveries: one bulk load lands 300 rows at the same instant.
    va = [(f"k{i}", "<a/>", i, 1, T0 + timedelta(hours=i % 50), bulk) for i in range(300)]
    va += [("late", None, 1000, 2, T0 + timedelta(days=9), T0 + timedelta(days=2)),
           (None, "", 1001, 1, T0, T0 + timedelta(days=4, seconds=1)),
           (None, "", 1002, 1, T0 + timedelta(days=5), T0 + timedelta(days=4, seconds=1))]
    vc = [("k1", b"<a/>", 1, 1, T0, T0 + timedelta(seconds=30))]
    pq.write_table(forms_table(va, False), os.path.join(base, "forms_va.parquet"))
    pq.write_table(forms_table(vc, True), os.path.join(base, "forms_vc.parquet"))
    assert_same(ar.landing_delay_profile(spark, base), duck(base), ar.LANDING_DELAY_PROFILE_SQL)
    assert_same(ar.duplicate_payloads(spark, base), duck(base), ar.DUPLICATE_PAYLOADS_SQL)
    assert_same(ar.source_key_versions(spark, base), duck(base), ar.SOURCE_KEY_VERSIONS_SQL)


def test_folder_ingest_snapshot(spark):
    from formshred.plans import ingest
    from formshred.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="formshred-landing-")
    warehouse = tempfile.mkdtemp(prefix="formshred-wh-")
    for name, data in {
        "a.xml": b'<StoredReport ID="A"><CompoundRecord><Primitive field="f">1</Primitive></CompoundRecord></StoredReport>',
        "b.xml": b"<StoredReport>",
        "c.tmp": b"<StoredReport/>",
    }.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    first = ingest.ingest_xml_directory(spark, folder, warehouse).first()
    second = ingest.ingest_xml_directory(spark, folder, warehouse).first()
    assert first == second
    assert (first.files_read, first.documents_parsed, first.documents_errored) == (2, 1, 1)
    assert (first.records, first.attributes) == (2, 1)
    assert read_table(spark, warehouse, "xml_record").count() == 2
    assert read_table(spark, warehouse, "xml_parse_error").count() == 2
