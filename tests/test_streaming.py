"""Streams reach the batch result, also when stopped and restarted between landings."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from formshred.plans import ingest
from formshred.plans import reporting as rp
from formshred.streaming import ingest as sing
from formshred.streaming import reports as srep
from tests.helpers import assert_same, duck, sort_key, spark_rows
from tests.plain_views import plain_view


def land_in_parts(src_base: str, tables, parts: int = 2) -> tuple[str, list[list[str]]]:
    """Copy each table's rows into ``parts`` files of a new landing folder; return the files per part."""
    staging = tempfile.mkdtemp(prefix="formshred-staging-")
    landing = tempfile.mkdtemp(prefix="formshred-landing-")
    waves: list[list[str]] = [[] for _ in range(parts)]
    for table in tables:
        data = pq.read_table(os.path.join(src_base, f"{table}.parquet"))
        step = (data.num_rows + parts - 1) // parts
        for i in range(parts):
            name = f"{table}-{i}.parquet"
            pq.write_table(data.slice(i * step, step), os.path.join(staging, name))
            waves[i].append(name)
    return staging, landing, waves


def release(staging: str, landing: str, names) -> None:
    for name in names:
        os.link(os.path.join(staging, name), os.path.join(landing, name))


def test_stream_ingest_forms_equals_batch(spark, sf001):
    staging, landing, waves = land_in_parts(sf001, ["forms_va", "forms_vc"])
    wh = tempfile.mkdtemp(prefix="formshred-swh-")
    ck = tempfile.mkdtemp(prefix="formshred-sck-")
    release(staging, landing, waves[0])
    sing.stream_ingest_forms(spark, landing, wh, ck)
    release(staging, landing, waves[1])
    streamed = sing.stream_ingest_forms(spark, landing, wh, ck)
    again = sing.stream_ingest_forms(spark, landing, wh, ck)
    batch = ingest.ingest_source_tables(spark, sf001)
    assert spark_rows(streamed) == spark_rows(batch)
    assert spark_rows(again) == spark_rows(batch)


def test_stream_ingest_files_equals_batch(spark, sf001):
    streamed = sing.stream_ingest_files(spark, sf001)
    batch = ingest.ingest_xml_files(spark, sf001)
    assert spark_rows(streamed) == spark_rows(batch)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_stream_parse_error_counts(spark, request, where):
    base = request.getfixturevalue(where)
    result = srep.stream_parse_error_counts(spark, base)
    assert_same(result, duck(base), srep.STREAM_PARSE_ERROR_COUNTS_SQL)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_stream_incident_refresh_any_arrival_order(spark, request, where):
    base = request.getfixturevalue(where)
    staging, landing, waves = land_in_parts(base, ["xml_attribute", "xml_record"])
    sink = tempfile.mkdtemp(prefix="formshred-inc-")
    ck = tempfile.mkdtemp(prefix="formshred-incck-")
    # Leaves of the first half land before any record; records then arrive in two waves.
    release(staging, landing, [n for n in waves[0] if n.startswith("xml_attribute")])
    srep.stream_incident_refresh(spark, landing, sink, ck)
    release(staging, landing, [n for n in waves[0] if n.startswith("xml_record")] + waves[1])
    result = srep.stream_incident_refresh(spark, landing, sink, ck)
    assert spark_rows(result) == sorted(plain_view(duck(base), rp.BOTH_INCIDENTS), key=sort_key)


def test_streams_over_an_empty_landing_folder(spark):
    landing = tempfile.mkdtemp(prefix="formshred-empty-")
    assert srep.stream_field_coverage(spark, landing).count() == 0
    assert srep.stream_parse_error_counts(spark, landing).count() == 0
    assert srep.stream_incident_refresh(spark, landing).count() == 0
    totals = {r.source_table: r for r in sing.stream_ingest_forms(spark, landing).collect()}
    assert set(totals) == {"forms_va", "forms_vc"} and all(r.source_rows == 0 for r in totals.values())
    assert sing.stream_ingest_files(spark, landing).first().files_read == 0
