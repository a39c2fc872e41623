import tempfile
from datetime import datetime, timezone

import pytest
from formshred.plans import catalog as ct
from formshred.plans import ingest
from formshred.plans import reporting as rp
from formshred.schemas import KNOWN_STRUCTURE
from formshred.sources.tables import table_path
from tests.helpers import duck, sort_key, spark_rows
from tests.plain_views import plain_view


def test_materialized_tables_equal_views(spark, sf001):
    location = tempfile.mkdtemp(prefix="formshred-mat-")
    counts = {r.view_name: r.rows for r in ct.materialize_reporting_views(spark, sf001, location).collect()}
    again = {r.view_name: r.rows for r in ct.materialize_reporting_views(spark, sf001, location).collect()}
    assert counts == again
    for name in rp.REPORTING_SPECS:
        stored_rows = spark.read.parquet(f"{location}/{name}")
        assert spark_rows(stored_rows) == spark_rows(getattr(rp, name)(spark, sf001))
        assert counts[name] == stored_rows.count()


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_refresh_incident_table(spark, request, where):
    base = request.getfixturevalue(where)
    table = tempfile.mkdtemp(prefix="formshred-inc-")
    result = ct.refresh_incident_table(spark, base, table)
    expected = {}
    for _, source, incident, *values in plain_view(duck(base), ct._run_incident_spec()):
        before = expected.get((source, incident), [None] * len(values))
        expected[source, incident] = [max((v for v in pair if v is not None), default=None) for pair in zip(before, values)]
    assert spark_rows(result) == sorted(((*key, *values) for key, values in expected.items()), key=sort_key)
    assert spark_rows(ct.refresh_incident_table(spark, base, table)) == spark_rows(result)


def payloads(spark, *dates):
    """One made-up incident form for each date."""
    form = '<StoredReport ID="{0}"><CompoundRecord ID="C{0}"><Primitive field="IncidentDate">{1}</Primitive></CompoundRecord></StoredReport>'
    rows = [("forms_va", f"k{i}", form.format(f"D{i}", date).encode()) for i, date in enumerate(dates)]
    return spark.createDataFrame(rows, "source_table string, source_record_key string, payload_bytes binary")


def test_views_follow_later_and_repeated_runs(spark):
    warehouse = tempfile.mkdtemp(prefix="formshred-follow-")
    day = datetime(2024, 1, 1, tzinfo=timezone.utc)
    spark.createDataFrame([], KNOWN_STRUCTURE).write.parquet(table_path(warehouse, "known_structure"))
    ingest.ingest_payloads(payloads(spark, "2024-01-01"), warehouse, "run-1", day)
    ct.publish_views(spark, warehouse, "follow_store", "follow_val", "follow_rep")
    assert [r.incident_id for r in spark.table("follow_rep.va_incident").collect()] == ["D0"]
    for mode in ("append", "replace_run"):
        ingest.ingest_payloads(payloads(spark, "2024-02-02", "2024-03-03"), warehouse, "run-2", day, mode=mode)
        shown = spark_rows(spark.table("follow_rep.va_incident"))
        assert [row[:2] for row in shown] == [("D0", "2024-02-02"), ("D1", "2024-03-03")]
        assert shown == spark_rows(rp.va_incident(spark, warehouse))
        assert spark.table("follow_val.run_reconciliation").count() == 2
