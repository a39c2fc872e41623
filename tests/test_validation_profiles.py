import pytest

from formshred.plans import profiling as pf
from tests.helpers import assert_same, duck


def test_utc_buckets_ignore_the_session_time_zone(spark, sf001):
    from formshred.plans import documents as dc
    from formshred.streaming import reports as srep

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        con = duck(sf001)
        assert_same(pf.field_usage_by_month(spark, sf001), con, pf.FIELD_USAGE_BY_MONTH_SQL)
        assert_same(dc.ingest_volume_by_hour(spark, sf001), con, dc.INGEST_VOLUME_BY_HOUR_SQL)
        assert_same(srep.stream_parse_error_counts(spark, sf001), con, srep.STREAM_PARSE_ERROR_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
