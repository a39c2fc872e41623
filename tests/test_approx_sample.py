"""Approximate profiles stay within their stated error; sampling keeps documents whole."""

import math

import pytest

from formshred.plans import documents as dc
from formshred.plans import profiling as pf
from formshred.sources import stored
from tests.helpers import duck


def within(estimate, exact):
    if exact >= 1000:
        return abs(estimate - exact) <= 0.05 * exact
    return abs(estimate - exact) <= 5


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_field_coverage(spark, request, where):
    base = request.getfixturevalue(where)
    exact = {
        (t, f): (n, d)
        for t, f, n, d in duck(base).execute(
            "SELECT source_table, field, count(*), count(DISTINCT doc_id) FROM xml_attribute GROUP BY 1, 2"
        ).fetchall()
    }
    got = pf.approx_field_coverage(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.source_table, r.field)]
        assert r.field_count == n and within(r.document_count_estimate, d)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_distinct_values(spark, request, where):
    base = request.getfixturevalue(where)
    exact = {
        (t, f): (n, d)
        for t, f, n, d in duck(base).execute(
            "SELECT source_table, field, count(*), count(DISTINCT value) FROM xml_attribute GROUP BY 1, 2"
        ).fetchall()
    }
    got = pf.approx_distinct_values(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.source_table, r.field)]
        assert r.leaf_count == n and within(r.distinct_values_estimate, d)


def test_value_length_quantiles(spark, sf001):
    lengths = {}
    for t, f, v in duck(sf001).execute("SELECT source_table, field, value FROM xml_attribute").fetchall():
        lengths.setdefault((t, f), []).append(len(v))
    got = pf.value_length_quantiles(spark, sf001).collect()
    assert len(got) == len(lengths)
    for r in got:
        ls = sorted(lengths[(r.source_table, r.field)])
        n = len(ls)
        assert r.max_length == ls[-1]
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in ls
            ranks = [i for i, x in enumerate(ls) if x == value]
            target = q * n
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_review_sample_laws(spark, sf001):
    attrs = stored.attributes(spark, sf001)
    fraction = 0.3
    sample = dc.document_review_sample(spark, sf001, fraction=fraction, seed=7)
    assert sample.exceptAll(attrs).count() == 0
    per_doc = attrs.groupBy("source_table", "doc_id").count()
    chosen = sample.groupBy("source_table", "doc_id").count()
    assert chosen.join(per_doc, ["source_table", "doc_id", "count"], "left_anti").count() == 0
    n = per_doc.count()
    k = chosen.count()
    assert abs(k - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction))
    again = dc.document_review_sample(spark, sf001, fraction=fraction, seed=7)
    assert sorted(again.collect()) == sorted(sample.collect())
    other = dc.document_review_sample(spark, sf001, fraction=fraction, seed=8)
    assert sorted(other.select("doc_id").distinct().collect()) != sorted(
        sample.select("doc_id").distinct().collect()
    )
    assert dc.document_review_sample(spark, sf001, fraction=0.0).count() == 0
    assert dc.document_review_sample(spark, sf001, fraction=1.0).count() == attrs.count()
    assert sample.columns == attrs.columns
