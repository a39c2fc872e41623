import pytest

from formshred.plans import arrivals as ar
from formshred.plans import documents as dc
from formshred.plans import incidents as ic
from tests.helpers import assert_same
from tests.plain_views import duck_with_views

EXACT = [
    ("incident_overview", ic.incident_overview, ic.INCIDENT_OVERVIEW_SQL),
    ("force_incident_counts", ic.force_incident_counts, ic.FORCE_INCIDENT_COUNTS_SQL),
    ("person_incident_history", ic.person_incident_history, ic.PERSON_INCIDENT_HISTORY_SQL),
    ("repeat_locations", ic.repeat_locations, ic.REPEAT_LOCATIONS_SQL),
    ("risk_flag_summary", ic.risk_flag_summary, ic.RISK_FLAG_SUMMARY_SQL),
    ("role_distribution", ic.role_distribution, ic.ROLE_DISTRIBUTION_SQL),
    ("unreported_persons", ic.unreported_persons, ic.UNREPORTED_PERSONS_SQL),
    ("incident_version_changes", ic.incident_version_changes, ic.INCIDENT_VERSION_CHANGES_SQL),
    ("reingested_documents", dc.reingested_documents, dc.REINGESTED_DOCUMENTS_SQL),
    ("document_shape_variants", dc.document_shape_variants, dc.DOCUMENT_SHAPE_VARIANTS_SQL),
    ("record_id_collisions", dc.record_id_collisions, dc.RECORD_ID_COLLISIONS_SQL),
    ("ingest_volume_by_hour", dc.ingest_volume_by_hour, dc.INGEST_VOLUME_BY_HOUR_SQL),
    ("latest_document_snapshot", dc.latest_document_snapshot, dc.LATEST_DOCUMENT_SNAPSHOT_SQL),
    ("orphan_leaves", dc.orphan_leaves, dc.ORPHAN_LEAVES_SQL),
    ("landing_delay_profile", ar.landing_delay_profile, ar.LANDING_DELAY_PROFILE_SQL),
    ("duplicate_payloads", ar.duplicate_payloads, ar.DUPLICATE_PAYLOADS_SQL),
    ("source_key_versions", ar.source_key_versions, ar.SOURCE_KEY_VERSIONS_SQL),
]


@pytest.mark.parametrize("name,query,sql", EXACT, ids=[e[0] for e in EXACT])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, where, name, query, sql):
    base = request.getfixturevalue(where)
    assert_same(query(spark, base), duck_with_views(base), sql)
