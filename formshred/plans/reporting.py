"""Reporting views: wide incident, person, location and risk tables.

Each view is an :class:`~formshred.operators.pivot.EntitySpec`; adding a
reported field is one more (column, field) pair. Links use record id alone,
exactly as the published reporting layer does; :func:`person_details_scoped`
is the variant whose links stay inside one document and source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formshred.operators.pivot import EntitySpec, entity_pivot as run_spec
from formshred.sources import stored

INCIDENT_FIELDS = (
    ("incident_date", "IncidentDate"),
    ("storm_urn", "StormURN"),
    ("force", "IncidentForce"),
)

VA_INCIDENT = EntitySpec(
    anchor_column="tag",
    anchor_value="CompoundRecord",
    source_tables=("forms_va",),
    scope="self",
    grain="document",
    required_field="IncidentDate",
    keys=(("incident_id", "doc_id"),),
    pivots=INCIDENT_FIELDS
    + (("primary_officer_flag", "PrimaryOfficer"), ("entered_by", "EnteredBy")),
    latest_ingest=True,
)

VC_INCIDENT = EntitySpec(
    anchor_column="tag",
    anchor_value="CompoundRecord",
    source_tables=("forms_vc",),
    scope="self",
    grain="document",
    required_field="IncidentDate",
    keys=(("incident_id", "doc_id"),),
    pivots=INCIDENT_FIELDS,
    latest_ingest=True,
)

# Incidents of both variants in one pass, each grouped within its own source
# table; per table, identical to that variant's incident view.
BOTH_INCIDENTS = EntitySpec(
    anchor_column="tag",
    anchor_value="CompoundRecord",
    source_tables=("forms_va", "forms_vc"),
    scope="self",
    grain="document",
    required_field="IncidentDate",
    keys=(("incident_id", "doc_id"),),
    pivots=INCIDENT_FIELDS,
    latest_ingest=True,
    partition_by=("source_table",),
)

PERSON_FIELDS = (
    ("person_id", "ConnectPersonGroupRef"),
    ("forename", "Forename"),
    ("surname", "Surname"),
    ("date_of_birth", "DateOfBirth"),
    ("sex", "Sex"),
)

VA_PERSON = EntitySpec(
    anchor_column="field",
    anchor_value="Person",
    source_tables=("forms_va",),
    scope="children",
    grain="record",
    keys=(("person_record_id", "record_id"), ("incident_id", "doc_id")),
    pivots=PERSON_FIELDS
    + (
        ("ethnicity", "SelfDefinedEthnicity"),
        ("occupation", "Occupation"),
        ("nationality", "Nationality"),
    ),
)

VC_PERSON = EntitySpec(
    anchor_column="field",
    anchor_value="Person",
    source_tables=("forms_vc",),
    scope="children",
    grain="record",
    keys=(("person_record_id", "record_id"), ("incident_id", "doc_id")),
    pivots=PERSON_FIELDS,
)

PERSON_ROLE = EntitySpec(
    anchor_column="field",
    anchor_value="Person",
    scope="children",
    grain="record",
    keys=(("incident_id", "doc_id"),),
    pivots=(("person_id", "ConnectPersonGroupRef"), ("role", "Involvement")),
    trailing_keys=(("source_table", "source_table"),),
)

INCIDENT_LOCATION = EntitySpec(
    anchor_column="field",
    anchor_value="Location",
    scope="self",
    grain="record",
    keys=(("location_record_id", "record_id"), ("incident_id", "doc_id")),
    pivots=(
        ("postcode", "Postcode"),
        ("premises_no", "PremisesNumber"),
        ("address_line1", "AddressLine1"),
        ("town", "Town"),
        ("dwelling_type", "DwellingType"),
    ),
    trailing_keys=(("source_table", "source_table"),),
)

RISK_ASSESSMENT = EntitySpec(
    anchor_column="field",
    anchor_value="VAQuestions",
    scope="self",
    grain="record",
    keys=(("incident_id", "doc_id"),),
    pivots=(
        ("self_harm", "SelfHarm"),
        ("socially_isolated", "SociallyIsolated"),
        ("harm_type", "TypeOfHarm"),
        ("vulnerability_flag", "MoreVulnerable"),
    ),
    trailing_keys=(("source_table", "source_table"),),
)

PERSON_DETAILS_SCOPED = EntitySpec(
    anchor_column="field",
    anchor_value="Person",
    scope="children",
    grain="record",
    links="scoped",
    keys=(
        ("source_table", "source_table"),
        ("incident_id", "doc_id"),
        ("person_record_id", "record_id"),
    ),
    pivots=PERSON_FIELDS + (("role", "Involvement"),),
)

# A small location spec showing the generic pivot: two columns at record grain.
LOCATION_EXAMPLE = EntitySpec(
    anchor_column="field",
    anchor_value="Location",
    scope="self",
    grain="record",
    keys=(
        ("incident_id", "doc_id"),
        ("entity_record_id", "record_id"),
        ("source_table", "source_table"),
    ),
    pivots=(("postcode", "Postcode"), ("town", "Town")),
)

# The published reporting views, by name.
REPORTING_SPECS: dict[str, EntitySpec] = {
    "va_incident": VA_INCIDENT,
    "vc_incident": VC_INCIDENT,
    "va_person": VA_PERSON,
    "vc_person": VC_PERSON,
    "person_role": PERSON_ROLE,
    "incident_location": INCIDENT_LOCATION,
    "risk_assessment": RISK_ASSESSMENT,
}


def _run(spark: SparkSession, base: str, spec: EntitySpec) -> DataFrame:
    return run_spec(spark, spec, stored.records(spark, base), stored.attributes(spark, base))


def va_incident(spark: SparkSession, base: str) -> DataFrame:
    """One row per variant A document with an incident date leaf on any CompoundRecord."""
    return _run(spark, base, VA_INCIDENT)


def vc_incident(spark: SparkSession, base: str) -> DataFrame:
    """One row per variant C document with an incident date leaf on any CompoundRecord."""
    return _run(spark, base, VC_INCIDENT)


def va_person(spark: SparkSession, base: str) -> DataFrame:
    """Variant A person records with details read from their direct child records."""
    return _run(spark, base, VA_PERSON)


def vc_person(spark: SparkSession, base: str) -> DataFrame:
    """Variant C person records with details read from their direct child records."""
    return _run(spark, base, VC_PERSON)


def person_role(spark: SparkSession, base: str) -> DataFrame:
    """The involvement of each person record, both variants (a multiset)."""
    return _run(spark, base, PERSON_ROLE)


def incident_location(spark: SparkSession, base: str) -> DataFrame:
    """One row per location record with its address fields."""
    return _run(spark, base, INCIDENT_LOCATION)


def risk_assessment(spark: SparkSession, base: str) -> DataFrame:
    """One row per vulnerability question block (a multiset)."""
    return _run(spark, base, RISK_ASSESSMENT)


def person_details_scoped(spark: SparkSession, base: str) -> DataFrame:
    """People of both variants, with every link kept inside its own document and table."""
    return _run(spark, base, PERSON_DETAILS_SCOPED)


def entity_pivot(spark: SparkSession, base: str, spec: EntitySpec = LOCATION_EXAMPLE) -> DataFrame:
    """Run any entity spec over the stored tables (default: a two-column location table)."""
    return _run(spark, base, spec)

