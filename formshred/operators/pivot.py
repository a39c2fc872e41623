"""Declarative entity pivots over the shredded tables.

An :class:`EntitySpec` names anchor records (a tag or field equal to a
text), where their leaves come from (the anchor itself or its direct child
records), the grain of the result and the fields to pivot into columns.
:func:`pivot_sql` turns it into Spark SQL over two table placeholders,
``{xml_record}`` and ``{xml_attribute}``, so the same definition runs as a
DataFrame (``spark.sql(text, xml_record=df, ...)``) or is published as a
persistent view over catalog tables.

Every pivoted column is ``MAX(CASE WHEN field = X THEN value END)``: the
greatest value in binary string order, '' included, null when absent.
Because MAX ignores repeats, leaves are folded to one row per record id
*before* the joins. Re-ingested documents and ids reused across documents
then cost one row per id instead of multiplying join output, and a hot id
is combined map-side rather than shuffled row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ANCHOR_COLUMNS = ("tag", "field")
SCOPES = ("self", "children")
GRAINS = ("record", "document")
LINKS = ("record_id", "scoped", "ingest")


def sql_text(value: str) -> str:
    """A SQL string literal for a template, in which single braces mark table names."""
    literal = value.replace("\\", "\\\\").replace("'", "\\'")
    return "'" + literal.replace("{", "{{").replace("}", "}}") + "'"


@dataclass(frozen=True)
class EntitySpec:
    """One wide entity table, declared.

    ``keys`` are leading output columns as (output name, anchor column)
    pairs, where the anchor column is ``record_id``, ``doc_id`` or
    ``source_table`` (or ``null``, a typed null string); ``trailing_keys``
    come after the pivoted columns. ``latest_ingest`` appends ``ingest_ts``,
    the greatest ingest time of the anchors that found leaves.

    ``links='record_id'`` joins on record id alone, as published reporting
    views do; ``'scoped'`` also requires equal source table and document,
    so colliding or reused ids never mix values across documents;
    ``'ingest'`` requires equal record id and ingest time, so each ingest's
    leaves stay with that ingest's records.

    ``partition_by`` names further anchor columns (such as ``run_id``) that
    split every group; they lead the output.
    """

    anchor_column: str
    anchor_value: str
    pivots: tuple[tuple[str, str], ...]
    scope: str = "self"
    grain: str = "record"
    source_tables: tuple[str, ...] | None = None
    required_field: str | None = None
    links: str = "record_id"
    keys: tuple[tuple[str, str], ...] = ()
    trailing_keys: tuple[tuple[str, str], ...] = ()
    latest_ingest: bool = False
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.anchor_column not in ANCHOR_COLUMNS:
            raise ValueError(f"anchor_column must be one of {ANCHOR_COLUMNS}")
        if self.scope not in SCOPES:
            raise ValueError(f"scope must be one of {SCOPES}")
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")
        if self.links not in LINKS:
            raise ValueError(f"links must be one of {LINKS}")
        allowed = {"record_id", "doc_id", "source_table", "null"}
        if self.grain == "document":
            allowed = {"doc_id", "null"}
        for _, column in self.keys + self.trailing_keys:
            if column not in allowed:
                raise ValueError(f"key column {column!r} is not available at {self.grain} grain")

    @property
    def output_columns(self) -> list[str]:
        cols = list(self.partition_by) + [name for name, _ in self.keys] + [name for name, _ in self.pivots]
        cols += [name for name, _ in self.trailing_keys]
        if self.latest_ingest:
            cols.append("ingest_ts")
        return cols


def pivot_sql(spec: EntitySpec) -> str:
    """Spark SQL text for ``spec`` over ``{xml_record}`` and ``{xml_attribute}``."""
    scoped = spec.links == "scoped"
    link_cols = {
        "record_id": ["record_id"],
        "scoped": ["source_table", "doc_id", "record_id"],
        "ingest": ["record_id", "link_ts"],
    }[spec.links]
    if spec.links == "ingest" and spec.scope != "self":
        raise ValueError("ingest links are only available for scope 'self'")
    extra = "".join(f", {c}" for c in spec.partition_by)
    anchor_link = extra + (", ingest_ts AS link_ts" if spec.links == "ingest" else "")
    anchor_group = extra + (", ingest_ts" if spec.links == "ingest" else "")

    anchor_filter = [f"{spec.anchor_column} = {sql_text(spec.anchor_value)}"]
    if spec.source_tables is not None:
        tables = ", ".join(sql_text(t) for t in spec.source_tables)
        anchor_filter.append(f"source_table IN ({tables})")

    pivot_cases = [
        f"max(CASE WHEN field = {sql_text(fname)} THEN value END) AS p{i}"
        for i, (_, fname) in enumerate(spec.pivots)
    ]
    if spec.required_field is not None:
        pivot_cases.append(
            f"max(CASE WHEN field = {sql_text(spec.required_field)} THEN 1 ELSE 0 END) AS has_required"
        )
    folded = [f"p{i}" for i in range(len(spec.pivots))]
    if spec.required_field is not None:
        folded.append("has_required")

    link_select = ", ".join(c if c != "link_ts" else "ingest_ts AS link_ts" for c in link_cols)
    link_group = ", ".join(c if c != "link_ts" else "ingest_ts" for c in link_cols)
    wanted = [fname for _, fname in spec.pivots]
    if spec.required_field is not None:
        wanted.append(spec.required_field)
    wanted_list = ", ".join(sql_text(f) for f in dict.fromkeys(wanted))
    ctes = [
        "anchor AS (\n"
        f"  SELECT record_id, doc_id, source_table{anchor_link}, max(ingest_ts) AS ingest_ts\n"
        "  FROM {xml_record}\n"
        f"  WHERE {' AND '.join(anchor_filter)}\n"
        f"  GROUP BY record_id, doc_id, source_table{anchor_group}\n)",
        # Every linked id with at least one leaf, whatever its fields (hash aggregate).
        "leaf_seen AS (\n"
        f"  SELECT DISTINCT {link_select}\n"
        "  FROM {xml_attribute}\n)",
    ]
    if pivot_cases:
        # Greatest values, computed over the leaves of the pivoted fields only.
        ctes.append(
            "leaf_value AS (\n"
            f"  SELECT {link_select},\n    "
            + ",\n    ".join(pivot_cases)
            + "\n  FROM {xml_attribute}\n"
            f"  WHERE field IN ({wanted_list})\n"
            f"  GROUP BY {link_group}\n)"
        )
        seen_on = " AND ".join(f"v.{c} = s.{c}" for c in link_cols)
        ctes.append(
            "leaf AS (\n"
            f"  SELECT {', '.join('s.' + c for c in link_cols)}, "
            + ", ".join(f"v.{c}" for c in folded)
            + "\n  FROM leaf_seen s\n"
            f"  LEFT JOIN leaf_value v ON {seen_on}\n)"
        )
    else:
        ctes.append(f"leaf AS (SELECT {', '.join(link_cols)} FROM leaf_seen)")
    if not pivot_cases:
        folded = []

    if spec.scope == "children":
        semi_on = ["r.parent_record_id = a.record_id"]
        child_cols = ["r.parent_record_id AS parent_id", "r.record_id"]
        reach_keys = ["c.parent_id"]
        leaf_on = ["l.record_id = c.record_id"]
        if scoped:
            semi_on += ["r.source_table = a.source_table", "r.doc_id = a.doc_id"]
            child_cols = ["r.source_table", "r.doc_id"] + child_cols
            reach_keys = ["c.source_table", "c.doc_id"] + reach_keys
            leaf_on += ["l.source_table = c.source_table", "l.doc_id = c.doc_id"]
        reach_select = [k for k in reach_keys[:-1]] + ["c.parent_id AS record_id"]
        reach_select += [f"max(l.{c}) AS {c}" for c in folded]
        if not folded:
            reach_select.append("count(*) AS leaves")
        ctes.append(
            "child AS (\n"
            f"  SELECT DISTINCT {', '.join(child_cols)}\n"
            "  FROM {xml_record} r\n"
            f"  LEFT SEMI JOIN anchor a ON {' AND '.join(semi_on)}\n)"
        )
        ctes.append(
            "reach AS (\n"
            f"  SELECT {', '.join(reach_select)}\n"
            "  FROM child c\n"
            f"  JOIN leaf l ON {' AND '.join(leaf_on)}\n"
            f"  GROUP BY {', '.join(reach_keys)}\n)"
        )
        reach = "reach"
    else:
        reach = "leaf"

    join_on = [f"x.{c} = a.{c}" for c in link_cols]
    if spec.grain == "record":
        group_by = ["a.record_id", "a.doc_id", "a.source_table"]
    else:
        group_by = ["a.doc_id"]
    group_by = [f"a.{c}" for c in spec.partition_by] + group_by

    def key_expr(name: str, column: str) -> str:
        if column == "null":
            return f"CAST(NULL AS STRING) AS {name}"
        return f"a.{column} AS {name}"

    select = [f"a.{c}" for c in spec.partition_by]
    select += [key_expr(n, c) for n, c in spec.keys]
    select += [f"max(x.p{i}) AS {name}" for i, (name, _) in enumerate(spec.pivots)]
    select += [key_expr(n, c) for n, c in spec.trailing_keys]
    if spec.latest_ingest:
        select.append("max(a.ingest_ts) AS ingest_ts")

    text = "WITH " + ",\n".join(ctes) + "\n"
    text += f"SELECT {', '.join(select)}\n"
    text += f"FROM anchor a\nJOIN {reach} x ON {' AND '.join(join_on)}\n"
    text += f"GROUP BY {', '.join(group_by)}"
    if spec.required_field is not None:
        text += "\nHAVING max(x.has_required) = 1"
    return text


def entity_pivot(
    spark: SparkSession, spec: EntitySpec, records: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Run ``spec`` over record and attribute frames."""
    return spark.sql(pivot_sql(spec), xml_record=records, xml_attribute=attributes)
