"""Reporting views worked out in plain Python, record by record."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa

from formshred.operators.pivot import EntitySpec
from formshred.plans.reporting import REPORTING_SPECS
from tests.helpers import duck, norm

LINKS = {"record_id": (), "scoped": ("source_table", "doc_id"), "ingest": ("ingest_ts",)}


def table_rows(con, name: str) -> list[dict]:
    found = con.execute(f"SELECT * FROM {name}")
    names = [column[0] for column in found.description]
    return [dict(zip(names, row, strict=True)) for row in found.fetchall()]


def plain_view(con, spec: EntitySpec) -> list[tuple]:
    """The view's rows, in its column order, from DuckDB's ``xml_record`` and ``xml_attribute``."""
    records, leaves = table_rows(con, "xml_record"), table_rows(con, "xml_attribute")
    scope = LINKS[spec.links]

    def link(row: dict, name: str = "record_id") -> tuple:
        return (row[name], *[row[c] for c in scope])

    greatest: dict[tuple, dict] = defaultdict(dict)
    for leaf in leaves:
        own, field = greatest[link(leaf)], leaf["field"]
        own[field] = max(own.get(field, ""), leaf["value"])
    children = defaultdict(set)
    for record in records:
        children[link(record, "parent_record_id")].add(link(record))

    names = ("doc_id",) if spec.grain == "document" else ("record_id", "doc_id", "source_table")
    sources, latest = defaultdict(set), {}
    for record in records:
        wanted = spec.source_tables is None or record["source_table"] in spec.source_tables
        if record[spec.anchor_column] == spec.anchor_value and wanted:
            own = {link(record)} if spec.scope == "self" else children[link(record)]
            found = {one for one in own if one in greatest}
            if found:
                group = tuple((c, record[c]) for c in (*spec.partition_by, *names))
                sources[group] |= found
                latest[group] = max(latest.get(group, record["ingest_ts"]), record["ingest_ts"])

    rows = []
    for group, found in sources.items():
        key = dict(group)
        values = {field: [greatest[one][field] for one in found if field in greatest[one]] for _, field in spec.pivots}
        if spec.required_field is None or values[spec.required_field]:
            row = [key[c] for c in spec.partition_by] + [key[c] for _, c in spec.keys]
            row += [max(values[field], default=None) for _, field in spec.pivots] + [key[c] for _, c in spec.trailing_keys]
            rows.append(tuple(map(norm, row + [latest[group]] * spec.latest_ingest)))
    return rows


def duck_with_views(base: str):
    """DuckDB with the stored tables and the reporting views over them."""
    con = duck(base)
    for name, spec in REPORTING_SPECS.items():
        types = [pa.timestamp("us") if column == "ingest_ts" else pa.string() for column in spec.output_columns]
        columns = list(zip(*plain_view(con, spec), strict=True)) or [()] * len(types)
        arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types, strict=True)]
        con.register(name, pa.table(arrays, names=spec.output_columns))
    return con
