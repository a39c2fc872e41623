"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "forms_va",
    "forms_vc",
    "xml_files",
    "xml_record",
    "xml_attribute",
    "xml_parse_error",
    "known_structure",
    "orders",
    "customer",
    "nation",
    "lineitem",
)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is not None, str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=sort_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(norm(v) for v in row) for row in cur.fetchall()]
    return cols, sorted(rows, key=sort_key)


def assert_same(df, con, sql: str, check_columns: bool = True) -> int:
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    if got != expected:
        gs, es = set(got), set(expected)
        only_got = [r for r in got if r not in es][:5]
        only_exp = [r for r in expected if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nonly spark: {only_got}\nonly duckdb: {only_exp}"
        )
    return len(got)
