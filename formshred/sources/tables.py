"""Stored tables: one table per name under a base folder, or in a schema of the catalog.

A table named ``NAME`` lies at ``{base}/{NAME}.parquet``, which may be a
single file or a folder of partitioned files written by this library. With
the base ``catalog:SCHEMA`` it is the catalog's table ``SCHEMA.NAME``, in
whatever format that has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formshred.schemas import STORED_SCHEMAS, TABLE_SCHEMAS


CATALOG = "catalog:"


def catalog_name(base: str, name: str) -> str:
    """The quoted name of a table whose base is a schema of the catalog."""
    return f"`{base.removeprefix(CATALOG)}`.`{name}`"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base: str, name: str, stored: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema and in its declared column order.

    Partitioned folders put partition columns last, so columns are selected
    by name after the read. ``stored=True`` keeps the extra columns this
    library writes (the attribute table's ``run_id``). ``fmt`` is the file
    format of a table in a folder.
    """
    schema = STORED_SCHEMAS.get(name, TABLE_SCHEMAS[name])
    if base.startswith(CATALOG):
        df = spark.table(catalog_name(base, name))
    else:
        df = spark.read.schema(schema).format(fmt).load(table_path(base, name))
    wanted = (schema if stored else TABLE_SCHEMAS[name]).fieldNames()
    return df.select(*wanted)
