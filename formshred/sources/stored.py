"""Shorthand readers for the stored shredded tables under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formshred.sources.tables import read_table


def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "xml_record")


def attributes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "xml_attribute")


def parse_errors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "xml_parse_error")


def known_structure(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "known_structure")
