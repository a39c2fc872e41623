"""Landed XML files, either as a table of file contents or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formshred.sources.tables import read_table

XML_SUFFIX = ".xml"


def base_name(path_col: str = "file_path"):
    """Text after the last '/' of a path."""
    return F.element_at(F.split(F.col(path_col), "/"), -1)


def select_xml_files(files: DataFrame, source_table: str) -> DataFrame:
    """Keep files whose base name ends in ``.xml`` (case-sensitive).

    The key is the base name exactly as written in the path; empty files and
    names starting with '_' or holding spaces are kept.
    """
    name = base_name("file_path")
    return files.where(name.endswith(XML_SUFFIX)).select(
        F.lit(source_table).alias("source_table"),
        F.col("file_path"),
        F.col("modified_utc"),
        name.alias("source_record_key"),
        F.col("content").alias("payload_bytes"),
    )


def scan_xml_files(spark: SparkSession, base: str, source_table: str = "forms_va") -> DataFrame:
    """Read the ``xml_files`` table and keep the ``.xml`` files as payloads."""
    return select_xml_files(read_table(spark, base, "xml_files"), source_table)


def scan_xml_directory(spark: SparkSession, folder: str, source_table: str = "forms_va") -> DataFrame:
    """Read ``*.xml`` files under a folder with Spark's binary file source.

    Spark's file listing skips names starting with '_' or '.', and zero-length
    files; use a files table (:func:`scan_xml_files`) where those matter.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*" + XML_SUFFIX)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_utc"),
            F.col("length").alias("size_bytes"),
            F.col("content"),
        )
    )
    return select_xml_files(files, source_table)
