"""Form payload tables: one XML document per row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formshred.schemas import SOURCE_TABLES
from formshred.sources.tables import read_table


# How a payload column holds its document.
ENCODINGS = ("plain", "base64", "escaped")

# The five predefined XML entities and their characters; '&amp;' is undone
# last so that an escaped entity such as '&amp;lt;' becomes '&lt;', not '<'.
XML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))


# One of ENCODINGS, or a function from the payload column to the document's bytes.
Decoder = str | Callable[[Column], Column]


def payload_bytes(column: Column | str, dtype: T.DataType, encoding: Decoder = "plain") -> Column:
    """The bytes handed to the parser.

    ``plain``: binary payloads are used as they are and text payloads are
    encoded as UTF-8, whatever encoding their XML declaration names.
    ``base64``: the payload (as text) is base64 and is decoded, white space
    aside; text that is not valid base64 gives null, which is quarantined. ``escaped``: the
    document's markup was XML-escaped as text; the five predefined entities
    are undone before encoding as UTF-8. A function is given the column and
    returns the bytes, for any other encoding.
    """
    if callable(encoding):
        return encoding(F.col(column) if isinstance(column, str) else column)
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}")
    col = F.col(column) if isinstance(column, str) else column
    if encoding == "plain":
        if isinstance(dtype, T.BinaryType):
            return col
        return col.cast("string").cast("binary")
    text = col.cast("string")
    if encoding == "base64":
        return F.try_to_binary(F.regexp_replace(text, r"\s+", ""), F.lit("base64"))
    for entity, char in XML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text.cast("binary")


def scan_payload_tables(
    spark: SparkSession,
    base: str,
    tables: Sequence[str] = SOURCE_TABLES,
    encoding: Decoder = "plain",
) -> DataFrame:
    """Union every source table into one frame of payloads.

    Columns: ``source_table``, ``export_seq``, ``source_record_key``,
    ``payload_bytes``, ``form_version``, ``exported_utc``, ``landed_utc``.
    Every row is kept, repeats included.
    """
    frames = []
    for name in tables:
        df = read_table(spark, base, name)
        frames.append(
            df.select(
                F.lit(name).alias("source_table"),
                F.col("export_seq"),
                F.col("source_record_key").cast("string").alias("source_record_key"),
                payload_bytes("payload", df.schema["payload"].dataType, encoding).alias("payload_bytes"),
                F.col("form_version"),
                F.col("exported_utc"),
                F.col("landed_utc"),
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
