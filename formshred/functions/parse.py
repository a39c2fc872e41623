"""The one Python step: parse form payloads into rows of nodes."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from formshred.functions import xmlwalk

# Shipped by value so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(xmlwalk)

# Marked non-deterministic so that the optimizer never copies the call into
# a filter and parses every document twice.
_count = F.arrow_udf(xmlwalk.count_nodes, from_arrow_type(xmlwalk.COUNTS_TYPE)).asNondeterministic()


def parse_documents(
    payloads: DataFrame,
    containers: frozenset[str] = xmlwalk.CONTAINER_TAGS,
    leaves: frozenset[str] = xmlwalk.LEAF_TAGS,
) -> DataFrame:
    """One row per record or leaf of each payload, or one with an ``error_message``.

    ``payloads`` has ``source_table``, ``source_record_key``, ``content_hash``
    and ``payload_bytes``; all but the last are kept. A record node carries its
    own and its parent's record id; a leaf carries its owning record's id. A
    null payload or one that fails to parse gives no document id and no nodes.
    ``containers`` and ``leaves`` are the tags of records and of field values.
    """
    parse = partial(xmlwalk.shred_batches, containers=frozenset(containers), leaves=frozenset(leaves))
    needed = payloads.select(
        F.col("source_table").cast("string"), F.col("source_record_key").cast("string"), "content_hash", "payload_bytes"
    )
    return needed.mapInArrow(parse, from_arrow_schema(xmlwalk.FLAT_SCHEMA))


def document_counts(payload: Column, key: Column) -> Column:
    """``(binary, key) -> struct<doc_id, record_count, attribute_count>``; a null id if it can't be parsed."""
    return _count(payload, key.cast("string"))
