"""Decode JSON message values from arbitrary producers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.frames import with_column_evaluated_once
from rowsieve.functions import json_values


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert batch or streaming Kafka source records to messages with string keys and values."""
    return kafka_df.selectExpr(
        "offset AS msg_offset",
        "partition AS partition_no",
        "timestamp AS sent_at",
        "make_valid_utf8(CAST(key AS STRING)) AS msg_key",
        "make_valid_utf8(CAST(value AS STRING)) AS msg_value",
    )


def decode_values(
    messages_df: DataFrame,
    value_col: str,
    schema: StructType,
    lenient: StructType | None = None,
) -> DataFrame:
    """Add `well_formed` and one column per field of `schema` and `lenient`.

    A value is well formed if it is exactly one JSON object whose `schema` fields are absent, null
    or of their declared type. Otherwise all its fields are null. A type mismatch in a `lenient`
    field sets that field to null without marking the message as malformed.
    """
    full_schema = StructType([*schema, *(lenient or [])])
    record = F.col("_record")
    well_formed = F.col("well_formed")
    parsed_df = json_values.with_parsed_json(messages_df, "_document", value_col)
    parsed_df = with_column_evaluated_once(
        parsed_df,
        "_record",
        json_values.cast_document(
            F.col("_document"), json_values.to_variant_schema(full_schema)
        ),
    )
    parsed_df = with_column_evaluated_once(
        parsed_df,
        "well_formed",
        record.isNotNull() & ~json_values.has_type_mismatch(record, schema),
    )
    decoded = {
        f.name: json_values.convert_variant(record[f.name], f.dataType) for f in schema
    }
    decoded |= {
        f.name: json_values.strict_cast(record[f.name], f.dataType)
        for f in lenient or []
    }
    return parsed_df.withColumns(
        {name: F.when(well_formed, column) for name, column in decoded.items()}
    ).drop("_document", "_record")
