"""Consume a topic and upsert the latest record for each key into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import StreamingQuery

from rowsieve.sources.messages import decode_values
from rowsieve.stores.keyed import KeyedTable
from rowsieve.streaming.runner import StreamSettings

_ENVELOPE_FIELDS = [
    StructField("msg_key", StringType()),
    StructField("msg_offset", LongType()),
    StructField("partition_no", IntegerType()),
    StructField("deleted", BooleanType()),
]


class LatestRecords:
    """Maintains the latest record per `msg_key`, ordered by `msg_offset`, then `partition_no`.

    A null `msg_value` deletes its key. Messages without a key, and values that do not match
    `schema`, are ignored. Deletes are stored as tombstones, so the result does not depend on
    message arrival order, and replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.schema = schema
        table_schema = StructType([*_ENVELOPE_FIELDS, *schema])
        self.table = KeyedTable(
            spark,
            root,
            table_schema,
            ["msg_key"],
            ["msg_offset", "partition_no"],
            snapshot_every=10,
        )

    def start(
        self, messages_df: DataFrame, stream_settings: StreamSettings
    ) -> StreamingQuery:
        changes_df = (
            decode_values(
                messages_df.filter("msg_key IS NOT NULL"), "msg_value", self.schema
            )
            .filter("well_formed OR msg_value IS NULL")
            .selectExpr("*", "msg_value IS NULL AS deleted")
            .select(self.table.schema.names)
        )
        return stream_settings.for_each_batch(
            changes_df, "latest", lambda df, _: self.table.merge(df)
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("NOT deleted").drop("deleted")
