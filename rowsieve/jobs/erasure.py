"""Propagate the topic's tombstones to the stores that still hold the deleted people's records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.frames import run_in_parallel, union_all
from rowsieve.functions.time import to_micros
from rowsieve.jobs import people
from rowsieve.operators.tombstones import filter_tombstones, with_deletion_time
from rowsieve.storage import Workspace
from rowsieve.stores.erasable import ERASED_AT, ErasableTable

_OFFSETS_PER_BUCKET = 1 << 16
_TIME_PER_BUCKET = timedelta(minutes=10)


def erase_deleted_people(discards: ErasableTable, topic: ErasableTable) -> list[int]:
    """Apply the topic's tombstones to both stores and return the erased row count for each.

    A tombstone erases rejects with the same key at or before its timestamp, and messages with the
    same key before its offset. Tombstones are retained, so the operation is idempotent.
    """
    tombstones_df = Workspace(topic.spark, "tombstones").save(
        filter_tombstones(topic.rows()), "tombstones"
    )
    order_cols = [F.col("msg_offset"), F.col("partition_no")]

    def mark_discards(df: DataFrame) -> DataFrame:
        return with_deletion_time(
            df,
            tombstones_df,
            ERASED_AT,
            key="name",
            row_order=[F.unix_micros("run_at")],
            deletion_order=[F.unix_micros("sent_at")],
            bucket_size=to_micros(_TIME_PER_BUCKET),
        )

    def mark_messages(df: DataFrame) -> DataFrame:
        return with_deletion_time(
            df,
            tombstones_df,
            ERASED_AT,
            key="msg_key",
            row_order=[F.when(F.isnotnull("msg_value"), col) for col in order_cols],
            deletion_order=order_cols,
            bucket_size=_OFFSETS_PER_BUCKET,
        )

    erase_args = [(discards, mark_discards), (topic, mark_messages)]
    return run_in_parallel(topic.spark, ErasableTable.erase, erase_args)


def person_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted people from copies of the reject archive and the topic, recording receipts.

    Returns the remaining rows as `kept` and the anonymized erasure receipts as `erased`.
    """
    workspace = Workspace(spark, "person-erasure")

    def copy_table(table_name: str, *id_cols: str) -> ErasableTable:
        source_df = people.read(spark, data_dir, table_name)
        table_copy = ErasableTable(
            spark, workspace.path(table_name), source_df.schema, id_cols
        )
        table_copy.append(source_df)
        return table_copy

    table_specs = [
        ("past_discards", "discard_id"),
        ("topic_messages", "msg_offset", "partition_no"),
    ]
    discards, topic = run_in_parallel(spark, copy_table, table_specs)
    erase_deleted_people(discards, topic)
    column_mapping = {
        "discard_id": "record_id",
        "msg_offset": "record_id",
        "msg_key": "name",
    }
    return union_all(
        df.withColumnsRenamed(column_mapping).selectExpr(
            "*", f"'{store}' store", f"'{outcome}' outcome"
        )
        for store, table in {"discards": discards, "topic": topic}.items()
        for outcome, df in {"kept": table.rows(), "erased": table.receipts()}.items()
    ).select("store", "record_id", "partition_no", "outcome", "name", ERASED_AT)
