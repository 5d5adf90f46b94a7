"""Match a topic's tombstones to stored rows and determine when each row was deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from rowsieve.operators.sequence import min_at_or_after
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace


def filter_tombstones(messages_df: DataFrame) -> DataFrame:
    """Return the tombstones: messages with a null value and a non-null, non-empty key."""
    return messages_df.filter("msg_value IS NULL AND msg_key != ''").drop("msg_value")


def with_deletion_time(
    df: DataFrame,
    tombstones_df: DataFrame,
    output_column: str,
    *,
    key: str,
    row_order: Sequence[Column],
    deletion_order: Sequence[Column],
    bucket_size: int,
) -> DataFrame:
    """Add `output_column`: the earliest `sent_at` of the `key`'s tombstones at or after each row.

    Both orderings are lists of integer columns, and `bucket_size` is a range of the first column.
    Only distinct keys and positions are sorted. `df` is not shuffled if few of its rows match.
    """
    order_columns = [f"_order_{i}" for i in range(len(row_order))]
    positioned_df = df.withColumns(dict(zip(order_columns, row_order, strict=True)))
    deletions_df = tombstones_df.select("msg_key", *deletion_order, "sent_at").toDF(
        key, *order_columns, output_column
    )
    matched_df = min_at_or_after(
        positioned_df.select(key, *order_columns),
        deletions_df,
        key,
        order_columns,
        output_column,
        bucket_size,
    )
    lookup_df = Workspace(df.sparkSession, "deletions").save(matched_df, "reached")
    return lookup_join(positioned_df, lookup_df, [key, *order_columns]).drop(
        *order_columns
    )
