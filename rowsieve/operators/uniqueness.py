"""Find rows with duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.skew import SALT_COLUMN, with_salt


def find_key_conflicts(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return the rows that share their key with a row of smaller `row_id`, which must be unique.

    Adds `kept_id`, the smallest id for the key, and `n_sharing`, the row count for the key.
    The aggregation and join are salted, so a skewed key is not processed by a single task.
    """
    salted_df = with_salt(df, row_id)
    key_window = Window.partitionBy(key)
    duplicate_keys_df = (
        salted_df.groupBy(key, SALT_COLUMN)
        .agg(F.min(row_id).alias("kept_id"), F.count("*").alias("n_sharing"))
        .withColumns(
            {
                "kept_id": F.min("kept_id").over(key_window),
                "n_sharing": F.sum("n_sharing").over(key_window),
            }
        )
        .filter("n_sharing > 1")
    )
    return (
        salted_df.join(duplicate_keys_df, [key, SALT_COLUMN])
        .filter(F.col(row_id) != F.col("kept_id"))
        .drop(SALT_COLUMN)
    )
