"""Helpers for normalizing operator input and joining on ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.frames import quote
from rowsieve.operators.skew import fits_broadcast, estimate_table_bytes


def select_text_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` and `text` as UTF-8 bytes. Null ids are dropped; null text becomes empty."""
    text = (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), text, *extra_cols
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the largest `order_by` for each key.

    Ids are normally unique, so this checks the id column first and avoids shuffling full rows
    when there are no duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("n_rows")).filter("n_rows > 1").isEmpty():
        return df
    row = F.struct(*map(quote, df.columns))
    max_row = F.max_by(row, F.struct(order_by, F.to_json(row))).alias("row")
    return df.groupBy(F.col(key).alias("id")).agg(max_row).select("row.*")


def join_materialized(
    df: DataFrame, materialized_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table on a non-skewed key, broadcasting it if it is small enough."""
    can_broadcast = fits_broadcast(estimate_table_bytes(materialized_df))
    return df.join(
        (
            F.broadcast(materialized_df)
            if can_broadcast
            else materialized_df.hint("merge")
        ),
        key,
        how,
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a decimal string, modulo `n_folds`, is `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
