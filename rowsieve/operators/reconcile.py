"""Compare two tables as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.frames import union_all


def compare_row_counts(
    input_df: DataFrame, output_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct row of `columns` with `n_input` and `n_output`. Nulls compare equal.

    Uses a single aggregation over both tables, so duplicates are counted before the shuffle.
    """
    tagged_df = union_all(
        [
            input_df.select(*columns, F.lit(True).alias("_given")),
            output_df.select(*columns, F.lit(False).alias("_given")),
        ]
    )
    return tagged_df.groupBy(*columns).agg(
        F.expr("count_if(_given) AS n_input"),
        F.expr("count_if(NOT _given) AS n_output"),
    )


def reconcile(
    input_df: DataFrame, output_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows with mismatched counts, with `problem` set to lost, unexpected or doubled."""
    mismatch_type = (
        F.when(F.col("n_output") < F.col("n_input"), "lost")
        .when(F.col("n_input") == 0, "unexpected")
        .otherwise("doubled")
    )
    counts_df = compare_row_counts(input_df, output_df, columns)
    return counts_df.filter("n_input <> n_output").withColumn("problem", mismatch_type)
