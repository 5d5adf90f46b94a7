"""A quality gate that quarantines entire faulty batches instead of filtering individual rows."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.skew import lookup_join, estimate_table_bytes
from rowsieve.operators.validate import Verdict
from rowsieve.storage import Workspace


class GateResult(NamedTuple):
    """One row per batch in `decisions`, and the input rows split into `released` and `held`."""

    decisions: DataFrame
    released: DataFrame
    held: DataFrame


def gate_batches(
    df: DataFrame,
    verdict: Verdict,
    batch_col: str,
    max_reject_share: Fraction,
    workspace: Workspace,
) -> GateResult:
    """Quarantine each batch whose fraction of rejected rows exceeds `max_reject_share`.

    Computing the decisions shuffles only counts. Rows are then joined against just the held batch
    keys, which are broadcast if their estimated size is small enough.
    """
    exceeds_threshold = (
        F.col("n_rejected") * max_reject_share.denominator
        > F.col("n_rows") * max_reject_share.numerator
    )
    decisions_df = workspace.save(
        df.groupBy(batch_col)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(verdict.rejected).alias("n_rejected"),
        )
        .withColumn(
            "decision", F.when(exceeds_threshold, "held").otherwise("released")
        ),
        "decisions",
    )
    held_keys_df = decisions_df.filter("decision = 'held'").select(batch_col)
    held_bytes = estimate_table_bytes(held_keys_df)

    def join_held(how: str) -> DataFrame:
        return lookup_join(df, held_keys_df, [batch_col], how, held_bytes).select(
            df.columns
        )

    return GateResult(
        decisions_df, released=join_held("left_anti"), held=join_held("left_semi")
    )
