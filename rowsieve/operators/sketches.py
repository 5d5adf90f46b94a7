"""Single-pass estimates from mergeable sketches, with shuffle size independent of row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.frames import quote

# 2^14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a sketch for `hll_sketch_estimate` and `hll_union_agg`."""
    # Hash the values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Find each field's non-null values estimated to occur in at least `min_share` of all rows.

    Returns `field`, `value` and `approx_rows`, whose error is at most `tolerance` times the row
    count. Values within that margin of the threshold may or may not be included. All fields must
    have the same type.
    """
    # A frequent-items sketch that tracks m values has an error of at most 3.5 / m of the row count.
    max_items_tracked = math.ceil(3.5 / tolerance)
    top_k = min(max_items_tracked, math.ceil(1 / min_share) + 1)
    merge_sql = f"approx_top_k_combine(sketch, {max_items_tracked})"
    sketches = [
        F.struct(
            F.lit(field).alias("field"),
            F.expr(
                f"approx_top_k_accumulate({quote(field)}, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("n_rows"),
        )
        for field in fields
    ]
    return (
        df.groupBy((F.spark_partition_id() % _MERGE_GROUPS).alias("_group"))
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .groupBy("field")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_estimate({merge_sql}, {top_k}) AS top"),
        )
        .select("field", "n_rows", F.inline("top").alias("value", "approx_rows"))
        .filter(
            F.col("value").isNotNull()
            & (F.col("approx_rows") >= F.col("n_rows") * min_share)
        )
        .drop("n_rows")
    )
