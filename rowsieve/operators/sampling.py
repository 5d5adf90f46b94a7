"""Reproducible random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows from each stratum without replacement, adding `stratum_rows`.

    Rows are ranked by a hash of their unique id, so the sample does not depend on partitioning.
    Spark applies the rank limit within each task before the shuffle, so a large stratum sends only
    `size` rows per task to its reducer. For a size above 1000, this optimization requires raising
    `spark.sql.optimizer.windowGroupLimitThreshold` in the session.
    """
    stratum = F.struct(*strata).alias("_stratum")
    hash_window = Window.partitionBy(*strata).orderBy(
        F.xxhash64(id_col, F.lit(seed)), id_col
    )
    sampled_df = df.withColumn("_lot", F.row_number().over(hash_window)).filter(
        F.col("_lot") <= size
    )
    sizes_df = df.groupBy(stratum).agg(F.count("*").alias("stratum_rows"))
    return (
        sampled_df.select("*", stratum)
        .join(sizes_df, "_stratum")
        .drop("_lot", "_stratum")
    )
