"""Approximate aggregations for planning metrics where exact results are not worth the cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.functions.time import seconds_between, utc_day
from rowsieve.jobs import people
from rowsieve.operators.sketches import distinct_sketch, find_heavy_hitters

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accepted and rejected names, per day and overall.

    Overall totals have a null `day` and merge the daily HLL sketches, so events are scanned once.
    """
    events_df = people.read(spark, data_dir, "person_events")
    branch = people.person_verdict(events_df).branch
    daily_df = events_df.groupBy(
        utc_day("received_at").alias("day"), branch.alias("branch")
    ).agg(F.count("*").alias("n_rows"), distinct_sketch(F.col("name")).alias("names"))
    return daily_df.groupingSets([("day", "branch"), ("branch",)], "day", "branch").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("approx_names"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 event delay in seconds for each arrival day."""
    delay = seconds_between("event_ts", "received_at")
    quantiles = F.percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        people.read(spark, data_dir, "person_events")
        .filter("event_ts IS NOT NULL")
        .groupBy(utc_day("received_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, hot_share: float = 0.01
) -> DataFrame:
    """Find names and offices frequent enough among accepted events to cause partition skew.

    Reports every value in at least `hot_share` of the rows, and none below half that share. The
    threshold is the midpoint of those bounds, with a count error well within the margin to either.
    """
    events_df = people.read(spark, data_dir, "person_events")
    accepted_df = events_df.filter(people.person_verdict(events_df).accepted)
    return find_heavy_hitters(
        accepted_df, ["name", "office"], 0.75 * hot_share, 0.1 * hot_share
    )
