"""Data quality reports: profiling, validation failures and the impact of rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.functions.text import normalize_code
from rowsieve.functions.time import utc_day, utc_hour
from rowsieve.jobs import people
from rowsieve.operators.profile import (
    completeness,
    count_failure_combinations,
    propose_checks,
)
from rowsieve.operators.validate import Verdict

PROPOSED_CHECKS = (
    ("name", "notEmpty"),
    ("office", "notNull"),
    ("age", "notNull"),
    ("event_ts", "notNull"),
)


def _count_rejects(events: DataFrame, *group_cols) -> DataFrame:
    is_rejected = people.person_verdict(events).rejected
    return events.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), F.count_if(is_rejected).alias("n_rejected")
    )


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day and check, the events that fail the check and those that fail no other."""
    events = people.read(spark, data_dir, "person_events")
    verdict = people.person_verdict(events)
    is_single_failure = verdict.n_failed == 1
    check_metrics = [
        F.struct(
            F.lit(check.field).alias("field"),
            F.lit(check.rule).alias("validation"),
            F.count("*").alias("n_rows"),
            F.count_if(is_failed).alias("n_failed"),
            F.count_if(is_failed & is_single_failure).alias("n_only"),
        )
        for check, is_failed in zip(verdict.checks, verdict.fails)
    ]
    return (
        events.groupBy(utc_day("received_at").alias("day"))
        .agg(F.array(*check_metrics).alias("checks"))
        .select("day", F.inline("checks"))
        .withColumn("fail_rate", F.expr("n_failed / n_rows"))
    )


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which profile checks fail together and how many rejects would pass without them."""
    checks = [
        ("name", "notEmpty"),
        ("office", "notEmpty"),
        ("age", "notNull"),
        ("email", "notEmpty"),
        ("address.city", "notEmpty"),
        ("hired_on", "notNull"),
    ]
    profiles = people.read(spark, data_dir, "person_profiles")
    return count_failure_combinations(profiles, Verdict(profiles.schema, checks))


def office_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate per office, per region and overall. Unknown offices form one group.

    Events are pre-aggregated by office code, so high-volume offices do not skew the join.
    """
    events = people.read(spark, data_dir, "person_events")
    counts_by_code = _count_rejects(events, F.col("office").alias("code"))
    offices = people.read(spark, data_dir, "offices").select("office", "region")
    level = F.lit(["office", "region", None, "all"])[F.grouping_id().cast("int")]
    return (
        counts_by_code.join(offices, F.col("code") == F.col("office"), "left")
        .rollup("region", "office")
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in ("n_rows", "n_rejected")),
        )
        .filter("n_rows > 0")
        .select("level", "region", "office", "n_rows", "n_rejected")
        .withColumn("reject_rate", F.expr("n_rejected / n_rows"))
    )


def unknown_office_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List event office codes that are missing from the `offices` table, for its owner to review.

    `probably_meant` is the known code that matches after normalization. Codes with no match are
    either offices missing from the table or invalid values.
    """
    offices = people.read(spark, data_dir, "offices").select("office")
    day = utc_day("received_at")
    unmatched_df = (
        people.read(spark, data_dir, "person_events")
        .filter("office <> ''")
        .groupBy("office")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .join(offices, "office", "left_anti")
    )
    candidates = offices.toDF("probably_meant")
    return unmatched_df.join(
        candidates, normalize_code("office") == F.col("probably_meant"), "left"
    )


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, blank and distinct values of each profile field."""
    fields = [
        "name",
        "age",
        "office",
        "email",
        "address.street",
        "address.city",
        "address.postcode",
        "grade",
        "hired_on",
        "notes",
    ]
    return completeness(people.read(spark, data_dir, "person_profiles"), fields)


def proposed_checks(
    spark: SparkSession, data_dir: str, *, max_fail_share: float = 0.05
) -> DataFrame:
    """Suggest a rule per table and field that at most `max_fail_share` of the rows fail."""
    return union_all(
        propose_checks(people.read(spark, data_dir, name), max_fail_share).select(
            F.lit(name).alias("source"), "*"
        )
        for name in people.SOURCE_TABLES
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose result changes under the proposed checks, with the checks responsible."""
    events = people.read(spark, data_dir, "person_events")
    current = people.person_verdict(events)
    proposed = Verdict(events.schema, PROPOSED_CHECKS)
    newly_accepted = current.rejected & proposed.accepted
    return events.filter(
        newly_accepted | (current.accepted & proposed.rejected)
    ).select(
        "event_id",
        F.when(newly_accepted, "newly_accepted")
        .otherwise("newly_rejected")
        .alias("change"),
        F.when(newly_accepted, current.failed_labels())
        .otherwise(proposed.failed_labels())
        .alias("causes"),
    )


def reject_rate_spikes(
    spark: SparkSession, data_dir: str, *, baseline_hours: int = 168, factor: int = 2
) -> DataFrame:
    """Flag hours whose reject rate exceeds `factor` times that of the prior `baseline_hours`."""
    events = people.read(spark, data_dir, "person_events")
    hourly_counts = _count_rejects(events, utc_hour("received_at").alias("hour"))
    # Replicate each hour into the next time bucket, so no window partition holds the full history.
    bucket = F.floor(F.col("hour") / baseline_hours)
    baseline_window = (
        Window.partitionBy("span").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    is_spike = F.expr(
        "CAST(n_rejected AS DECIMAL(19)) * prior_rows"
        f" > CAST(prior_rejected * {factor} AS DECIMAL(19)) * n_rows"
    )
    return (
        hourly_counts.withColumn("span", F.explode(F.array(bucket, bucket + 1)))
        .withColumns(
            {
                "prior_rows": F.sum("n_rows").over(baseline_window),
                "prior_rejected": F.sum("n_rejected").over(baseline_window),
            }
        )
        .filter(F.col("span") == bucket)
        .select(
            F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
            "n_rows",
            "n_rejected",
            F.expr("prior_rejected / prior_rows AS baseline_rate"),
            F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
        )
    )
