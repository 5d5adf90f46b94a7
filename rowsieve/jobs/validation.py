"""Jobs that validate events and profiles and report the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.functions.rules import (
    BUILT_IN_RULES,
    in_range,
    matches,
    not_after,
    not_blank,
)
from rowsieve.functions.text import normalize_code
from rowsieve.functions.time import utc_day
from rowsieve.jobs import people
from rowsieve.jobs.people import PERSON_CHECKS, PERSON_FIELDS
from rowsieve.operators.enrich import add_fields
from rowsieve.operators.preview import preview
from rowsieve.operators.skew import lookup_join
from rowsieve.operators.uniqueness import find_key_conflicts
from rowsieve.operators.validate import (
    Verdict,
    explode_errors,
    non_empty_errors,
    validate_fields,
)
from rowsieve.plans.dataflow import open_dataflow
from rowsieve.plans.settings import RunSettings

# The built-in rules plus the custom rules referenced by the `plausible_events` spec.
PLAUSIBILITY_RULES = BUILT_IN_RULES | {
    "notBlank": not_blank(),
    "inRange": in_range(16, 100),
    "matches": matches("[A-Z]{3}[0-9]{3}", "Field is not an office code"),
    "notAfter": not_after("received_at"),
}


def validate_fields_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its branch (`ok` or `ko`) and, if rejected, each check's result."""
    checks = [
        ("office", "notNull"),
        ("office", "notEmpty"),
        ("age", "notNull"),
        ("name", "notEmpty"),
    ]
    events = people.read(spark, data_dir, "person_events")
    verdict = Verdict(events.schema, checks)
    errors = F.when(verdict.rejected, F.to_json(verdict.errors)).alias("errors")
    return events.select(
        "event_id", *PERSON_FIELDS, verdict.branch.alias("branch"), errors
    )


def validation_errors_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per profile and failed check. A check listed twice is reported twice."""
    checks = [
        ("name", "notNull"),
        ("name", "notEmpty"),
        ("office", "notEmpty"),
        ("age", "notNull"),
        ("email", "notEmpty"),
        ("office", "notEmpty"),
    ]
    profiles = people.read(spark, data_dir, "person_profiles")
    return explode_errors(validate_fields(profiles, checks).rejected, "profile_id")


def validate_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles whose address is null or has no city or postcode."""
    checks = [
        ("address", "notNull"),
        ("address.city", "notEmpty"),
        ("address.postcode", "notNull"),
        ("address.postcode", "notEmpty"),
    ]
    rejected = validate_fields(
        people.read(spark, data_dir, "person_profiles"), checks
    ).rejected
    return rejected.select(
        "profile_id", "address.city", "address.postcode", people.errors_as_json()
    )


def validate_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `notEmpty` to profile fields of various types; non-string fields fail only if null."""
    fields = ["age", "fte", "active", "hired_on", "tags", "notes"]
    profiles = people.read(spark, data_dir, "person_profiles")
    verdict = Verdict(profiles.schema, [(field, "notEmpty") for field in fields])
    return profiles.select(
        "profile_id",
        verdict.branch.alias("branch"),
        verdict.failed_labels(fields).alias("failed_fields"),
    )


def validate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events rejected by a spec that uses custom rules, with their failed checks."""
    settings = RunSettings(
        tables=people.source_table_paths(data_dir), rules=PLAUSIBILITY_RULES
    )
    with open_dataflow(
        spark, people.load_bundled_flow("plausible_events"), settings
    ) as datasets:
        failures = datasets["plausible_ko"].select(
            "event_id", non_empty_errors().alias("failures")
        )
    labels = F.transform(
        "failures", lambda e: F.concat_ws(":", e["field"], e["validation"])
    )
    return failures.select(
        "event_id",
        F.size("failures").alias("n_failed"),
        F.array_join(labels, ",").alias("failed"),
    )


def validate_office_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each event's office exists in `offices` and was open the day the event arrived."""
    events = people.read(spark, data_dir, "person_events").select(
        "event_id", "office", utc_day("received_at").alias("day")
    )
    offices = (
        people.read(spark, data_dir, "offices")
        .filter("office <> ''")
        .select(
            "office", "region", "opened_on", "closed_on", F.lit(True).alias("listed")
        )
    )
    status = F.expr("""CASE WHEN coalesce(office, '') = '' THEN 'missing'
                WHEN listed IS NULL THEN 'unknown'
                WHEN day < opened_on OR day > closed_on THEN 'not_open'
                ELSE 'ok' END""")
    joined = lookup_join(events, offices, ["office"])
    return joined.select("event_id", "office", status.alias("status"), "region")


def validate_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles whose name (the message key) duplicates that of an earlier profile."""
    profiles = people.read(spark, data_dir, "person_profiles").filter("name <> ''")
    conflicts = find_key_conflicts(
        profiles.select("profile_id", "name"), "name", "profile_id"
    )
    return conflicts.selectExpr(
        "profile_id", "name", "kept_id AS kept_profile_id", "n_sharing"
    )


def normalize_then_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose office code changes on normalization, validated before and after."""
    events = people.read(spark, data_dir, "person_events").select(
        "event_id",
        "age",
        F.col("office").alias("raw_office"),
        normalize_code("office").alias("clean_office"),
    )

    def is_accepted(office_col: str):
        checks = [
            (office_col if field == "office" else field, rule)
            for field, rule in PERSON_CHECKS
        ]
        return Verdict(events.schema, checks).accepted

    return events.filter("NOT raw_office <=> clean_office").select(
        "event_id",
        "raw_office",
        "clean_office",
        is_accepted("raw_office").alias("accepted_before"),
        is_accepted("clean_office").alias("accepted_after"),
    )


def add_fields_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp the accepted profiles, overwriting the stale `dt` and adding `checked_at`."""
    fields = [
        {"name": "dt", "function": "current_timestamp"},
        {"name": "checked_at", "function": "current_timestamp"},
    ]
    accepted, _ = validate_fields(
        people.read(spark, data_dir, "person_profiles"), PERSON_CHECKS
    )
    return add_fields(accepted, fields).select(
        "profile_id", *PERSON_FIELDS, "dt", "checked_at"
    )


def preview_branches(
    spark: SparkSession, data_dir: str, *, n_rows: int = 20
) -> DataFrame:
    """Return the first `n_rows` accepted and rejected events, with each branch's row count."""
    branches = validate_fields(
        people.read(spark, data_dir, "person_events"), PERSON_CHECKS
    )
    previews = preview(
        {"ok": branches.accepted, "ko": branches.rejected}, "event_id", n_rows
    )
    return previews.selectExpr(
        "dataset AS branch",
        "position",
        "event_id",
        *PERSON_FIELDS,
        "total_rows AS branch_rows",
    )
