"""Jobs that replay, repair, review and track rejected records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.frames import union_all
from rowsieve.functions.time import seconds_between, utc_day
from rowsieve.jobs import people
from rowsieve.jobs.intake import read_outputs
from rowsieve.jobs.people import CLOSING_TIME, PERSON_CHECKS, PERSON_DDL, PERSON_FIELDS
from rowsieve.operators.chains import find_roots
from rowsieve.operators.sampling import stratified_sample
from rowsieve.operators.sequence import nearest_match
from rowsieve.operators.skew import (
    fits_broadcast,
    build_heavy_key_condition,
    latest_per_key,
    lookup_join,
    estimate_table_bytes,
    skew_join,
)
from rowsieve.operators.validate import ERROR_COLUMN, non_empty_errors, validate_fields
from rowsieve.plans.dataflow import run_dataflow
from rowsieve.sinks.arrays import write_json_arrays
from rowsieve.sources.json_arrays import read_records
from rowsieve.sources.json_files import parse_landing
from rowsieve.sources.landing import LandingZone
from rowsieve.storage import Workspace


def discard_replay(
    spark: SparkSession, data_dir: str, *, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Replay archived rejects through the current intake dataflow and return each outcome."""
    settings = people.build_run_settings(
        Workspace(spark, "discard-replay"), run_time=run_time
    )
    archived_df = people.read(spark, data_dir, "past_discards").drop(ERROR_COLUMN)
    run_dataflow(
        spark,
        people.load_bundled_flow("event_intake"),
        settings,
        inputs={"events": archived_df},
    )
    return read_outputs(spark, settings, f"discard_id bigint, {PERSON_DDL}").select(
        "discard_id",
        *PERSON_FIELDS,
        F.expr("if(sink = 'topic', 'released', 'rejected') AS outcome"),
        "dt",
        people.errors_as_json(),
    )


def discard_reason_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discards per week and stored reason, and how many had that as their only reason.

    Reasons are matched by field and rule, since their array positions shifted as the rules changed.
    """
    reasons = F.array_distinct(
        F.transform(non_empty_errors(), lambda error: error.dropFields("error_message"))
    )
    return (
        people.read(spark, data_dir, "past_discards")
        .select(
            F.trunc(utc_day("run_at"), "week").alias("week_start"),
            reasons.alias("reasons"),
        )
        .select(
            "week_start",
            F.size("reasons").alias("n_reasons"),
            F.inline_outer("reasons"),
        )
        .filter("n_reasons > 0")
        .groupBy("week_start", "field", "validation")
        .agg(
            F.count("*").alias("n_discards"),
            F.expr("count_if(n_reasons = 1) AS n_sole"),
        )
    )


def discard_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fields of rejected events from the latest prior accepted event with that name."""
    events_df = people.read(spark, data_dir, "person_events").select(
        "event_id", "received_at", *PERSON_FIELDS
    )
    validation = people.person_verdict(events_df)
    matched_df = nearest_match(
        events_df.filter(validation.rejected).distinct(),
        events_df.filter(validation.accepted).filter("name <> ''"),
        key="name",
        probe_time="received_at",
        candidate_time="received_at",
        payload=["event_id", "age", "office"],
        spread_by="event_id",
        heavy=build_heavy_key_condition(events_df, ["name"]),
    )
    return matched_df.selectExpr(
        "event_id",
        "name",
        "coalesce(age, match.age) AS age",
        "coalesce(nullif(office, ''), match.office, office) AS office",
        "match.event_id AS donor_event_id",
    )


def discard_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archived reject, return when its name was next published and the elapsed time."""
    published_df = (
        people.read(spark, data_dir, "topic_messages")
        .filter("msg_value IS NOT NULL AND msg_key <> ''")
        .selectExpr("msg_key AS name", "sent_at")
    )
    resolved_df = nearest_match(
        people.read(spark, data_dir, "past_discards").select(
            "discard_id", "name", "run_at"
        ),
        published_df,
        key="name",
        probe_time="run_at",
        candidate_time="sent_at",
        payload=["sent_at"],
        spread_by="discard_id",
        forward=True,
    )
    return resolved_df.select(
        "discard_id",
        F.col("match.sent_at").alias("published_at"),
        seconds_between("run_at", "match.sent_at").alias("wait_seconds"),
    )


def discard_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the reject archive without the people who have since been deleted from the topic.

    A person is deleted if their key's latest message is a tombstone. Their rejects up to that time
    are dropped, each with an anonymous erasure receipt. Returns each discard's `outcome`.
    """
    workspace = Workspace(spark, "discard-erasure")
    messages_df = people.read(spark, data_dir, "topic_messages").selectExpr(
        "msg_key AS name",
        "msg_offset",
        "partition_no",
        "if(msg_value IS NULL, sent_at, NULL) AS deleted_at",
    )
    latest_df = latest_per_key(
        messages_df.dropna(subset="name"), ["name"], ["msg_offset", "partition_no"]
    )
    tombstones_df = workspace.save(
        latest_df.select("name", "deleted_at").dropna(), "deleted"
    )

    discards_df = people.read(spark, data_dir, "past_discards")
    joined_df = lookup_join(discards_df, tombstones_df, ["name"])
    should_erase = F.coalesce(F.col("run_at") <= F.col("deleted_at"), F.lit(False))
    archive_df = workspace.save(
        joined_df.filter(~should_erase).select(discards_df.columns), "archive"
    )
    receipts_df = workspace.save(
        joined_df.filter(should_erase).select("discard_id", "deleted_at"), "receipts"
    )
    return union_all(
        [
            archive_df.selectExpr("discard_id", "'kept' AS outcome"),
            receipts_df.withColumn("outcome", F.lit("erased")),
        ]
    )


def reject_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of up to `size` rejects per day and failure reason."""
    events_df = people.read(spark, data_dir, "person_events")
    validation = people.person_verdict(events_df)
    missing_office, missing_age = validation.fails
    reason = (
        F.when(missing_office & missing_age, "both")
        .when(missing_office, "office")
        .otherwise("age")
    )
    rejected_df = events_df.filter(validation.rejected).select(
        "event_id",
        utc_day("received_at").alias("day"),
        reason.alias("reason"),
        *PERSON_FIELDS,
    )
    sample_df = stratified_sample(
        rejected_df.distinct(), ["day", "reason"], "event_id", size, seed
    )
    return sample_df.withColumnRenamed("stratum_rows", "stratum_events")


def discard_return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's rejects to one JSON array file for its sender, then read the files back.

    Each file is named after its batch and contains the rejects, ordered by `event_id`, with their
    errors. It can be corrected and re-ingested without reformatting.
    """
    output_dir = Workspace(spark, "return-files").empty("returns")
    events_df = people.read(spark, data_dir, "person_events")
    projected_df = events_df.select("batch_id", "event_id", *PERSON_FIELDS)
    rejected_df = validate_fields(projected_df, PERSON_CHECKS).rejected.distinct()
    schema = StructType.fromDDL(f"event_id bigint, {PERSON_DDL}, {people.ERRORS_DDL}")
    file_name = F.concat(F.col("batch_id").cast("string"), F.lit(".json"))
    write_json_arrays(
        rejected_df, output_dir, file_name, schema.names, order="event_id"
    )

    with parse_landing(
        LandingZone(spark, output_dir), people.PERSON_SCHEMA, cache=False
    ) as parsed:
        records_df = read_records(
            parsed.arrays, schema, ["file_name", "source_position"]
        )
    position = F.col("source_position").cast("int").alias("position")
    return records_df.select(
        "file_name", position, "event_id", *PERSON_FIELDS, people.errors_as_json()
    )


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, depth and first accepted event of each root event's correction chain.

    A link is valid only if it references an existing, earlier event, which rules out cycles.
    """
    events_df = people.read(spark, data_dir, "person_events")
    is_accepted = people.person_verdict(events_df).accepted
    links_df = events_df.filter("corrects_id < event_id").select(
        "event_id", "corrects_id", is_accepted.alias("accepted")
    )
    workspace = Workspace(spark, "chains")
    parent_ids_df = workspace.save(links_df.select("corrects_id").distinct(), "named")
    candidates_df = events_df.select(
        F.col("event_id").alias("corrects_id"), is_accepted.alias("accepted")
    )
    # Few events are corrected. If their IDs fit in a broadcast, a semi join avoids shuffling the rest.
    if fits_broadcast(estimate_table_bytes(parent_ids_df)):
        candidates_df = candidates_df.join(
            F.broadcast(parent_ids_df), "corrects_id", "left_semi"
        )
    parents_df = candidates_df.groupBy("corrects_id").agg(
        F.max("accepted").alias("parent_accepted")
    )
    valid_links_df = skew_join(
        links_df, parents_df, ["corrects_id"], "inner"
    ).distinct()
    descendants_df = find_roots(valid_links_df, "event_id", "corrects_id", workspace)

    # Roots have no row here, so a root's status comes from `parent_accepted` on its direct children.
    chains_df = descendants_df.groupBy(F.col("root").alias("root_id")).agg(
        F.expr("count(*) + 1 AS n_events"),
        F.expr("max(depth) AS max_depth"),
        F.expr("max(event_id) AS last_event_id"),
        F.expr("bool_or(depth = 1 AND parent_accepted) AS root_accepted"),
        F.expr("min(if(accepted, struct(event_id, depth), NULL)) AS first_member"),
    )
    return chains_df.selectExpr(
        "root_id",
        "n_events",
        "max_depth",
        "last_event_id",
        "if(root_accepted, root_id, first_member.event_id) AS first_accepted_id",
        "if(root_accepted, 0, first_member.depth) AS first_accepted_depth",
    )
