"""Jobs that audit the topic's messages and publish records to it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowsieve.frames import union_all
from rowsieve.functions.time import to_micros, micros_between, parse_iso_timestamp
from rowsieve.jobs import people
from rowsieve.jobs.people import (
    CLOSING_TIME,
    PERSON_SCHEMA,
    PERSON_FIELDS,
    PERSON_TOPIC,
)
from rowsieve.operators.enrich import with_run_timestamp
from rowsieve.operators.sequence import number_runs, with_previous_row
from rowsieve.operators.skew import latest_per_key
from rowsieve.sinks.topics import (
    encode_messages,
    message_bytes,
    publish,
    send_messages,
    split_by_size,
)
from rowsieve.sources.messages import decode_values
from rowsieve.storage import Workspace


def topic_decode_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message and classify it as tombstone, malformed, rejected or ok."""
    decoded = decode_values(
        people.read(spark, data_dir, "topic_messages"),
        "msg_value",
        PERSON_SCHEMA,
        lenient=StructType([StructField("dt", StringType())]),
    )
    well_formed = F.col("well_formed")
    status = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(~well_formed, "malformed")
        .when(people.person_verdict(decoded).rejected, "rejected")
        .otherwise("ok")
    )
    return decoded.select(
        "partition_no",
        "msg_offset",
        status.alias("status"),
        *PERSON_FIELDS,
        parse_iso_timestamp(F.col("dt")).alias("dt"),
        F.when(well_formed, F.expr("msg_key <=> name")).alias("key_matches"),
    )


def topic_republished_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    retry_window: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find duplicates (same partition, key and record) within `retry_window` of the prior copy."""
    dedup_keys = ["partition_no", "msg_key", *PERSON_FIELDS]
    decoded = decode_values(
        people.read(spark, data_dir, "topic_messages"), "msg_value", PERSON_SCHEMA
    )
    messages = decoded.filter("well_formed").select(
        *dedup_keys, "msg_offset", "sent_at"
    )
    lagged = with_previous_row(
        messages, dedup_keys, "msg_offset", ["msg_offset", "sent_at"]
    )
    gap_micros = F.abs(micros_between("previous.sent_at", "sent_at"))
    return lagged.filter(gap_micros <= to_micros(retry_window)).selectExpr(
        "partition_no",
        "msg_offset",
        "msg_key",
        "previous.msg_offset AS previous_offset",
    )


def topic_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each key's age and office.

    Messages are ordered by offset, never by producer timestamp. A change or a tombstone closes a
    version, and version numbers continue after a tombstone. Malformed messages and messages with
    a null key are ignored.
    """
    workspace = Workspace(spark, "change-history")
    keyed = people.read(spark, data_dir, "topic_messages").filter("msg_key IS NOT NULL")
    messages = (
        decode_values(keyed, "msg_value", PERSON_SCHEMA)
        .filter("well_formed OR msg_value IS NULL")
        .selectExpr(
            "msg_key",
            "msg_offset",
            "partition_no",
            "sent_at",
            "well_formed AS lives",
            "struct(well_formed, age, office) AS state",
        )
    )
    order_by = ["msg_offset", "partition_no"]
    runs = number_runs(
        workspace.save(messages, "messages"), "msg_key", order_by, "state", "lives"
    )
    # Copy each run's first message to the previous run to supply its `valid_to` and `ended_by`.
    exploded = runs.select(
        "*", F.expr("explode(if(starts_run, array(0, 1), array(0))) AS back")
    )
    history = (
        exploded.groupBy("msg_key", F.expr("run_no - back"))
        .agg(
            F.expr(
                "max(if(back = 0 AND lives, struct(counted_no, state), NULL)) AS own"
            ),
            F.expr("count_if(back = 0) AS n_messages"),
            F.expr("max(if(back = 0 AND starts_run, sent_at, NULL)) AS valid_from"),
            F.expr("max(if(back = 1, sent_at, NULL)) AS valid_to"),
            F.expr(
                "max(if(back = 1, if(lives, 'change', 'delete'), NULL)) AS ended_by"
            ),
        )
        .filter("own IS NOT NULL")
        .selectExpr(
            "msg_key",
            "own.counted_no AS version_no",
            "own.state.age",
            "own.state.office",
            "n_messages",
            "valid_from",
            "valid_to",
            "ended_by",
        )
    )
    return workspace.save(history, "history")


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's message, byte and key counts, hottest key, and load vs. the mean."""
    messages = people.read(spark, data_dir, "topic_messages")
    size = message_bytes(F.col("msg_key"), F.col("msg_value"))
    key_stats = messages.groupBy("partition_no", "msg_key").agg(
        F.count("*").alias("n"), F.sum(size).alias("n_bytes")
    )
    mean_messages = (
        messages.groupBy("partition_no").count().agg(F.avg("count")).scalar()
    )
    return (
        key_stats.groupBy("partition_no")
        .agg(
            F.sum("n").alias("n_messages"),
            F.sum("n_bytes").alias("n_bytes"),
            F.count("msg_key").alias("n_keys"),
            F.expr("min_by(msg_key, struct(msg_key IS NULL, -n, msg_key)) AS top_key"),
            F.expr("max(if(msg_key IS NULL, 0, n)) AS top_key_messages"),
        )
        .withColumn("load_ratio", F.col("n_messages") / mean_messages)
    )


def oversized_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bytes: int = 4096,
    run_time: datetime = CLOSING_TIME,
) -> DataFrame:
    """Publish accepted profiles with all their fields, quarantining messages over `max_bytes`.

    The broker rejects an oversized message, which fails the entire write. Returns each accepted
    profile's `sink` (the topic or the `oversized` quarantine directory) and its message size.
    """
    workspace = Workspace(spark, "oversized-messages")
    broker = people.create_broker(workspace)
    profiles = people.read(spark, data_dir, "person_profiles")
    records = with_run_timestamp(
        profiles.filter(people.person_verdict(profiles).accepted), run_time
    )
    within_limit, oversized = split_by_size(encode_messages(records), max_bytes)
    send_messages(within_limit, broker, [PERSON_TOPIC])
    outputs = {
        "topic": broker.messages(spark, PERSON_TOPIC),
        "oversized": workspace.save(oversized, "oversized"),
    }
    return union_all(
        df.withColumn("sink", F.lit(sink)) for sink, df in outputs.items()
    ).select(
        F.from_json("value", "profile_id bigint")["profile_id"].alias("profile_id"),
        "sink",
        message_bytes(F.col("key"), F.col("value")).alias("message_bytes"),
    )


def publish_changes_only(
    spark: SparkSession, data_dir: str, *, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Diff a full export against the topic and publish only the new or changed records.

    Both sides are deduplicated by name, which leaves them co-partitioned for a sort-merge join.
    Only the latest message for each name is decoded.
    """
    profiles = people.read(spark, data_dir, "person_profiles").select(
        "profile_id", *PERSON_FIELDS
    )
    publishable = profiles.filter(people.person_verdict(profiles).accepted).dropna(
        subset=["name"]
    )
    messages = people.read(spark, data_dir, "topic_messages").selectExpr(
        "msg_key AS name", "msg_offset", "partition_no", "msg_value"
    )
    latest = latest_per_key(
        messages.dropna(subset=["name"]), ["name"], ["msg_offset", "partition_no"]
    )
    topic_state = decode_values(
        latest, "msg_value", StructType([PERSON_SCHEMA["age"], PERSON_SCHEMA["office"]])
    )
    joined = latest_per_key(publishable, ["name"], ["profile_id"]).join(
        topic_state.selectExpr(
            "name",
            "age AS last_age",
            "office AS last_office",
            "msg_value IS NOT NULL AS is_known",
        ).hint("merge"),
        "name",
        "left",
    )
    workspace = Workspace(spark, "changes-only")
    changes = workspace.save(
        joined.filter("NOT (age <=> last_age AND office <=> last_office)").selectExpr(
            "name",
            "profile_id",
            "age",
            "office",
            "if(is_known, 'changed', 'new') AS change",
        ),
        "changes",
    )
    records = with_run_timestamp(changes.select("age", "name", "office"), run_time)
    publish(records, people.create_broker(workspace), [PERSON_TOPIC])
    return changes
