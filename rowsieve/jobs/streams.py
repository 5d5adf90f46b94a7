"""Structured Streaming jobs that replay the stored tables as input.

Each job receives its input in several increments. It stops after each increment, restarts from
its checkpoint for the next, and returns its final output.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.functions.json_values import with_decoded_fields
from rowsieve.functions.time import floor_div
from rowsieve.jobs import people
from rowsieve.jobs.intake import record_broken_deliveries, read_outputs
from rowsieve.jobs.people import (
    PERSON_SCHEMA,
    PERSON_CHECKS,
    PERSON_DDL,
    PERSON_FIELDS,
    PERSON_TOPIC,
)
from rowsieve.sinks.files import MICROSECOND_TIMESTAMP_OPTIONS
from rowsieve.sinks.topics import publish
from rowsieve.sources.json_arrays import STATUS_READ
from rowsieve.sources.landing import extract_file_id, land_files
from rowsieve.storage import Workspace
from rowsieve.stores.keyed import KeyedTable
from rowsieve.streaming.corrections import CorrectionMatcher
from rowsieve.streaming.dataflow import stream_dataflow, stream_rows
from rowsieve.streaming.event_time import LatenessPolicy, first_sightings, window_counts
from rowsieve.streaming.latest import LatestRecords
from rowsieve.streaming.runner import (
    StreamSettings,
    await_all,
    batch_output_name,
    replay,
    split_by_time,
)

N_INCREMENTS = 3


def _create_stream_workspace(
    spark: SparkSession, label: str
) -> tuple[Workspace, StreamSettings]:
    workspace = Workspace(spark, label)
    return workspace, StreamSettings(workspace.path("checkpoints"))


def _replay_events(
    workspace: Workspace, data_dir: str, start_queries, n_increments: int
) -> None:
    events = people.read(workspace.spark, data_dir, "person_events")
    replay(events, "received_at", workspace.path("inbox"), start_queries, n_increments)


def stream_validate_route(
    spark: SparkSession, data_dir: str, n_increments: int = N_INCREMENTS
) -> DataFrame:
    """Run the `event_intake` spec as a stream and return all published and discarded rows."""
    workspace, stream_settings = _create_stream_workspace(spark, "stream-route")
    settings = people.build_run_settings(workspace, run_time=None)

    def start_queries(events: DataFrame):
        return [
            stream_rows(
                events,
                people.load_bundled_flow("event_intake"),
                settings,
                stream_settings,
            )
        ]

    _replay_events(workspace, data_dir, start_queries, n_increments)
    return read_outputs(spark, settings, f"event_id bigint, {PERSON_DDL}").select(
        "event_id",
        *PERSON_FIELDS,
        "sink",
        F.col("dt").isNotNull().alias("stamped"),
        people.errors_as_json(),
    )


def stream_landing_files(
    spark: SparkSession, data_dir: str, n_increments: int = N_INCREMENTS
) -> DataFrame:
    """Stream the landing directory and return each file's status and record count per sink."""
    workspace, stream_settings = _create_stream_workspace(spark, "stream-landing")
    flow = people.load_bundled_flow("landing_watch")
    settings = people.build_run_settings(workspace, run_time=None)
    files = people.read(spark, data_dir, "person_files")
    for increment in split_by_time(files, "landed_at", n_increments):
        land_files(increment, workspace.path("landing"))
        await_all([stream_dataflow(spark, flow, settings, stream_settings)])
    record_broken_deliveries(workspace, files)

    ledger = spark.read.schema("file_name string, status string").parquet(
        workspace.path("ledger")
    )
    lineage_ddl = "source_file string"
    discard_lines = spark.read.schema("value string").text(workspace.path("discards"))
    outputs = {
        "topic": settings.broker.messages(spark, PERSON_TOPIC, lineage_ddl),
        "discards": with_decoded_fields(
            discard_lines.select("value"), "value", lineage_ddl
        ),
    }
    sink_dfs = [
        df.select(F.col("source_file").alias("file_name"), F.lit(sink).alias("sink"))
        for sink, df in outputs.items()
    ]
    combined_df = union_all([ledger, *sink_dfs])
    return combined_df.groupBy(extract_file_id("file_name").alias("file_id")).agg(
        F.when(F.bool_and(F.col("status") == STATUS_READ), "read")
        .otherwise("broken")
        .alias("status"),
        F.expr("count_if(sink = 'topic') AS n_accepted"),
        F.expr("count_if(sink = 'discards') AS n_rejected"),
    )


def stream_dedup_publish(
    spark: SparkSession,
    data_dir: str,
    n_increments: int = N_INCREMENTS,
    max_delay: timedelta = timedelta(days=7),
) -> DataFrame:
    """Deduplicate accepted records across reloads and resends, publish them, and return the topic.

    Accepted rows go to a side output if their event time is null, is after their arrival time, or
    precedes it by more than `max_delay`.
    """
    workspace, stream_settings = _create_stream_workspace(spark, "stream-dedup")
    broker = people.create_broker(workspace)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        name = batch_output_name(batch_df, batch_id)
        publish(
            batch_df,
            broker,
            [PERSON_TOPIC],
            json_options=MICROSECOND_TIMESTAMP_OPTIONS,
            delivery=name,
        )

    def start_queries(events: DataFrame):
        accepted_df = events.filter(people.person_verdict(events).accepted)
        deduplicate = partial(first_sightings, record=["event_ts", *PERSON_FIELDS])
        query = LatenessPolicy("event_ts", "received_at", max_delay).start(
            accepted_df,
            deduplicate,
            publish_batch,
            workspace.path("set_aside"),
            stream_settings,
            "publish",
            large_state=True,
        )
        return [query]

    _replay_events(workspace, data_dir, start_queries, n_increments)
    published_df = broker.records(
        spark, PERSON_TOPIC, f"event_ts timestamp, {PERSON_DDL}"
    )
    return published_df.drop("message_key")


def stream_reject_rate_windows(
    spark: SparkSession,
    data_dir: str,
    n_increments: int = N_INCREMENTS,
    max_delay: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute the reject rate over three-hour event-time windows that slide every hour.

    Rows go to a side output if their event time is null, is after their arrival time, or precedes
    it by more than `max_delay`.
    """
    workspace, stream_settings = _create_stream_workspace(spark, "stream-windows")
    # A window's row count only increases, so the highest count identifies its latest state.
    window_table = KeyedTable(
        spark,
        workspace.path("windows"),
        "window_start timestamp, n_rows bigint, n_rejected bigint",
        keys=["window_start"],
        order=["n_rows"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_table.merge(batch_df)

    def start_queries(events: DataFrame):
        verdict = people.person_verdict(events)
        aggregate = partial(
            window_counts,
            verdict=verdict,
            event_time="event_ts",
            length="3 hours",
            slide="1 hour",
        )
        # Each row falls into three windows. The earliest one closes at the end of the row's hour.
        end_of_hour = F.timestamp_seconds(
            (floor_div(F.unix_seconds("event_ts"), 3600) + 1) * 3600
        )
        query = LatenessPolicy("event_ts", "received_at", max_delay).start(
            events,
            aggregate,
            upsert_batch,
            workspace.path("untimely"),
            stream_settings,
            "windows",
            end_of_hour,
        )
        return [query]

    _replay_events(workspace, data_dir, start_queries, n_increments)
    return window_table.read().withColumn("reject_rate", F.expr("n_rejected / n_rows"))


def stream_topic_latest(
    spark: SparkSession, data_dir: str, n_increments: int = N_INCREMENTS
) -> DataFrame:
    """Consume the topic and return the latest record per key, excluding tombstoned keys."""
    workspace, stream_settings = _create_stream_workspace(spark, "stream-latest")
    latest_records = LatestRecords(spark, workspace.path("latest"), PERSON_SCHEMA)
    replay(
        people.read(spark, data_dir, "topic_messages"),
        "sent_at",
        workspace.path("inbox"),
        lambda messages: [latest_records.start(messages, stream_settings)],
        n_increments,
    )
    return latest_records.read().select("msg_key", "msg_offset", *PERSON_FIELDS)


def stream_reject_correction_match(
    spark: SparkSession,
    data_dir: str,
    n_increments: int = N_INCREMENTS,
    patience: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Match each rejected event to its first correction within `patience`, or to nulls if none."""
    workspace, stream_settings = _create_stream_workspace(spark, "stream-corrections")
    matcher = CorrectionMatcher(
        spark, workspace.path("matches"), PERSON_CHECKS, patience
    )
    _replay_events(
        workspace,
        data_dir,
        lambda events: [matcher.start(events, stream_settings)],
        n_increments,
    )
    return matcher.outcomes()
