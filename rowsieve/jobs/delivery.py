"""Delivery jobs covering broker failures, message size limits and interrupted writes."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.errors import SinkError, UnacknowledgedError
from rowsieve.frames import create_report_df, union_all, with_column_evaluated_once
from rowsieve.jobs import people
from rowsieve.jobs.people import (
    CLOSING_TIME,
    ERRORS_DDL,
    PERSON_DDL,
    PERSON_FIELDS,
    PERSON_TOPIC,
)
from rowsieve.jobs.rehearsal import FlakyBroker, inject_write_failure
from rowsieve.operators.validate import non_empty_errors
from rowsieve.plans.dataflow import run_dataflow, run_spec
from rowsieve.sinks.files import read_files
from rowsieve.sinks.outbox import PART_COLUMN
from rowsieve.sinks.topics import message_bytes
from rowsieve.storage import Workspace

log = logging.getLogger(__name__)

_RUNS_DDL = "run_no int, status string"


def publish_resumable(
    spark: SparkSession, data_dir: str, *, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Simulate a publish that fails midway and resumes, and return all messages on the broker.

    Each batch is one outbox part. In the first of three hourly attempts, the broker rejects every
    seventh batch and drops the ack for every fifth. The second retries only those, with their
    original timestamps, and the third is a no-op. Each status is saved to the `attempts` directory.
    """
    workspace = Workspace(spark, "resumable-publish")
    attempts = []
    settings = people.build_run_settings(workspace, data_dir, run_id="rehearsal")
    for attempt in (1, 2, 3):
        fault_conditions = [
            (F.col(PART_COLUMN).cast("long") % nth == 0) & (attempt == 1)
            for nth in (7, 5)
        ]
        attempt_settings = replace(
            settings,
            broker=FlakyBroker(settings.broker, attempt, *fault_conditions),
            run_time=run_time + timedelta(hours=attempt - 1),
        )
        try:
            run_spec(
                spark,
                people.read_bundled_spec("resumable_publishing"),
                attempt_settings,
            )
            attempts.append((attempt, "done"))
        except SinkError as error:
            if attempt > 1 or not isinstance(error.__cause__, UnacknowledgedError):
                raise
            log.warning("attempt %d failed: %s", attempt, error.__cause__)
            attempts.append((attempt, "failed"))
    workspace.save(create_report_df(spark, attempts, _RUNS_DDL), "attempts")

    payload_ddl = (
        "event_id bigint, batch_id bigint, age bigint, office string, dt timestamp"
    )
    messages_df = settings.broker.messages(spark, PERSON_TOPIC, "attempt int")
    decoded_df = with_column_evaluated_once(
        messages_df, "record", F.from_json("value", payload_ddl, {"mode": "FAILFAST"})
    )
    return decoded_df.selectExpr("attempt", "key AS message_key", "record.*")


def publish_size_limited(
    spark: SparkSession, data_dir: str, *, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Publish accepted profiles in full, dead-lettering messages over the sink's size limit.

    Returns every message with its size and `sink`. Counts per destination are saved to `receipts`.
    """
    workspace = Workspace(spark, "limited-publish")
    settings = people.build_run_settings(workspace, data_dir, run_time=run_time)
    deliveries = run_spec(
        spark, people.read_bundled_spec("limited_publishing"), settings
    )
    receipts = [(delivery.destination, delivery.n_rows) for delivery in deliveries]
    receipts_ddl = "destination string, n_messages bigint"
    workspace.save(create_report_df(spark, receipts, receipts_ddl), "receipts")
    oversized_df = read_files(
        spark, workspace.path("oversized"), "json", "key string, value string"
    )
    outputs = {
        "topic": settings.broker.messages(spark, PERSON_TOPIC),
        "oversized": oversized_df,
    }
    return union_all(
        df.withColumn("sink", F.lit(sink)) for sink, df in outputs.items()
    ).select(
        F.from_json("value", "profile_id bigint")["profile_id"].alias("profile_id"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        message_bytes(F.col("key"), F.col("value")).cast("long").alias("n_bytes"),
        "sink",
    )


def sink_safe_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Simulate a failed overwrite of two discard directories; return their contents after each run.

    The first run writes rejects from before `cutoff`. The second tries to write all rejects and fails
    on the second directory. The third writes those from `cutoff` onward. Statuses are saved to `runs`.
    """
    workspace = Workspace(spark, "safe-overwrite")
    flow = people.load_bundled_flow("mirrored_discards")
    settings = people.build_run_settings(workspace)
    paths = settings.sink_paths(flow.sinks[0])
    events_df = people.read(spark, data_dir, "person_events")
    before_cutoff = F.col("received_at") < cutoff
    runs = [
        (events_df.filter(before_cutoff), None),
        (events_df, inject_write_failure(paths[1])),
        (events_df.filter(~before_cutoff), None),
    ]
    statuses, snapshots = [], []
    for run_no, (input_df, failure_hook) in enumerate(runs, 1):
        try:
            run_dataflow(
                spark, flow, replace(settings, tap=failure_hook), {"events": input_df}
            )
            statuses.append((run_no, "done"))
        except SinkError as error:
            if failure_hook is None:
                raise
            log.warning("run %d failed: %s", run_no, error)
            statuses.append((run_no, "failed"))
        snapshot_df = union_all(
            read_files(
                spark, path, "json", f"event_id bigint, {PERSON_DDL}, {ERRORS_DDL}"
            ).select(
                F.lit(run_no).alias("run_no"),
                F.lit(copy_no).alias("copy_no"),
                "event_id",
                *PERSON_FIELDS,
                F.size(non_empty_errors()).alias("n_errors"),
            )
            for copy_no, path in enumerate(paths, 1)
        )
        snapshots.append(workspace.save(snapshot_df, f"after-run-{run_no}"))
    workspace.save(create_report_df(spark, statuses, _RUNS_DDL), "runs")
    return union_all(snapshots)
