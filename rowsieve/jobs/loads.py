"""Batch load jobs: incremental load, daily partition backfill, upsert and quality gate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.jobs import people
from rowsieve.jobs.intake import DELIVERY_CUTOFFS
from rowsieve.jobs.people import PERSON_CHECKS, PERSON_DDL, PERSON_FIELDS
from rowsieve.jobs.rehearsal import SimulatedInterruption, StopAfterFirstWrite
from rowsieve.operators.gate import gate_batches
from rowsieve.operators.validate import Check, validate_fields
from rowsieve.plans.dataflow import run_dataflow
from rowsieve.sinks.files import write_files
from rowsieve.storage import Workspace
from rowsieve.stores.daily import DailyTables
from rowsieve.stores.incremental import TABLES, IncrementalLoad
from rowsieve.stores.keyed import KeyedTable

log = logging.getLogger(__name__)

RULE_VERSIONS = {
    1: PERSON_CHECKS,
    2: (Check("office", "notEmpty"), Check("name", "notEmpty")),
}
MASTER_CHECKS = (Check("name", "notEmpty"), *PERSON_CHECKS)


def incremental_batch_load(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Load events incrementally up to each cutoff, then the rest, and return both tables in full.

    The run at the last cutoff is interrupted between its two table writes and restarted, and the
    final run has no new data. Each event must still appear exactly once, tagged with the run that
    first read it.
    """
    events = people.read(spark, data_dir, "person_events")
    loader = IncrementalLoad(
        spark, Workspace(spark, "incremental").root, PERSON_CHECKS, "received_at"
    )
    *snapshots, last_snapshot = (
        events.filter(F.col("received_at") < cutoff) for cutoff in cutoffs
    )

    for snapshot in snapshots:
        loader.run(snapshot)
    try:
        loader.run(last_snapshot, on_written=StopAfterFirstWrite())
    except SimulatedInterruption as exc:
        log.warning("%s; restarting", exc)
        loader.run(last_snapshot)
    loader.run(events)
    loader.run(events)

    stored_df = union_all(
        loader.read(name).withColumn("sink", F.lit(name)) for name in TABLES
    )
    return stored_df.select("event_id", *PERSON_FIELDS, "sink", "run_no")


def daily_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 3, 15),
    last_day: date = date(2024, 3, 21),
) -> DataFrame:
    """Partition events by day, backfill a date range with new rules, and return daily counts."""
    events = people.read(spark, data_dir, "person_events")
    tables = DailyTables(spark, Workspace(spark, "backfill").root, "received_at")
    tables.process(events, RULE_VERSIONS[1], 1)
    tables.process(events, RULE_VERSIONS[2], 2, first_day, last_day)

    stored_df = union_all(
        tables.read(name, "rule_version int, day date").withColumn(name, F.lit(1))
        for name in TABLES
    )
    return stored_df.groupBy("day", "rule_version").agg(
        F.count("accepted").alias("n_accepted"), F.count("discards").alias("n_rejected")
    )


def person_master_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert profiles, then events, into a master table of each person's current age and office.

    Events are loaded in two batches, split at `cutoff`. They take precedence over profiles and are
    ordered by event time, not load time. The ordering columns are stored with each row, so late
    data cannot overwrite a newer record. Only every tenth load rewrites the whole table.
    """
    master = KeyedTable(
        spark,
        Workspace(spark, "person-master").path("master"),
        f"{PERSON_DDL}, from_event boolean, happened_at timestamp, source_id bigint",
        keys=["name"],
        order=["from_event", "happened_at", "source_id"],
        snapshot_every=10,
    )
    profiles, _ = validate_fields(
        people.read(spark, data_dir, "person_profiles"), MASTER_CHECKS
    )
    master.merge(
        profiles.selectExpr(
            *PERSON_FIELDS,
            "false AS from_event",
            "CAST(NULL AS TIMESTAMP) AS happened_at",
            "profile_id AS source_id",
        )
    )
    events, _ = validate_fields(
        people.read(spark, data_dir, "person_events"), MASTER_CHECKS
    )
    is_before_cutoff = F.col("received_at") < cutoff
    for batch_df in (events.filter(is_before_cutoff), events.filter(~is_before_cutoff)):
        master.merge(
            batch_df.selectExpr(
                *PERSON_FIELDS,
                "true AS from_event",
                "coalesce(event_ts, received_at) AS happened_at",
                "event_id AS source_id",
            )
        )
    return master.read().selectExpr(
        *PERSON_FIELDS, "if(from_event, source_id, NULL) AS event_id"
    )


def batch_quality_gate(
    spark: SparkSession, data_dir: str, *, max_reject_share: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Route batches whose reject rate is at most `max_reject_share` and quarantine the rest.

    A failing batch is quarantined in full. Returns the decision for each batch.
    """
    workspace = Workspace(spark, "quality-gate")
    events = people.read(spark, data_dir, "person_events")
    verdict = people.person_verdict(events)
    gate_result = gate_batches(events, verdict, "batch_id", max_reject_share, workspace)

    flow = people.load_bundled_flow("event_intake")
    settings = people.build_run_settings(workspace)
    write_files(gate_result.held, [workspace.path("held")], "parquet")
    run_dataflow(spark, flow, settings, inputs={"events": gate_result.released})
    return gate_result.decisions.withColumn(
        "n_published", F.expr("if(decision = 'released', n_rows - n_rejected, 0)")
    )
