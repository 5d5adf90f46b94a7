"""Jobs that export rejects in each file format, serialize messages and reconcile run outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.errors import DestinationExistsError
from rowsieve.frames import create_report_df, union_all
from rowsieve.jobs import people
from rowsieve.jobs.intake import read_outputs
from rowsieve.jobs.people import CLOSING_TIME, PERSON_CHECKS, PERSON_DDL, PERSON_FIELDS
from rowsieve.operators.reconcile import reconcile
from rowsieve.operators.validate import validate_fields
from rowsieve.plans.dataflow import open_dataflow
from rowsieve.plans.settings import RunSettings
from rowsieve.sinks.files import read_files, write_files
from rowsieve.sinks.topics import to_messages
from rowsieve.storage import Workspace

_EVENT_DDL = f"event_id bigint, {PERSON_DDL}"


def _round_trip_profile_rejects(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    _, rejected_df = validate_fields(
        people.read(spark, data_dir, "person_profiles"), PERSON_CHECKS
    )
    output_dir = Workspace(spark, f"{file_format}-rejects").path("discards")
    write_files(rejected_df, [output_dir], file_format, "overwrite")
    return read_files(spark, output_dir, file_format, rejected_df.schema)


def sink_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected events as JSON Lines and return the raw output lines."""
    events_df = people.read(spark, data_dir, "person_events").select(
        "event_id", "age", "name", "office"
    )
    output_dir = Workspace(spark, "json-rejects").path("discards")
    write_files(
        validate_fields(events_df, PERSON_CHECKS).rejected,
        [output_dir],
        "json",
        "overwrite",
    )
    event_id = F.from_json("value", "event_id bigint")["event_id"]
    return spark.read.text(output_dir).select(
        event_id.alias("event_id"), F.col("value").alias("line")
    )


def sink_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the rejected profiles losslessly through CSV, encoding nested columns as JSON."""
    return _round_trip_profile_rejects(spark, data_dir, "csv").select(
        "profile_id", *PERSON_FIELDS, "notes", "address.city", people.errors_as_json()
    )


def sink_parquet_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the rejected profiles through Parquet, preserving types and nested values."""
    return _round_trip_profile_rejects(spark, data_dir, "parquet").select(
        "profile_id",
        *PERSON_FIELDS,
        "hired_on",
        F.col("address").isNotNull().alias("has_address"),
        F.array_size("tags").alias("n_tags"),
        people.errors_as_json(),
    )


def sink_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to one directory with each save mode and report its row counts after each step."""
    events_df = people.read(spark, data_dir, "person_events").select(
        "event_id", *PERSON_FIELDS
    )
    verdict = people.person_verdict(events_df)
    accepted_df = events_df.filter(verdict.accepted)
    rejected_df = events_df.filter(verdict.rejected)
    writes = [
        (rejected_df, "error"),
        (accepted_df, "append"),
        (rejected_df, "ignore"),
        (rejected_df, "error"),
        (accepted_df, "overwrite"),
    ]
    output_dir = Workspace(spark, "save-modes").path("people")
    report_rows = []
    for step_no, (df, mode) in enumerate(writes, 1):
        try:
            (n_written,) = write_files(df, [output_dir], "parquet", mode)
            outcome = "skipped" if n_written is None else "written"
        except DestinationExistsError:
            outcome = "refused"
        output_df = read_files(spark, output_dir, "parquet", events_df.schema)
        counts = output_df.agg(
            F.count_if(verdict.accepted), F.count_if(verdict.rejected)
        ).first()
        report_rows.append((step_no, mode, outcome, *counts))
    return create_report_df(
        spark,
        report_rows,
        "step_no int, mode string, outcome string, n_accepted bigint, n_rejected bigint",
    )


def messages_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a two-topic sink would publish, one per record and topic."""
    flow = people.load_bundled_flow("audited_publishing")
    (sink,) = flow.sinks
    records_df = people.read(spark, data_dir, "person_events").select(
        "age", "name", "office"
    )
    settings = RunSettings(run_time=CLOSING_TIME)
    with open_dataflow(
        spark, flow, settings, inputs={"events": records_df}
    ) as datasets:
        messages_df = to_messages(datasets[sink.input], sink.topics, sink.key)
    return messages_df.toDF("topic", "message_key", "message_value")


def save_reject_copies(events_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Overwrite each path with the rejects as JSON Lines; return all copies tagged by `copy_no`."""
    write_files(
        validate_fields(events_df, PERSON_CHECKS).rejected, paths, "json", "overwrite"
    )
    return union_all(
        read_files(events_df.sparkSession, path, "json", _EVENT_DDL).select(
            F.lit(copy_no).alias("copy_no"), "*"
        )
        for copy_no, path in enumerate(paths, 1)
    )


def reconcile_run(events_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the events that are missing, duplicated or unexpected in a run's topic and discards.

    A record that was modified or routed to the wrong sink appears as one missing and one
    unexpected record.
    """
    return reconcile(
        events_df.withColumn("sink", people.expected_sink(events_df)),
        read_outputs(events_df.sparkSession, settings, _EVENT_DDL),
        ["event_id", *PERSON_FIELDS, "sink"],
    )
