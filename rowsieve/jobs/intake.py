"""Ingest person JSON files, routing accepted records to a topic and rejects to `discards`."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowsieve.frames import create_report_df, union_all
from rowsieve.functions.json_values import strict_cast, with_decoded_fields
from rowsieve.functions.time import utc_day
from rowsieve.jobs import people
from rowsieve.jobs.people import (
    CLOSING_TIME,
    ERRORS_DDL,
    PERSON_SCHEMA,
    PERSON_DDL,
    PERSON_FIELDS,
    PERSON_TOPIC,
)
from rowsieve.jobs.rehearsal import StopAfterFirstWrite
from rowsieve.operators.reconcile import compare_row_counts
from rowsieve.operators.validate import non_empty_errors
from rowsieve.plans.dataflow import run_dataflow, run_spec
from rowsieve.plans.inputs import open_files
from rowsieve.plans.settings import RunSettings
from rowsieve.sinks.files import read_files, write_files
from rowsieve.sources.json_arrays import audit_files, read_records
from rowsieve.sources.landing import extract_file_id, land_files
from rowsieve.storage import Workspace, join

log = logging.getLogger(__name__)

# Boundaries on `landed_at` between consecutive delivery batches.
DELIVERY_CUTOFFS = (
    datetime(2024, 3, 21, tzinfo=UTC),
    datetime(2024, 4, 10, tzinfo=UTC),
)


def read_outputs(
    spark: SparkSession, settings: RunSettings, fields_ddl: str = PERSON_DDL
) -> DataFrame:
    """Return the union of the topic and discards records, tagged with a `sink` column."""
    topic_df = settings.broker.records(
        spark, PERSON_TOPIC, f"{fields_ddl}, dt timestamp"
    )
    discards_dir = join(settings.output_root, "discards")
    discards_df = read_files(spark, discards_dir, "json", f"{fields_ddl}, {ERRORS_DDL}")
    return union_all(
        [
            topic_df.withColumn("sink", F.lit("topic")),
            discards_df.withColumn("sink", F.lit("discards")),
        ]
    )


def read_outputs_with_extra_keys(
    spark: SparkSession, settings: RunSettings, fields_ddl: str = PERSON_DDL
) -> DataFrame:
    """Like `read_outputs`, but for records that may contain arbitrary undeclared keys."""
    topic_df = settings.broker.messages(spark, PERSON_TOPIC).toDF(
        "message_key", "value"
    )
    discards_df = spark.read.text(join(settings.output_root, "discards")).select(
        "value"
    )
    outputs = {
        "topic": (topic_df, "dt timestamp"),
        "discards": (discards_df, ERRORS_DDL),
    }
    return union_all(
        with_decoded_fields(df, "value", f"{fields_ddl}, {sink_ddl}").withColumn(
            "sink", F.lit(sink)
        )
        for sink, (df, sink_ddl) in outputs.items()
    )


def record_broken_deliveries(workspace: Workspace, deliveries_df: DataFrame) -> None:
    """Write the original name and status of each malformed file to `broken_deliveries`."""
    landed_df = read_files(
        workspace.spark,
        workspace.path("broken"),
        "json",
        "file_name string, status string",
    )
    malformed_df = landed_df.select(
        extract_file_id("file_name").alias("file_id"), "status"
    )
    report_df = deliveries_df.select("file_id", "file_name").join(
        malformed_df, "file_id"
    )
    write_files(report_df, [workspace.path("broken_deliveries")], "json")


def person_intake_job(
    spark: SparkSession, data_dir: str, *, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Land all delivered files, run the intake spec on them, and return every record written.

    Keys other than name, age and office are passed through to both sinks. Malformed files produce
    no records and are listed in a side output.
    """
    workspace = Workspace(spark, "person-intake")
    settings = people.build_run_settings(workspace, run_time=run_time)
    deliveries_df = people.read(spark, data_dir, "person_files")
    land_files(deliveries_df, workspace.path("landing"))
    topic_result, *_ = run_spec(
        spark, people.read_bundled_spec("person_intake"), settings
    )
    record_broken_deliveries(workspace, deliveries_df)
    log.info(
        "published %d records to %s", topic_result.n_rows, topic_result.destination
    )
    return read_outputs_with_extra_keys(spark, settings).select(
        "sink", "message_key", *PERSON_FIELDS, "dt", people.errors_as_json()
    )


def person_intake_broker(
    spark: SparkSession, data_dir: str, *, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Ingest the staff and partner files and return every published message.

    Publishes to the Kafka brokers in the session's `spark.rowsieve.kafka.bootstrap.servers` and
    raises on failure. Falls back to file-based topics only if that setting is absent. The message
    count and the transport used are written to `receipts`.
    """
    workspace = Workspace(spark, "intake-broker")
    settings = people.build_run_settings(workspace, run_time=run_time)
    for subdir, table in {"staff": "person_files", "partners": "partner_files"}.items():
        land_files(
            people.read(spark, data_dir, table), workspace.path("landing", subdir)
        )
    results = run_spec(spark, people.read_bundled_spec("two_landings"), settings)
    n_published = sum(
        result.n_rows for result in results if result.destination == PERSON_TOPIC
    )
    receipt = (PERSON_TOPIC, settings.broker.transport, n_published)
    log.info("topic %s, by %s, received %d records", *receipt)
    receipt_ddl = "topic string, transport string, n_messages bigint"
    workspace.save(create_report_df(spark, [receipt], receipt_ddl), "receipts")
    return settings.broker.messages(spark, PERSON_TOPIC).select(
        F.lit(PERSON_TOPIC).alias("topic"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
    )


def large_file_intake(
    spark: SparkSession, data_dir: str, *, split_above: int = 1 << 20
) -> DataFrame:
    """Ingest bulk exports, parsing each across multiple tasks, and return every record written.

    Files larger than `split_above` bytes are split at array element boundaries. Ingestion is still
    atomic per file: if any split is malformed, none of the file's records are loaded.
    """
    workspace = Workspace(spark, "large-intake")
    settings = people.build_run_settings(workspace)
    flow = people.load_bundled_flow("person_intake")
    (source,) = flow.sources
    source = replace(source, options={**source.options, "splitAbove": split_above})
    deliveries_df = people.read(spark, data_dir, "bulk_files")
    land_files(deliveries_df, workspace.path("landing"))
    run_dataflow(spark, replace(flow, sources=(source,)), settings)
    record_broken_deliveries(workspace, deliveries_df)
    return read_outputs_with_extra_keys(
        spark, settings, f"{PERSON_DDL}, notes variant"
    ).select(
        "sink",
        *PERSON_FIELDS,
        strict_cast(F.col("notes"), StringType()).alias("notes"),
        "dt",
        F.size(non_empty_errors()).alias("n_errors"),
    )


def person_intake_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Run the intake once per batch and report each sink's row and distinct name counts per run.

    Each batch replaces the files in the landing zone. The topic is appended to, while the discards
    and their exported copy are overwritten with the latest run's rejects.
    """
    workspace = Workspace(spark, "intake-refresh")
    settings = people.build_run_settings(workspace)
    files_df = people.read(spark, data_dir, "person_files")
    landed_at = F.col("landed_at")
    report_rows = []
    for run_no, (start, end) in enumerate(pairwise([None, *cutoffs, None]), 1):
        batch_df = files_df.filter(landed_at >= start) if start else files_df
        batch_df = batch_df.filter(landed_at < end) if end else batch_df
        land_files(batch_df, workspace.empty("landing"))
        run_spec(spark, people.read_bundled_spec("person_intake"), settings)
        discards_df = spark.read.text(workspace.path("discards"))
        discards_df.write.mode("overwrite").text(workspace.path("export"))
        totals_df = (
            read_outputs_with_extra_keys(spark, settings, "name string")
            .groupBy("sink")
            .agg(F.count("*"), F.count_distinct("name"))
        )
        sink_counts = {sink: counts for sink, *counts in totals_df.collect()}
        report_rows += [
            (run_no, sink, *sink_counts.get(sink, (0, 0)))
            for sink in ("topic", "discards")
        ]
    return create_report_df(
        spark, report_rows, "run_no int, sink string, n_rows bigint, n_names bigint"
    )


def person_intake_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between publishing and writing the discards, then retry the run.

    Returns the input and sink counts for each distinct record. For discards, the counts must match
    exactly. The topic is at-least-once, so the retry publishes duplicates.
    """
    workspace = Workspace(spark, "intake-retry")
    settings = people.build_run_settings(workspace, concurrent_sinks=1)
    land_files(people.read(spark, data_dir, "person_files"), workspace.path("landing"))
    spec = people.read_bundled_spec("person_intake")
    run_spec(spark, spec, settings, retries=1, on_delivery=StopAfterFirstWrite())

    deliveries_df = people.read_source_files(spark, data_dir).select("body")
    input_df = read_records(audit_files(deliveries_df, PERSON_SCHEMA), PERSON_SCHEMA)
    counts_df = compare_row_counts(
        input_df.withColumn("sink", people.expected_sink(input_df)),
        read_outputs_with_extra_keys(spark, settings),
        [*PERSON_FIELDS, "sink"],
    )
    return counts_df.withColumnRenamed("n_output", "n_delivered")


def person_intake_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each day's files atomically and return the status and counts for each day.

    A malformed file aborts that day's load and is listed in a side output. All days are validated
    first and then written together, partitioned by date, so the number of Spark jobs does not grow
    with the number of days.
    """
    workspace = Workspace(spark, "intake-strict")
    settings = people.build_run_settings(workspace)
    flow = people.load_bundled_flow("daily_intake")
    files_df = people.read_source_files(spark, data_dir).select(
        "file_name", utc_day("landed_at").alias("run_date"), "body"
    )
    with open_files(files_df, flow.sources[0], keep=["run_date"]) as inputs:
        aborted_dates_df = inputs["people_broken"].select("run_date").distinct()
        aborted_dates = [run_date for (run_date,) in aborted_dates_df.collect()]
        loadable_df = inputs["people"].filter(~F.col("run_date").isin(aborted_dates))
        # Rebalance so that each task does not write a small file to every date partition.
        inputs["people"] = loadable_df.hint("rebalance", "run_date")
        run_dataflow(spark, flow, settings, inputs)

    # With no discards, partition discovery cannot infer `run_date`, so supply it through a union.
    empty_dates_df = create_report_df(spark, [], "run_date date")
    metric_dfs = {
        "n_files": files_df,
        "n_broken": read_files(
            spark, workspace.path("abort_causes"), "json", "run_date date"
        ),
        "n_published": settings.broker.messages(spark, PERSON_TOPIC, "run_date date"),
        "n_discarded": union_all(
            [spark.read.text(workspace.path("discards")), empty_dates_df]
        ),
    }
    return (
        union_all(
            df.select("run_date", F.lit(1).alias(metric))
            for metric, df in metric_dfs.items()
        )
        .groupBy("run_date")
        .agg(*(F.count(metric).alias(metric) for metric in metric_dfs))
        .withColumn(
            "status", F.when(F.col("n_broken") > 0, "aborted").otherwise("done")
        )
        .select(
            "run_date", "n_files", "n_broken", "status", "n_published", "n_discarded"
        )
    )
