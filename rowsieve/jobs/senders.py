"""Ingestion jobs for nonstandard sources: aliased keys, duplicate files or no schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.frames import run_in_parallel, create_report_df, union_all
from rowsieve.functions import json_values
from rowsieve.jobs import people
from rowsieve.jobs.intake import record_broken_deliveries
from rowsieve.jobs.people import CLOSING_TIME, PERSON_DDL, PERSON_TOPIC
from rowsieve.plans.dataflow import run_dataflow, run_spec
from rowsieve.plans.dry_run import source_checks
from rowsieve.plans.resends import SOURCE_NAME, run_without_resends
from rowsieve.plans.settings import RunSettings
from rowsieve.sinks.files import read_files
from rowsieve.sources.json_arrays import MAPPED
from rowsieve.sources.landing import extract_file_id, land_files, landed_file_name
from rowsieve.storage import Workspace, join
from rowsieve.stores.deliveries import DeliveryLedger

log = logging.getLogger(__name__)

# Landing-time boundaries that split the files into consecutive runs.
RUN_CUTOFFS = (datetime(2024, 4, 1, tzinfo=UTC),)


def intake_mapped_keys(
    spark: SparkSession, data_dir: str, *, run_time: datetime = CLOSING_TIME
) -> DataFrame:
    """Ingest partner files, filling missing or invalid fields from the aliases in the spec.

    Returns each record as written, with the aliases used in `mapped`. Its `outcome` is `released`
    if it passed validation only because of an alias. Outcome counts are saved to `receipts`.
    """
    workspace = Workspace(spark, "mapped-intake")
    flow = people.load_bundled_flow("mapped_intake")
    settings = people.build_run_settings(workspace, run_time=run_time)
    partner_files = people.read(spark, data_dir, "partner_files")
    land_files(partner_files, workspace.path("landing"))
    published, rejected, _ = run_dataflow(spark, flow, settings)
    record_broken_deliveries(workspace, partner_files)

    # Aliases only replace missing or invalid values, so a record that used one for a validated
    # field would otherwise have been rejected.
    aliases = flow.sources[0].options["aliases"]
    checked_aliases = [
        key for item in source_checks(flow) for key in aliases.get(item.check.field, [])
    ]
    is_released = F.arrays_overlap(F.split(MAPPED, ","), F.lit(checked_aliases))
    metadata_ddl = f"source_file string, source_position bigint, {MAPPED} string"
    messages = settings.broker.messages(spark, PERSON_TOPIC, metadata_ddl)
    counts = (published.n_rows, messages.filter(is_released).count(), rejected.n_rows)
    log.info(
        "published %d records, %d of them released by aliases; %d stay rejected",
        *counts,
    )
    counts_ddl = "n_published bigint, n_released bigint, n_rejected bigint"
    workspace.save(create_report_df(spark, [counts], counts_ddl), "receipts")

    discards = spark.read.text(workspace.path("discards")).withColumn(
        "outcome", F.lit("rejected")
    )
    outcome = F.when(is_released, "released").otherwise("accepted")
    outputs = [
        json_values.with_decoded_fields(
            messages.withColumn("outcome", outcome), "value", PERSON_DDL
        ),
        json_values.with_decoded_fields(
            discards, "value", f"{metadata_ddl}, {PERSON_DDL}"
        ),
    ]
    return union_all(outputs).select(
        extract_file_id("source_file").alias("file_id"),
        F.col("source_position").cast("int").alias("position"),
        *people.PERSON_FIELDS,
        F.col(MAPPED).alias("mapped"),
        "outcome",
    )


def intake_without_resends(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Ingest two landing directories over several runs, skipping duplicate files.

    A file is marked `resent` if an earlier file from any directory or run has the same records,
    ignoring order and formatting. Returns each file's status, the original it duplicates, and its
    published record count.
    """
    workspace = Workspace(spark, "first-deliveries")
    flow = people.load_bundled_flow("first_deliveries")
    settings = people.build_run_settings(workspace)
    ledger = DeliveryLedger(spark, workspace.path("ledger"))
    tables = {
        source.name: people.read(spark, data_dir, source.name)
        for source in flow.sources
    }
    arrivals = union_all(
        files.select(
            F.lit(name).alias("source"),
            landed_file_name().alias("file_name"),
            F.struct("landed_at", F.lit(name), "file_id").alias("arrival"),
        )
        for name, files in tables.items()
    )
    landed_at = F.col("landed_at")
    for start, end in pairwise([None, *cutoffs, None]):
        in_run = (landed_at >= start if start else F.lit(True)) & (
            landed_at < end if end else True
        )
        landing_args = [
            (df.filter(in_run), workspace.empty(f"landing/{n}"))
            for n, df in tables.items()
        ]
        run_in_parallel(spark, land_files, landing_args)
        run_without_resends(spark, flow, settings, ledger, arrivals)

    status_ddl = (
        "file_name string, status string, original_source string, original_file string"
    )
    statuses = read_files(
        spark, workspace.path("statuses"), "json", f"{status_ddl}, source string"
    )
    published_counts = (
        settings.broker.messages(
            spark, PERSON_TOPIC, f"{SOURCE_NAME} string, source_file string"
        )
        .groupBy(
            F.col(SOURCE_NAME).alias("source"), F.col("source_file").alias("file_name")
        )
        .count()
    )
    return statuses.join(
        published_counts.hint("merge"), ["source", "file_name"], "left"
    ).select(
        "source",
        extract_file_id("file_name").alias("file_id"),
        F.expr("if(status IN ('read', 'resent'), status, 'broken') AS status"),
        "original_source",
        extract_file_id("original_file").alias("original_file_id"),
        F.zeroifnull(F.col("count")).alias("n_published"),
    )


def run_schemaless_intake(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Ingest the `landing` directory without a schema and return all output records.

    Each `record` is a map of keys to JSON values, as stored in its `sink`.
    """
    run_spec(spark, people.read_bundled_spec("open_intake"), settings)
    outputs = {
        "topic": settings.broker.messages(spark, PERSON_TOPIC),
        "discards": spark.read.text(join(settings.output_root, "discards")),
    }
    lines = union_all(
        df.withColumn("sink", F.lit(sink)) for sink, df in outputs.items()
    )
    return json_values.with_parsed_object(lines, "value", "record").select(
        "sink", "record"
    )
