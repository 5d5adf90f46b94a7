"""Shared job utilities: the person schema and checks, table readers and bundled specs."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowsieve import storage
from rowsieve.operators.validate import ERROR_COLUMN, ERROR_TYPE, Check, Verdict
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Dataflow, parse_spec
from rowsieve.sinks.topics import FolderBroker, KafkaBroker
from rowsieve.sources.landing import is_source_file
from rowsieve.storage import Workspace

PERSON_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("age", LongType()),
        StructField("office", StringType()),
    ]
)
PERSON_FIELDS = tuple(PERSON_SCHEMA.names)
PERSON_DDL = "name string, age bigint, office string"
ERRORS_DDL = f"{ERROR_COLUMN} {ERROR_TYPE.simpleString()}"

# A valid person record has a non-empty office and a non-null age.
PERSON_CHECKS = (Check("office", "notEmpty"), Check("age", "notNull"))

PERSON_TOPIC = "person"

# Spark config key for the Kafka bootstrap servers used by every job that publishes.
BOOTSTRAP_SERVERS_KEY = "spark.rowsieve.kafka.bootstrap.servers"

# End of the March-April delivery period. Using it as the run timestamp keeps output deterministic.
CLOSING_TIME = datetime(2024, 5, 1, tzinfo=UTC)

# Tables that a spec can reference as a source.
SOURCE_TABLES = ("person_events", "person_profiles", "offices")

# Tables that store delivered files, one file per row.
DELIVERY_TABLES = ("person_files", "partner_files", "bulk_files")


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_source_files(
    spark: SparkSession, data_dir: str, table: str = "person_files"
) -> DataFrame:
    """Read the archived files whose names qualify them for ingestion."""
    return read(spark, data_dir, table).filter(is_source_file(F.col("file_name")))


def person_verdict(df: DataFrame) -> Verdict:
    return Verdict(df.schema, PERSON_CHECKS)


def expected_sink(df: DataFrame) -> Column:
    return F.when(person_verdict(df).accepted, "topic").otherwise("discards")


def errors_as_json() -> Column:
    return F.to_json(ERROR_COLUMN).alias("errors")


def read_bundled_spec(name: str) -> str:
    return (
        resources.files("rowsieve.jobs")
        .joinpath("specs", f"{name}.json")
        .read_text("utf-8")
    )


def load_bundled_flow(name: str) -> Dataflow:
    (flow,) = parse_spec(read_bundled_spec(name))
    return flow


def source_table_paths(data_dir: str) -> dict[str, str]:
    return {name: table_path(data_dir, name) for name in SOURCE_TABLES}


def create_broker(workspace: Workspace) -> FolderBroker:
    """Create a file-based broker in `workspace` that also forwards to Kafka, if configured."""
    servers = workspace.spark.conf.get(BOOTSTRAP_SERVERS_KEY, None)
    return FolderBroker(
        workspace.path("topics"), KafkaBroker(servers) if servers else None
    )


def build_run_settings(
    workspace: Workspace, data_dir: str | None = None, **overrides
) -> RunSettings:
    """Build run settings with directories and topics under `workspace`, then apply `overrides`.

    Sources are read from the tables in `data_dir` if given, otherwise from workspace directories.
    """
    settings = RunSettings(
        input_root=workspace.root,
        tables=source_table_paths(data_dir) if data_dir else None,
        output_root=workspace.root,
        broker=create_broker(workspace),
        run_time=CLOSING_TIME,
        concurrent_sinks=4,
    )
    return replace(settings, **overrides)
