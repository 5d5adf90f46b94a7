"""Jobs that inspect landing zone files: their records, schemas and parse failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowsieve.frames import cached, run_in_parallel, union_all
from rowsieve.functions.json_values import truncate_long_integers
from rowsieve.functions.records import record_to_json
from rowsieve.functions.time import utc_day
from rowsieve.jobs import people
from rowsieve.jobs.people import PERSON_SCHEMA, PERSON_CHECKS, PERSON_FIELDS
from rowsieve.operators.uniqueness import find_key_conflicts
from rowsieve.operators.validate import Verdict
from rowsieve.plans.dataflow import run_dataflow
from rowsieve.sources import inference, json_arrays
from rowsieve.sources.json_files import parse_landing
from rowsieve.sources.landing import (
    LandingZone,
    extract_file_id,
    is_source_file,
    land_files,
)
from rowsieve.sources.recovery import recover_records
from rowsieve.storage import Workspace

_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "integer",
    "DECIMAL": "fraction",
    "DOUBLE": "fraction",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _select_with_origin(records_df: DataFrame, *columns: str) -> DataFrame:
    position = F.col("source_position").cast("int").alias("position")
    return records_df.select(
        extract_file_id("source_file").alias("file_id"), position, *columns
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read status, record count and reject count of every delivered file."""
    is_source = is_source_file(F.col("file_name"))
    files_df = people.read(spark, data_dir, "person_files").select(
        "file_id",
        is_source.alias("is_source"),
        F.when(is_source, F.col("body")).alias("body"),
    )
    rejects = F.filter(
        json_arrays.cast_elements(PERSON_SCHEMA),
        lambda record: Verdict(PERSON_SCHEMA, PERSON_CHECKS, within=record).rejected,
    )
    return json_arrays.audit_files(files_df, PERSON_SCHEMA).select(
        "file_id",
        F.when(F.col("is_source"), F.col("status"))
        .otherwise("skipped")
        .alias("status"),
        "n_records",
        F.when(F.col("n_records").isNotNull(), F.size(rejects).cast("long")).alias(
            "n_rejected"
        ),
    )


def landing_manifest(
    spark: SparkSession, data_dir: str, *, split_above: int = 1 << 20
) -> DataFrame:
    """Land the files of all three delivery tables and return each directory's manifest.

    Reports the size of each pending file and whether it will be split across tasks, without
    opening any file.
    """
    workspace = Workspace(spark, "landing-manifest")

    def build_manifest(table: str) -> DataFrame:
        land_files(people.read(spark, data_dir, table), workspace.path(table))
        return LandingZone(spark, workspace.path(table)).manifest.select(
            F.lit(table).alias("folder"),
            extract_file_id("file_name").alias("file_id"),
            F.col("size").alias("n_bytes"),
            (F.col("size") > split_above).alias("is_split"),
        )

    return union_all(
        run_in_parallel(
            spark, build_manifest, [[table] for table in people.DELIVERY_TABLES]
        )
    )


def scan_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone into one DataFrame with each record's source file and position.

    `email` is read only if it is a string. Unlike the person fields, a type mismatch in it does
    not invalidate the file.
    """
    landing_dir = Workspace(spark, "scan-arrays").path("landing")
    land_files(people.read(spark, data_dir, "person_files"), landing_dir)
    with parse_landing(
        LandingZone(spark, landing_dir), PERSON_SCHEMA, cache=False
    ) as parsed:
        records_df = json_arrays.read_flagged_records(
            parsed.arrays.withColumnRenamed("file_name", "source_file"),
            StructType([*PERSON_SCHEMA, StructField("email", StringType())]),
            keep=["source_file", "source_position"],
        )
    return _select_with_origin(records_df, *PERSON_FIELDS, "email")


def scan_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing zone with the declared schema, listing type mismatches in `misfits`."""
    workspace = Workspace(spark, "scan-declared")
    land_files(people.read(spark, data_dir, "person_files"), workspace.path("landing"))
    run_dataflow(
        spark,
        people.load_bundled_flow("declared_people"),
        people.build_run_settings(workspace),
    )
    return _select_with_origin(
        spark.read.parquet(workspace.path("typed")), *PERSON_FIELDS, "misfits"
    )


def scan_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and the non-null and null counts of every top-level key."""
    files_df = people.read_source_files(spark, data_dir).select("body")
    field_stats_df = Workspace(spark, "scan-inferred").save(
        json_arrays.explode_record_keys(json_arrays.audit_files(files_df))
        .withColumn("stored_type", F.nullif(F.col("stored_type"), F.lit("VOID")))
        .groupBy("field", "stored_type")
        .agg(
            F.count("stored_type").alias("n_values"),
            F.count_if("opens_record").alias("n_opened"),
        ),
        "fields",
    )
    n_records = field_stats_df.agg(F.sum("n_opened")).scalar()
    return (
        field_stats_df.filter("field IS NOT NULL")
        .groupBy("field")
        .agg(
            F.collect_set("stored_type").alias("seen"),
            F.sum("n_values").alias("n_values"),
        )
        .select(
            "field",
            F.coalesce(inference.inferred_type("seen"), F.lit("string")).alias(
                "inferred_type"
            ),
            "n_values",
            (n_records - F.col("n_values")).alias("n_null"),
        )
    )


def _parse_files_lossless(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    files_df = people.read_source_files(spark, data_dir, table)
    return json_arrays.audit_files(
        files_df.selectExpr("file_id AS source_id", "body"), exact=True
    )


def scan_inferred_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record with an inferred schema and return it serialized as JSON.

    Previews the effect of schema inference before publishing: nulls are omitted, integers in a
    floating-point column are widened, and other mixed types are coerced to strings.
    """
    lineage_cols = ["source_id", "source_position"]
    with cached(_parse_files_lossless(spark, data_dir, "person_files")) as audited_df:
        inferred = inference.infer_schema(audited_df, reserved=lineage_cols)
        records_df = inference.read_inferred_records(audited_df, inferred, lineage_cols)
    return records_df.select(
        F.col("source_id").alias("file_id"),
        F.col("source_position").cast("int").alias("position"),
        record_to_json(inferred.schema, {}).alias("record"),
    )


def nested_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all keys in the partner files, including nested ones, with their types and columns.

    Keys without a column are passed through. Keys flagged `is_mixed` have values of several types,
    which schema inference coerces to strings; resolve these with the data producers.
    """
    with cached(_parse_files_lossless(spark, data_dir, "partner_files")) as audited_df:
        return inference.infer_schema(audited_df, wanted=PERSON_FIELDS).keys()


def schema_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types delivered each day, flagging each pair's first occurrence."""
    files_df = people.read_source_files(spark, data_dir).select(
        "file_id",
        utc_day("landed_at").alias("day"),
        truncate_long_integers(F.col("body")).alias("body"),
    )
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    first_day = F.min("day").over(Window.partitionBy("field", "json_type"))
    return (
        json_arrays.explode_record_keys(
            json_arrays.audit_files(files_df), keep=["file_id", "day"]
        )
        .filter("field IS NOT NULL")
        .groupBy(
            "day", "field", type_map[F.col("stored_type")].alias("json_type"), "file_id"
        )
        .count()
        .groupBy("day", "field", "json_type")
        .agg(F.sum("count").alias("n_records"), F.count("*").alias("n_files"))
        .withColumn("is_new", F.col("day") == first_day)
    )


def recover_json_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover person records from files that are truncated or use a different JSON layout."""
    files_df = people.read_source_files(spark, data_dir).select("file_id", "body")
    return recover_records(files_df, PERSON_SCHEMA, keep=["file_id"])


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file under another name and would be ingested twice.

    Files are compared by SHA-256 digest to avoid shuffling their contents. Files with no records
    are excluded.
    """
    files_df = people.read_source_files(spark, data_dir).select(
        "file_id", F.sha2("body", 256).alias("digest"), "body"
    )
    audited_df = json_arrays.audit_files(files_df, PERSON_SCHEMA).filter(
        "n_records > 0"
    )
    digests_df = Workspace(spark, "resent-files").save(
        audited_df.drop("document", "status"), "digests"
    )
    return find_key_conflicts(digests_df, "digest", "file_id").selectExpr(
        "file_id", "kept_id AS first_file_id", "n_sharing AS n_deliveries", "n_records"
    )


def misnamed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each undeclared key, count how often its records are missing each person field.

    A `share` close to 1 suggests that a producer uses the key as an alias for that field, and that
    mapping it would let those records pass validation.
    """
    files_df = people.read_source_files(spark, data_dir).select("body")
    non_null_keys = F.map_keys(
        F.map_filter("record", lambda _, value: ~F.is_variant_null(value))
    )
    declared_fields = F.lit(list(PERSON_FIELDS))
    missing_counts = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(~F.array_contains("keys", field)).alias("n_lacking"),
        )
        for field in PERSON_FIELDS
    ]
    return (
        json_arrays.read_records_as_maps(json_arrays.audit_files(files_df))
        .select(non_null_keys.alias("keys"))
        .withColumn("key", F.explode(F.array_except("keys", declared_fields)))
        .groupBy("key")
        .agg(F.count("*").alias("n_records"), F.array(*missing_counts).alias("fields"))
        .select("key", "n_records", F.inline("fields"))
        .selectExpr(
            "key", "field", "n_records", "n_lacking", "n_lacking / n_records AS share"
        )
    )
