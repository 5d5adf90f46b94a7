"""Write a DataFrame to one or more directories, and read the output back."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowsieve import storage
from rowsieve.errors import DestinationExistsError
from rowsieve.frames import cached, quote
from rowsieve.functions.fields import unknown_name_error
from rowsieve.functions.records import (
    has_extra_keys_field,
    record_to_json,
    serialize_extra_keys,
)
from rowsieve.sinks.swap import replacing, recover_swaps

# Text formats default to millisecond precision.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_NESTED_JSON_OPTIONS = {"timeZone": "UTC", **MICROSECOND_TIMESTAMP_OPTIONS}

# RFC 4180 quoting without whitespace trimming. Null is written as an empty field and an empty
# string as "", so no value has to be reserved as a null marker.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_NESTED_JSON_OPTIONS,
}

FILE_FORMATS = {
    "json": {"timeZone": "UTC"},
    "csv": _LOSSLESS_CSV_OPTIONS,
    "parquet": {},
}

SAVE_MODES = ("error", "errorifexists", "default", "append", "ignore", "overwrite")

_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)

# Takes an output path and its DataFrame, and returns the DataFrame to write. Used to observe rows
# or inject failures.
WriteHook = Callable[[str, DataFrame], DataFrame]


def parse_file_format(name: str) -> str:
    if name.lower() not in FILE_FORMATS:
        raise unknown_name_error("format", name, FILE_FORMATS)
    return name.lower()


def parse_save_mode(name: str | None) -> str:
    """Normalize a case-insensitive save mode to error (default), append, ignore or overwrite."""
    mode = (name or "error").lower()
    if mode not in SAVE_MODES:
        raise unknown_name_error("save mode", name, SAVE_MODES)
    return "error" if mode in ("errorifexists", "default") else mode


def raise_if_exists(spark: SparkSession, paths: Sequence[str]) -> None:
    for path in paths:
        if storage.exists(spark, path):
            raise DestinationExistsError(f"{path} exists and the save mode is 'error'")


def _is_static_overwrite(spark: SparkSession, partition_mode: str | None) -> bool:
    """Return whether a partitioned overwrite also deletes partitions absent from the new data."""
    partition_mode = partition_mode or spark.conf.get(
        "spark.sql.sources.partitionOverwriteMode"
    )
    return partition_mode.lower() == "static"


def write_files(
    df: DataFrame,
    paths: Sequence[str],
    file_format: str,
    save_mode: str | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    in_place: bool = False,
    tap: WriteHook | None = None,
) -> list[int | None]:
    """Write a full copy of `df` to each path and return the row count per path (None if skipped).

    Rows are counted during the write. With multiple paths, `df` is cached so that all copies are
    identical. In `error` mode, nothing is written if any of the paths exists.

    `overwrite` stages every copy next to its path and then swaps them in, so a failure leaves all
    paths unchanged. With `in_place`, Spark clears each path first and no backup is kept. In every
    mode, a swap interrupted by a killed run is recovered first, consistently across all paths.

    A record's extra keys are written as top-level keys in JSON, and as a single JSON column in
    other formats.
    """
    spark = df.sparkSession
    file_format, mode = parse_file_format(file_format), parse_save_mode(save_mode)
    qualified_paths = [storage.qualify_path(spark, path) for path in paths]
    recover_swaps(spark, qualified_paths)
    if mode == "error":
        raise_if_exists(spark, paths)
    options = {**FILE_FORMATS[file_format], **(options or {})}
    if has_extra_keys_field(df.schema) and file_format == "json":
        json_line = record_to_json(df.drop(*partition_by).schema, options)
        df, file_format = df.select(json_line.alias("_line"), *partition_by), "text"
    elif has_extra_keys_field(df.schema):
        df = serialize_extra_keys(df)
    if file_format == "csv":
        df = df.select([_serialize_nested(field) for field in df.schema])

    def write_copy(output_df: DataFrame, path: str, write_path: str) -> int | None:
        if mode == "ignore" and storage.exists(spark, path):
            return None
        observation = Observation()
        observed_df = (tap(path, output_df) if tap else output_df).observe(
            observation, F.count("*").alias("n_rows")
        )
        observed_df.write.save(
            write_path, file_format, mode, list(partition_by) or None, **options
        )
        return observation.get["n_rows"]

    replaces_all = not partition_by or _is_static_overwrite(
        spark, options.get("partitionOverwriteMode")
    )
    use_staging = mode == "overwrite" and replaces_all and not in_place
    write_context = (
        replacing(spark, qualified_paths) if use_staging else nullcontext(paths)
    )
    with cached(df, enabled=len(paths) > 1) as output_df, write_context as write_paths:
        return [
            write_copy(output_df, *path_pair)
            for path_pair in zip(paths, write_paths, strict=True)
        ]


def read_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read files written by `write_files` with its default options.

    CSV output has no header, so for CSV `schema` must list every column in order.
    """
    file_format = parse_file_format(file_format)
    if file_format != "csv":
        return spark.read.load(path, file_format, schema, mode="FAILFAST")

    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_fields = [
        StructField(
            f.name,
            StringType() if isinstance(f.dataType, _NESTED_TYPES) else f.dataType,
        )
        for f in schema
    ]
    # The reader substitutes this marker for unquoted empty fields and converts only it to null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.schema(StructType(csv_fields)).options(**_LOSSLESS_CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, mode="FAILFAST", nullValue=null_marker)
    return df.select([_deserialize_nested(field) for field in schema])


def _serialize_nested(field: StructField) -> Column:
    column = F.col(quote(field.name))
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.to_json(column, _NESTED_JSON_OPTIONS).alias(field.name)
    return column


def _deserialize_nested(field: StructField) -> Column:
    column = F.col(quote(field.name))
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.from_json(column, field.dataType, _NESTED_JSON_OPTIONS).alias(
            field.name
        )
    return column
