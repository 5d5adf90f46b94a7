"""Open a spec's source as named datasets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.errors import BrokenFilesError, WiringError
from rowsieve.functions.fields import unknown_name_error
from rowsieve.functions.json_values import WHOLE_TEXT_BYTES
from rowsieve.functions.records import SIDECAR_METADATA, EXTRA_KEYS_COLUMN
from rowsieve.plans.spec import Source
from rowsieve.sources import inference, json_arrays
from rowsieve.sources.json_files import parse_files
from rowsieve.sources.landing import NO_FILE_AGE_LIMIT, LandingZone

Datasets = dict[str, DataFrame]

# Formats handled by Spark's built-in readers. JSON means a landing folder of JSON array files.
_SPARK_FORMATS = {"JSONL": "json", "CSV": "csv", "PARQUET": "parquet", "ORC": "orc"}

# Allowed values for each JSON source option. The first is the default.
_OPTION_CHOICES = {
    "onBroken": ("fail", "skip"),
    "onMisfit": ("break", "flag"),
    "extraKeys": ("drop", "keep"),
    "origin": (False, True),
    "digest": (False, True),
    "cache": (True, False),
}

# Numeric JSON source options, as (default, maximum).
_NUMERIC_OPTIONS = {
    "splitAbove": (WHOLE_TEXT_BYTES, WHOLE_TEXT_BYTES),
    "maxColumns": (inference.MAX_COLUMNS, 10_000),
}

_MAX_NAMES_IN_ERROR = 5


def holds_json_arrays(source: Source) -> bool:
    return source.format.upper() == "JSON"


def dataset_names(source: Source) -> tuple[str, ...]:
    """Return a source's dataset names: its records and, for JSON, all files and broken files."""
    if holds_json_arrays(source):
        _parse_json_options(source)
        return source.name, f"{source.name}_files", f"{source.name}_broken"
    if source.format.upper() not in _SPARK_FORMATS:
        raise unknown_name_error("format", source.format, ["JSON", *_SPARK_FORMATS])
    return (source.name,)


def parse_declared_schema(source: Source) -> StructType | None:
    if source.schema is None:
        return None
    try:
        schema = StructType.fromDDL(source.schema)
    except AnalysisException as error:
        raise WiringError(
            f"source {source.name!r} has an invalid schema: {error}"
        ) from error
    if not isinstance(schema, StructType):
        raise WiringError(f"the schema of source {source.name!r} must list columns")
    return schema


@contextmanager
def open_source(
    spark: SparkSession, source: Source, path: str, wanted: Iterable[str] = ()
) -> Iterator[Datasets]:
    """Yield a source's datasets. Parsed JSON files are shared by all sinks within the block.

    If their schema is inferred, the `wanted` fields become columns no matter how rare they are.
    """
    if holds_json_arrays(source):
        contents_df = JsonSource(source).landing(spark, path).bodies()
        with open_files(contents_df, source, wanted=wanted) as datasets:
            yield datasets
    else:
        yield {source.name: read_table(spark, source, path)}


def read_table(
    spark: SparkSession, source: Source, path: str, as_stream: bool = False
) -> DataFrame:
    """Read a source with a built-in Spark reader. A malformed line fails the run by default."""
    options = {"mode": "FAILFAST", **source.options}
    file_format = _SPARK_FORMATS[source.format.upper()]
    schema = parse_declared_schema(source)
    try:
        if not as_stream:
            return spark.read.load(path, file_format, schema, **options)
        schema = schema or spark.read.load(path, file_format, **options).schema
        return spark.readStream.load(
            path, file_format, schema, **(NO_FILE_AGE_LIMIT | options)
        )
    except AnalysisException as error:
        raise WiringError(f"source {source.name!r} cannot be read: {error}") from error


@contextmanager
def open_files(
    files: DataFrame,
    source: Source,
    keep: Sequence[str] = (),
    wanted: Iterable[str] = (),
) -> Iterator[Datasets]:
    """Like `open_source`, but for a DataFrame of JSON files as accepted by `parse_files`.

    `keep` lists additional columns of `files` to carry over to the records.
    """
    json_source = JsonSource(source)
    cache = json_source.options["cache"]
    with parse_files(
        files, json_source.binding_schema, cache, json_source.is_exact
    ) as parsed:
        file_lists = json_source.file_lists(parsed.files)
        keep_columns = [*keep, *json_source.origin]
        if json_source.schema is not None:
            records_df = json_source.declared_records(parsed.arrays, keep_columns)
        else:
            reserved_names = [*keep, *json_source.origin_names]
            max_columns = json_source.options["maxColumns"]
            inferred = inference.infer_schema(
                parsed.arrays, wanted, reserved_names, max_columns
            )
            if not inferred.schema.names:
                raise WiringError(
                    f"source {source.name!r} has no keys; declare its schema"
                )
            records_df = inference.read_inferred_records(
                parsed.arrays, inferred, keep_columns
            )
        yield {source.name: records_df, **file_lists}


class JsonSource:
    """Reads a JSON source according to its schema and options."""

    def __init__(self, source: Source):
        self.name, *self._lists = dataset_names(source)
        self.options = _parse_json_options(source)
        self.schema = parse_declared_schema(source)
        self.origin_names = (
            json_arrays.LINEAGE_COLUMNS if self.options["origin"] else ()
        )
        for field in self.options["aliases"]:
            if field not in self.schema.names:
                raise unknown_name_error("field", field, self.schema.names)

    @property
    def binding_schema(self) -> StructType | None:
        """The enforced schema, if any. A file that does not conform to it is marked as broken."""
        return self.schema if self.options["onMisfit"] == "break" else None

    @property
    def is_exact(self) -> bool:
        """Whether undeclared keys are needed, which requires parsing every value losslessly."""
        return self.schema is None or _needs_extra_keys(self.options)

    @property
    def needs_one_pass(self) -> bool:
        """Whether to read in one pass. Inference takes several; without `cache` each sink rereads."""
        return self.schema is not None and self.options["cache"]

    def landing(
        self, spark: SparkSession, path: str, manifest_df: DataFrame | None = None
    ) -> LandingZone:
        return LandingZone(spark, path, self.options["splitAbove"], manifest_df)

    @property
    def origin(self) -> list[Column]:
        renames = zip(("file_name", "source_position"), self.origin_names)
        return [
            F.col(column).alias(name, metadata=SIDECAR_METADATA)
            for column, name in renames
        ]

    def declared_records(
        self,
        audited_df: DataFrame,
        keep: json_arrays.KeepColumns,
        every_file: bool = False,
    ) -> DataFrame:
        read_args = audited_df, self.schema, keep, every_file
        if self.options["onMisfit"] == "flag":
            return json_arrays.read_flagged_records(*read_args)
        if not self.is_exact:
            return json_arrays.read_records(*read_args)
        extra_args = self.options["aliases"], self.options["digest"]
        records_df = json_arrays.read_records_with_extra_keys(*read_args, *extra_args)
        return (
            records_df
            if self.options["extraKeys"] == "keep"
            else records_df.drop(EXTRA_KEYS_COLUMN)
        )

    def file_lists(self, files: DataFrame) -> Datasets:
        """Return the all-files and broken-files datasets. Raise on broken files unless skipped."""
        broken_df = files.filter(F.col("status") != json_arrays.STATUS_READ).drop(
            "n_records"
        )
        if self.options["onBroken"] == "fail" and (n_broken := broken_df.count()):
            examples = (
                broken_df.select("file_name")
                .orderBy("file_name")
                .take(_MAX_NAMES_IN_ERROR)
            )
            raise BrokenFilesError(
                self.name, n_broken, [row.file_name for row in examples]
            )
        return dict(zip(self._lists, (files, broken_df), strict=True))


def _needs_extra_keys(options: dict) -> bool:
    return (
        options["extraKeys"] == "keep" or options["digest"] or bool(options["aliases"])
    )


def _parse_json_options(source: Source) -> dict:
    options = {"aliases": {}} | {
        name: values[0] for name, values in (_OPTION_CHOICES | _NUMERIC_OPTIONS).items()
    }
    for name, value in source.options.items():
        if name not in options:
            raise unknown_name_error("JSON source option", name, options)
        if name in _OPTION_CHOICES and value not in _OPTION_CHOICES[name]:
            raise WiringError(
                f"{name} must be one of {_OPTION_CHOICES[name]}, not {value!r}"
            )
        if name in _NUMERIC_OPTIONS and not (
            type(value) is int and 0 < value <= _NUMERIC_OPTIONS[name][1]
        ):
            raise WiringError(
                f"{name} must be 1 to {_NUMERIC_OPTIONS[name][1]}, not {value!r}"
            )
        if name == "aliases" and not _is_dict_of_string_lists(value):
            raise WiringError("aliases must give a list of keys for each field")
    options |= source.options
    if source.schema is None and (options["aliases"] or options["digest"]):
        raise WiringError(
            f"source {source.name!r} needs a schema for aliases and digests"
        )
    if options["onMisfit"] == "flag" and (
        source.schema is None or _needs_extra_keys(options)
    ):
        raise WiringError(
            "misfits can be flagged only against a complete declared schema"
        )
    return options


def _is_dict_of_string_lists(value: object) -> bool:
    return isinstance(value, dict) and all(
        isinstance(keys, list) and all(isinstance(key, str) for key in keys)
        for keys in value.values()
    )
