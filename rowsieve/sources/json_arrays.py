"""Parse files that each contain one JSON array of objects into records.

The input is any DataFrame with a `body` column, so these functions work for landing folders, file
streams and delivery archives. None of them shuffles records.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from rowsieve.frames import with_column_evaluated_once
from rowsieve.functions import json_values
from rowsieve.functions.aliases import Aliases, resolve_aliases, apply_aliases
from rowsieve.functions.canonical import content_digest
from rowsieve.functions.records import (
    SIDECAR_METADATA,
    VARIANT_MAP_TYPE,
    add_extra_keys_field,
    extract_object_fields,
)

STATUS_READ = "read"

# Ordered from worst to best.
STATUSES = ("not_json", "not_array", "bad_types", STATUS_READ)

# Record metadata columns: lineage, applied aliases and content digest.
LINEAGE_COLUMNS = ("source_file", "source_position")
MAPPED, DIGEST = "mapped_keys", "content_digest"

KeepColumns = Sequence[str | Column]


def audit_files(
    files: DataFrame, schema: StructType | None = None, exact: bool = False
) -> DataFrame:
    """Replace `body` with the parsed `document` and add the first matching `status`.

    - `not_json`: not exactly one standard JSON value
    - `not_array`: not an array, or an array with a non-object element
    - `bad_types`: a value does not match its field's type in `schema`
    - `read`: the file is readable, and `n_records` is its element count
    """
    schema = schema or StructType()
    document = F.col("document")
    elements = F.col("_elements")
    parsed_df = json_values.with_parsed_json(files, "document", "body", exact)
    parsed_df = with_column_evaluated_once(
        parsed_df.drop("body"), "_elements", raw_elements(schema)
    )
    status = (
        F.when(~json_values.is_valid(document), "not_json")
        .when(elements.isNull() | F.exists(elements, F.isnull), "not_array")
        .when(
            F.exists(
                elements, lambda element: json_values.has_type_mismatch(element, schema)
            ),
            "bad_types",
        )
        .otherwise(STATUS_READ)
    )
    n_records = F.when(F.col("status") == STATUS_READ, F.size(elements).cast("long"))
    audited_df = with_column_evaluated_once(parsed_df, "status", status)
    return audited_df.withColumn("n_records", n_records).drop("_elements")


def filter_readable(audited_df: DataFrame) -> DataFrame:
    return audited_df.filter(F.col("status") == STATUS_READ)


def cast_elements(schema: DataType) -> Column:
    """Cast an audited file's `document` to an array of `schema`, giving null where that fails."""
    return json_values.cast_document(F.col("document"), ArrayType(schema))


def raw_elements(schema: StructType) -> Column:
    return cast_elements(json_values.to_variant_schema(schema))


def read_records(
    audited_df: DataFrame,
    schema: StructType,
    keep: KeepColumns = (),
    keep_all_files: bool = False,
) -> DataFrame:
    """Return one row per element of the readable files: the `keep` columns, then `schema` fields.

    `keep` may reference the file columns and `source_position`, the element's index in its file.
    With `keep_all_files`, a file that produces no records gets a row of nulls with no position.

    Key matching is case-sensitive, and missing keys are null. Spark cannot distinguish columns
    that differ only in case, so the later of two such keys gets a numeric suffix.
    """
    elements = explode_elements(audited_df, schema, keep_all_files)
    names = _make_unique_names(schema.names, taken=elements.select(*keep).columns)
    renamed_schema = StructType(
        [StructField(n, f.dataType) for n, f in zip(names, schema)]
    )
    renamed_df = elements.withColumn("_record", F.col("_record").cast(renamed_schema))
    return renamed_df.select(*keep, *json_values.unpack_struct(renamed_df, "_record"))


def read_records_with_extra_keys(
    audited_df: DataFrame,
    schema: StructType,
    keep: KeepColumns = (),
    keep_all_files: bool = False,
    aliases: Aliases | None = None,
    digest: bool = False,
) -> DataFrame:
    """Like `read_records`, but keep non-null keys outside `schema` in the extra-keys map.

    Files must be parsed in exact mode. No types are inferred, so each value keeps its JSON type
    regardless of other records, and the cost is independent of key cardinality.

    `aliases` are fallbacks for fields without a usable value. Applied aliases are listed in
    `MAPPED`, and aliases are excluded from the extra keys. With `digest`, the `DIGEST` column is
    equal for input records that differ only in JSON formatting.
    """
    record, metadata_cols = F.col("_record"), []
    elements = explode_elements(audited_df, VARIANT_MAP_TYPE, keep_all_files)
    if digest:
        elements = with_column_evaluated_once(elements, "_json", F.to_json(record))
        metadata_cols.append(
            content_digest(F.col("_json")).alias(DIGEST, metadata=SIDECAR_METADATA)
        )
    if aliases:
        elements = with_column_evaluated_once(
            elements, "_taken", resolve_aliases(record, schema, aliases)
        )
        mapped_record = apply_aliases(record, F.col("_taken"), aliases)
        elements = with_column_evaluated_once(elements, "_mapped", mapped_record)
        record = F.col("_mapped")
        metadata_cols.append(
            F.array_join("_taken", ",").alias(MAPPED, metadata=SIDECAR_METADATA)
        )
    return elements.select(
        *keep,
        *metadata_cols,
        *extract_object_fields(record, add_extra_keys_field(schema)),
    )


def read_flagged_records(
    audited_df: DataFrame,
    schema: StructType,
    keep: KeepColumns = (),
    keep_all_files: bool = False,
) -> DataFrame:
    """Like `read_records`, but set type mismatches to null and list their fields in `misfits`."""
    record = F.col("_record")
    values = [
        json_values.strict_cast(record[f.name], f.dataType).alias(f.name)
        for f in schema
    ]
    mismatches = [
        F.when(json_values.misfits(record[f.name], f.dataType), f.name) for f in schema
    ]
    return explode_elements(
        audited_df, json_values.to_variant_schema(schema), keep_all_files
    ).select(*keep, *values, F.concat_ws(",", *mismatches).alias("misfits"))


def explode_elements(
    audited_df: DataFrame, element_type: DataType, keep_all_files: bool = False
) -> DataFrame:
    """Explode readable files into one row per element, adding `source_position` and `_record`.

    `opens_array` is true for exactly one row of each file or split.
    """
    elements = F.when(F.col("status") == STATUS_READ, cast_elements(element_type))
    exploded = (F.posexplode_outer if keep_all_files else F.posexplode)(elements)
    records = audited_df.select("*", exploded.alias("source_position", "_record")).drop(
        "document"
    )
    # For a split, `n_before` is the number of elements that precede it in the file.
    offset = (
        F.coalesce("n_before", F.lit(0))
        if "n_before" in audited_df.columns
        else F.lit(0)
    )
    position = F.col("source_position")
    return records.withColumns(
        {
            "source_position": position + offset.cast("long"),
            "opens_array": F.zeroifnull(position) == 0,
        }
    )


def _make_unique_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    used = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used.add(candidate.lower())
        result.append(candidate)
    return result


def read_records_as_maps(audited_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per element of the readable files: the `keep` columns and a `record` map.

    Useful for profiling keys without a schema.
    """
    record = json_values.restore_long_keys(F.col("_record")).alias("record")
    return explode_elements(audited_df, VARIANT_MAP_TYPE).select(*keep, record)


def explode_record_keys(audited_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per top-level key of each record: `field`, `stored_type` and `opens_record`.

    `opens_record` is true for exactly one row per record. An empty object produces a single row
    with a null `field`.
    """
    entries = read_records_as_maps(audited_df, keep).select(
        *keep, F.posexplode_outer("record").alias("_place", "field", "_value")
    )
    return entries.select(
        *keep,
        "field",
        json_values.stored_type(F.col("_value")).alias("stored_type"),
        F.expr("coalesce(_place, 0) = 0 AS opens_record"),
    )
