"""Records with typed columns plus an extra-keys map for data the columns cannot represent.

An object at any depth may have this map in its `EXTRA_KEYS_COLUMN` field. It holds keys that have
no column, and the original value of any key whose column would lose information, such as a
30-digit number in a double column. Validation runs on the columns. JSON outputs merge the map's
values back under their original keys, and other formats serialize each map as a JSON string.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowsieve.frames import quote
from rowsieve.functions import json_values
from rowsieve.functions.json_text import MARKER

EXTRA_KEYS_COLUMN = "_carried_keys"

VARIANT_MAP_TYPE = MapType(StringType(), VariantType())
VARIANT_ARRAY_TYPE = ArrayType(VariantType())

# Field metadata: an extra-keys entry with the same name overrides this column in JSON output. A
# step that replaces the column drops this metadata, so the new value takes precedence.
APPROXIMATE_METADATA = {"approximate": True}

# Field metadata: the column describes a record and is sent alongside its message, not in the payload.
SIDECAR_METADATA = {"beside": True}

# Numbers with up to 15 digits round-trip through a double without loss.
MAX_SAFE_DIGITS = 15
HIGH_PRECISION_PATTERN = f"[0-9.]{{{MAX_SAFE_DIGITS + 1}}}"


def has_extra_keys_field(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return has_extra_keys_field(data_type.elementType)
    return isinstance(data_type, StructType) and EXTRA_KEYS_COLUMN in data_type.names


def add_extra_keys_field(schema: StructType) -> StructType:
    """Extend `schema` with a map for undeclared keys and for values its types would alter."""

    def annotate_field(field: StructField) -> StructField:
        is_exact = isinstance(field.dataType, (IntegralType, BooleanType))
        return StructField(
            field.name,
            field.dataType,
            metadata={} if is_exact else APPROXIMATE_METADATA,
        )

    return StructType(
        [*map(annotate_field, schema), StructField(EXTRA_KEYS_COLUMN, VARIANT_MAP_TYPE)]
    )


def get_sidecar_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.metadata == SIDECAR_METADATA]


def key_path(parent: str, key: str | None) -> str:
    """Return the path of `key` under `parent`, or of the array's elements if `key` is None."""
    return f"{parent}[]" if key is None else f"{parent}.{quote(key)}"


def key_path_column(parent: Column, key: Column) -> Column:
    segment = F.concat(F.lit(".`"), F.replace(key, F.lit("`"), F.lit("``")), F.lit("`"))
    return F.concat(parent, F.coalesce(segment, F.lit("[]")))


def extract_object_fields(entries: Column, schema: StructType) -> list[Column]:
    """Split an object map into the columns of `schema` and an extra-keys map that omits nulls."""
    data_fields = [field for field in schema if field.name != EXTRA_KEYS_COLUMN]
    approx_fields = [
        field for field in data_fields if field.metadata == APPROXIMATE_METADATA
    ]
    string_keys = [
        field.name for field in approx_fields if isinstance(field.dataType, StringType)
    ]
    exact_keys = [
        field.name for field in data_fields if field.metadata != APPROXIMATE_METADATA
    ]

    def is_extra_entry(key: Column, value: Column) -> Column:
        text = value.try_cast("string")
        # An oversized key is encoded as two entries: its name (suffix "a") and its value (suffix "b").
        paired_value = entries[F.regexp_replace(key, "a$", "b")]
        return (
            F.when(key.isin(exact_keys) | F.is_variant_null(value), False)
            .when(key.isin(string_keys), text.contains(MARKER))
            .when(
                key.isin([field.name for field in approx_fields]),
                text.rlike(f"{MARKER}|{HIGH_PRECISION_PATTERN}"),
            )
            .when(key.startswith(f"{MARKER}k"), ~F.is_variant_null(paired_value))
            .otherwise(True)
        )

    columns = [
        _cast_to_type(entries[f.name], f.dataType).alias(f.name, metadata=f.metadata)
        for f in data_fields
    ]
    return [*columns, F.map_filter(entries, is_extra_entry).alias(EXTRA_KEYS_COLUMN)]


def _cast_to_type(value: Column, data_type: DataType) -> Column:
    if not has_extra_keys_field(data_type):
        return json_values.convert_variant(value, data_type)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast(VARIANT_ARRAY_TYPE),
            lambda item: _cast_to_type(item, data_type.elementType),
        )
    return json_values.once(
        value.try_cast(VARIANT_MAP_TYPE),
        lambda entries: F.when(
            entries.isNotNull(), F.struct(*extract_object_fields(entries, data_type))
        ),
    )


def transform_extra_keys(
    value: Column,
    data_type: DataType,
    func: Callable[[Column, str], Column],
    path: str = "",
) -> Column:
    """Recursively replace each extra-keys map in `value` with `func(map, object_path)`."""
    if isinstance(data_type, ArrayType):
        child_args = data_type.elementType, func, key_path(path, None)
        return F.transform(value, lambda item: transform_extra_keys(item, *child_args))
    result = value.withField(EXTRA_KEYS_COLUMN, func(value[EXTRA_KEYS_COLUMN], path))
    for field in filter(lambda field: has_extra_keys_field(field.dataType), data_type):
        child_args = field.dataType, func, key_path(path, field.name)
        result = result.withField(
            quote(field.name), transform_extra_keys(value[field.name], *child_args)
        )
    return result


def extra_key_paths(value: Column, data_type: DataType, path: str = "") -> Column:
    """Return the paths of all extra keys in `value`, at any depth. Never null."""
    if isinstance(data_type, ArrayType):
        child_args = data_type.elementType, key_path(path, None)
        paths = F.flatten(
            F.transform(value, lambda item: extra_key_paths(item, *child_args))
        )
    else:
        direct_paths = F.transform(
            F.map_keys(value[EXTRA_KEYS_COLUMN]),
            lambda key: key_path_column(F.lit(path), key),
        )
        nested_paths = [
            extra_key_paths(
                value[field.name], field.dataType, key_path(path, field.name)
            )
            for field in data_type
            if has_extra_keys_field(field.dataType)
        ]
        paths = F.concat(direct_paths, *nested_paths)
    return F.coalesce(paths, F.array())


def record_to_json(schema: StructType, options: Mapping[str, str]) -> Column:
    """Serialize the columns of `schema` as one JSON object, merging in the extra keys."""
    columns = {field.name: F.col(quote(field.name)) for field in schema}
    if not has_extra_keys_field(schema):
        return F.to_json(F.struct(*columns.values()), dict(options))
    return json_values.unwrap_json(_object_to_json(columns, schema, dict(options)))


def _object_to_json(values, schema: StructType, options: dict[str, str]) -> Column:
    data_fields = [field for field in schema if field.name != EXTRA_KEYS_COLUMN]
    extra_keys = values[EXTRA_KEYS_COLUMN]

    def get_output_column(field: StructField) -> Column:
        if field.metadata == APPROXIMATE_METADATA:
            return F.when(extra_keys[field.name].isNull(), values[field.name]).alias(
                field.name
            )
        return values[field.name].alias(field.name)

    def iter_json_fragments() -> Iterator[Column]:
        for is_nested, fields in groupby(
            data_fields, lambda field: has_extra_keys_field(field.dataType)
        ):
            if not is_nested:
                yield F.to_json(F.struct(*map(get_output_column, fields)), options)
                continue
            for field in fields:
                nested_json = _value_to_json(
                    values[field.name], field.dataType, options
                )
                prefix = f"{{{json.dumps(field.name, ensure_ascii=False)}:"
                yield F.concat(F.lit(prefix), nested_json, F.lit("}"))
        exact_keys = [
            field.name
            for field in data_fields
            if field.metadata != APPROXIMATE_METADATA
        ]
        remaining = (
            F.map_filter(extra_keys, lambda key, _: ~key.isin(exact_keys))
            if exact_keys
            else extra_keys
        )
        yield F.to_json(remaining)

    # JSON never contains a raw NUL, so it is a safe delimiter for merging fragments into one object.
    text = F.concat_ws("\0", *iter_json_fragments())
    for boundary, replacement in {"{}\0": "", "\0{}": "", "}\0{": ","}.items():
        text = F.replace(text, F.lit(boundary), F.lit(replacement))
    return text


def _value_to_json(
    value: Column, data_type: DataType, options: dict[str, str]
) -> Column:
    if isinstance(data_type, StructType):
        return F.when(value.isNotNull(), _object_to_json(value, data_type, options))
    items = F.transform(
        value, lambda item: _value_to_json(item, data_type.elementType, options)
    )
    return F.concat(F.lit("["), F.array_join(items, ",", "null"), F.lit("]"))


def serialize_extra_keys(df: DataFrame) -> DataFrame:
    """Serialize every extra-keys map to a JSON string, for formats with a fixed schema."""

    def serialize_map(extra_keys: Column, _: str = "") -> Column:
        return json_values.unwrap_json(F.to_json(extra_keys))

    nested_columns = {
        field.name: transform_extra_keys(
            F.col(quote(field.name)), field.dataType, serialize_map
        )
        for field in df.schema
        if has_extra_keys_field(field.dataType)
    }
    return df.withColumns(
        {EXTRA_KEYS_COLUMN: serialize_map(F.col(EXTRA_KEYS_COLUMN)), **nested_columns}
    )
