"""Strict, type-preserving JSON parsing on top of Spark's VARIANT type.

`from_json` is permissive in ways that hide bad input: it coerces 39 into a string column and
ignores anything after the first value. These functions accept exactly one standard JSON value and
preserve each value's type. Python UDFs only process text that the JVM parser rejects or would alter.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowsieve.frames import quote, with_column_evaluated_once
from rowsieve.functions import json_text
from rowsieve.functions.json_text import MARKER, STRING_PATTERN

# Spark's parser ignores trailing content after the first value. Parsing `[<text>,"<sentinel>"]`
# detects it: the sentinel is the second element only if the text is a single value.
_END_SENTINEL = uuid.uuid4().hex

# A parsed chunk is limited to 128 MiB. Text up to a quarter of that size is guaranteed to fit.
WHOLE_TEXT_BYTES = 32 * 1024 * 1024

# Shorter text cannot exceed any of the parser's limits.
_MIN_OVER_LIMIT_BYTES = 990

# Matches a string (to skip it) or an integer literal long enough to possibly overflow 64 bits.
_STRING_OR_LONG_INTEGER = rf"({STRING_PATTERN})|(?<![\d.eE+])([1-9])\d{{18,}}+(?![.eE])"

# The VARIANT source types accepted for each declared type.
_COMPATIBLE_SOURCE_TYPES = (
    (IntegralType, ("BIGINT",)),
    (FractionalType, ("BIGINT", "DECIMAL", "DOUBLE")),
    (BooleanType, ("BOOLEAN",)),
    (ArrayType, ("ARRAY",)),
    ((StructType, MapType), ("OBJECT",)),
    (DataType, ("STRING",)),
)

_LONG_STRING_SCHEMA = f"OBJECT<{MARKER}s: ARRAY<STRING>>"

# These types can be validated from the stored type alone, at a tenth of the cost of a cast.
_PASSTHROUGH_TYPES = (StringType, LongType, BooleanType)


def _parse_with_sentinel(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def _is_single_value(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def _parse_valid_json(text: Column) -> Column:
    size_error = F.raise_error("a single JSON value is too large for Spark to parse")
    return F.coalesce(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), size_error
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _is_lossy_to_parse(text: Column) -> Column:
    has_surrogate = text.contains(r"\ud") | text.contains(r"\uD")
    has_lone_surrogate = has_surrogate & text.rlike(json_text.LONE_SURROGATE_PATTERN)
    return text.rlike(json_text.INEXACT_NUMBER_PATTERN) | has_lone_surrogate


def with_parsed_json(
    table: DataFrame, name: str, text: str, exact: bool = False
) -> DataFrame:
    """Parse column `text` once per row into a new column `name`, which is null for invalid JSON.

    The result is a document: an array of parsed chunks, with more than one only for a large JSON
    array. Size, nesting depth and token length never affect validity, but a single element over
    100 MiB raises an error. With `exact`, numbers and strings are parsed losslessly,
    and values must be read with `convert_variant` and written with `unwrap_json`.

    If an object has duplicate keys, the last value is kept. Spark only supports this through a
    session config, which this function enables; JSON without duplicate keys is unaffected.
    """
    table.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw_text = F.col(text)
    first_pass = F.col("_first")
    size_bytes = F.octet_length(raw_text)
    use_native = size_bytes <= WHOLE_TEXT_BYTES
    may_be_valid = ~use_native | (size_bytes > _MIN_OVER_LIMIT_BYTES)
    if exact:
        use_native = use_native & ~_is_lossy_to_parse(raw_text)
        may_be_valid = F.lit(True)
    split_json = partial(
        json_text.in_pieces, piece_size=WHOLE_TEXT_BYTES // 4, exact=exact
    )
    split_udf = F.arrow_udf(
        json_text.vectorize_skipping_nulls(split_json, pa.list_(pa.string())),
        "array<string>",
    )
    chunks = split_udf(F.when(~_is_single_value(first_pass) & may_be_valid, raw_text))
    document = F.when(_is_single_value(first_pass), F.array(first_pass)).otherwise(
        F.transform(chunks, _parse_valid_json)
    )
    parsed_df = with_column_evaluated_once(
        table, "_first", F.when(use_native, _parse_with_sentinel(raw_text))
    )
    return with_column_evaluated_once(parsed_df, name, document).drop("_first")


def is_valid(document: Column) -> Column:
    """Return whether the source text was exactly one standard JSON value. Never null."""
    return document.isNotNull()


def may_contain_markers(document: Column) -> Column:
    """Return whether a valid document went through the Python fallback, which adds no sentinel."""
    return ~_is_single_value(document[0])


def cast_document(document: Column, data_type: DataType) -> Column:
    """Cast the document to `data_type`. Any part that does not match the type becomes null."""

    def cast_chunk(chunk: Column) -> Column:
        return chunk.try_cast(ArrayType(data_type))[0]

    if isinstance(data_type, ArrayType):
        return F.flatten(F.transform(document, cast_chunk))
    return cast_chunk(document[0])


def with_decoded_fields(table: DataFrame, text: str, fields_ddl: str) -> DataFrame:
    """Expand a column of JSON objects, which may exceed parser limits, into `fields_ddl` columns."""
    rewrite_udf = F.arrow_udf(
        json_text.vectorize_skipping_nulls(json_text.within_limits, pa.string()),
        "string",
    )
    rewritten = rewrite_udf(
        F.when(F.octet_length(text) > _MIN_OVER_LIMIT_BYTES, F.col(text))
    )
    record = F.from_json(F.coalesce(rewritten, text), fields_ddl, {"mode": "FAILFAST"})
    decoded_df = with_column_evaluated_once(table, "_record", record)
    return decoded_df.select(
        *map(quote, table.drop(text).columns), *unpack_struct(decoded_df, "_record")
    )


def _reassemble_long_string(text: Column) -> Column:
    """Return a `when` branch that rejoins a string split into parts before it was cast."""
    parts = F.from_json(text, f"{MARKER}s array<string>")[f"{MARKER}s"]
    joined = F.regexp_replace(F.array_join(parts, ""), f"{MARKER}[je]", "")
    return F.when(text.startswith(f'{{"{MARKER}s"'), _replace_lone_surrogates(joined))


def unpack_struct(table: DataFrame, record: str) -> list[Column]:
    """Return the fields of a struct parsed without `exact`, reassembling very long strings."""

    def restore_field(field: StructField) -> Column:
        value = F.col(record)[field.name]
        is_string = isinstance(field.dataType, StringType)
        return (
            _reassemble_long_string(value).otherwise(value) if is_string else value
        ).alias(field.name)

    return list(map(restore_field, table.schema[record].dataType))


def _replace_markers(json: Column, value: str, key: str, **replacements: str) -> Column:
    """Replace the wrapped values, wrapped keys and marker-escaped characters in JSON text."""
    text = F.regexp_replace(json, rf'\{{"{MARKER}[nd]":"([^"]*+)"\}}', value)
    text = F.regexp_replace(
        text, rf'"{MARKER}k\w+a":({STRING_PATTERN}),"{MARKER}k(\w+)b":', f"{key}:"
    )
    for tag, replacement in replacements.items():
        text = F.replace(text, F.lit(MARKER + tag), F.lit(replacement))
    return text


def _restore_original_json(json: Column) -> Column:
    for token, replacement in {
        f'{{"{MARKER}s":[': "",
        f'{MARKER}j","': "",
        f'{MARKER}e"]}}': '"',
    }.items():
        json = F.replace(json, F.lit(token), F.lit(replacement))
    return _replace_markers(json, "$1", "$1", q='"', b="\\", u=r"\u")


def _replace_lone_surrogates(text: Column) -> Column:
    return F.regexp_replace(text, f"{MARKER}u....", "\ufffd")


def unwrap_json(json: Column) -> Column:
    """Return JSON text with everything that `json_text` wrapped restored to its original form."""
    return once(
        json,
        lambda text: F.when(
            text.contains(MARKER), _restore_original_json(text)
        ).otherwise(text),
    )


def to_string_variant(value: Column) -> Column:
    """Return a string VARIANT: strings are unchanged, other values are serialized to JSON."""
    serialized = unwrap_json(F.to_json(value)).cast("variant")
    return F.when(
        F.schema_of_variant(value).isin("STRING", _LONG_STRING_SCHEMA), value
    ).otherwise(serialized)


def cast_scalar(value: Column, data_type: DataType) -> Column:
    """Equivalent to `value.try_cast(data_type)`, but casts integers via text at half the cost."""
    if not isinstance(data_type, (LongType, StringType)):
        return value.try_cast(data_type)
    is_integer = F.schema_of_variant(value) == "BIGINT"
    return F.when(is_integer, F.to_json(value).cast(data_type)).otherwise(
        value.try_cast(data_type)
    )


def convert_variant(value: Column, data_type: DataType) -> Column:
    """Convert `value` to the closest `data_type` value, or null. The result contains no markers.

    For a string column, non-string values are serialized to JSON. Lone surrogates become U+FFFD.
    """
    if isinstance(data_type, (IntegralType, BooleanType)):
        return cast_scalar(value, data_type)
    if isinstance(data_type, StringType):
        text = value.try_cast(data_type)
        unwrapped = _reassemble_long_string(text).otherwise(
            _restore_original_json(_replace_lone_surrogates(text))
        )
        return F.when(text.contains(MARKER), unwrapped).otherwise(text)
    json = F.to_json(value)
    stringified = _replace_markers(
        _replace_lone_surrogates(json), '"$1"', '"$2"', q=r"\"", b=r"\\"
    )
    unwrapped = F.parse_json(F.regexp_replace(stringified, f"{MARKER}.", ""))
    return F.when(json.contains(MARKER), unwrapped).otherwise(value).try_cast(data_type)


def restore_long_keys(record: Column) -> Column:
    """Restore the original names of oversized keys in a JSON object represented as a map."""

    def restore_key(key: Column, _: Column) -> Column:
        original_key = record[F.regexp_replace(key, "b$", "a")].try_cast("string")
        return F.when(key.startswith(MARKER), original_key).otherwise(key)

    value_entries = F.map_filter(record, lambda key, _: ~key.rlike(f"^{MARKER}k.*a$"))
    has_markers = F.array_join(F.map_keys(record), "").contains(MARKER)
    return F.when(has_markers, F.transform_keys(value_entries, restore_key)).otherwise(
        record
    )


def with_parsed_object(lines_df: DataFrame, text: str, name: str) -> DataFrame:
    """Replace a column of sink-written JSON objects with map column `name`, using original keys.

    Lines too short to exceed the parser's limits are parsed natively, bypassing the Python UDF.
    Short and long lines are scanned separately, so `lines_df` should be materialized.
    """
    map_type = MapType(StringType(), VariantType())
    is_short = F.zeroifnull(F.octet_length(text)) <= _MIN_OVER_LIMIT_BYTES
    long_df = with_parsed_json(lines_df.filter(~is_short), "_document", text)
    long_df = with_column_evaluated_once(
        long_df, name, cast_document(F.col("_document"), map_type)
    ).drop("_document")
    short_df = with_column_evaluated_once(
        lines_df.filter(is_short), name, F.try_parse_json(text).try_cast(map_type)
    )
    return short_df.unionByName(
        long_df.withColumn(name, restore_long_keys(F.col(name)))
    ).drop(text)


def to_variant_schema(schema: StructType) -> StructType:
    """Return `schema` with every field typed as VARIANT, to inspect values before casting."""
    return StructType([StructField(name, VariantType()) for name in schema.names])


def stored_type(value: Column) -> Column:
    """Return the type name: VOID, BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY or OBJECT.

    BIGINT means a 64-bit integer written without a fraction or exponent.
    """
    return type_from_variant_schema(F.schema_of_variant(value))


def type_from_variant_schema(variant_schema: Column) -> Column:
    """Derive a value's `stored_type` from its `schema_of_variant` result."""
    type_name = F.regexp_extract(variant_schema, f"^OBJECT<{MARKER}[ns]|^[A-Z]+", 0)
    for tag, name in {"n": "DOUBLE", "s": "STRING"}.items():
        type_name = F.replace(type_name, F.lit(f"OBJECT<{MARKER}{tag}"), F.lit(name))
    return type_name


def _has_compatible_type(value: Column, data_type: DataType) -> Column:
    source_types = next(
        names
        for type_cls, names in _COMPATIBLE_SOURCE_TYPES
        if isinstance(data_type, type_cls)
    )
    if source_types == ("STRING",):
        return F.schema_of_variant(value).isin(*source_types, _LONG_STRING_SCHEMA)
    if isinstance(data_type, (IntegralType, BooleanType)):
        return F.schema_of_variant(value) == source_types[0]
    return stored_type(value).isin(*source_types)


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast `value` to `data_type`, or return null on a JSON type mismatch ("39" is not an int)."""
    return F.when(
        _has_compatible_type(value, data_type), convert_variant(value, data_type)
    )


def misfits(value: Column, data_type: DataType) -> Column:
    """Return whether `value` is present, is not JSON null, and fails `strict_cast`. Never null."""
    if isinstance(data_type, _PASSTHROUGH_TYPES):
        allowed_types = ["VOID", data_type.simpleString().upper()]
        allowed_types += [_LONG_STRING_SCHEMA] if "STRING" in allowed_types else []
        return value.isNotNull() & ~F.schema_of_variant(value).isin(*allowed_types)
    return (
        value.isNotNull()
        & ~F.is_variant_null(value)
        & strict_cast(value, data_type).isNull()
    )


def has_type_mismatch(record: Column, schema: StructType) -> Column:
    """Return whether any field of a record read as `to_variant_schema(schema)` has the wrong type."""
    has_mismatch = F.lit(False)
    for field in schema:
        has_mismatch = has_mismatch | misfits(record[field.name], field.dataType)
    return has_mismatch


def truncate_long_integers(text: Column) -> Column:
    """Truncate integer literals of 19 or more digits to their first digit, ignoring strings.

    For callers that need a number's type rather than its value: VARIANT stores a very large
    integer the same way as a fractional number.
    """
    truncated = F.regexp_replace(text, _STRING_OR_LONG_INTEGER, "$1$2")
    return F.when(text.rlike(r"\d{19}"), truncated).otherwise(text)
