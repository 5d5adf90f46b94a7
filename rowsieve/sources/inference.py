"""Infer a schema for JSON array files with any number of distinct keys, and read them.

Keys are counted one nesting level at a time, and the counts are materialized. At each level, the
keys referenced by a dataflow and the most frequent keys become columns. The rest go into the
extra-keys map of their parent object. Only the selected columns and a bounded list of mixed-type
keys are collected, so driver memory and plan size stay bounded regardless of key cardinality.

A key's type is inferred from all its values, whether or not it becomes a column: `boolean`,
`bigint`, `double` for other numbers, `object`, `array`, and `string` for everything else. For
mixed-type keys, non-string values are serialized as JSON text. Data nested inside an extra-key
value is left unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowsieve.frames import union_all, with_column_evaluated_once
from rowsieve.functions import json_values, records
from rowsieve.functions.fields import field_steps
from rowsieve.functions.json_text import MARKER
from rowsieve.functions.records import (
    APPROXIMATE_METADATA,
    VARIANT_ARRAY_TYPE,
    EXTRA_KEYS_COLUMN,
    VARIANT_MAP_TYPE,
)
from rowsieve.operators.skew import fits_broadcast, lookup_join, estimate_table_bytes
from rowsieve.sources.json_arrays import KeepColumns, explode_elements, read_records
from rowsieve.storage import Workspace

MAX_COLUMNS = 256

# Objects and arrays at the maximum depth are not expanded and become VARIANT columns.
MAX_DEPTH = 8

# When a level has too many keys, any key this many times rarer than its most frequent sibling
# goes into the extra-keys map.
_RARE_THRESHOLD = 100

# Mixed-type keys are inlined in the plan up to this total size (a few thousand keys).
# Larger sets use a join.
NAMED_KEY_BYTES = 256 * 1024

# A key gets the first type whose stored types cover all its values, falling back to string.
COLUMN_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "object": ["OBJECT"],
    "array": ["ARRAY"],
}

# `schema_of_variant` results that are already stored type names.
_PLAIN_SHAPES = ["STRING", "BIGINT", "BOOLEAN", "VOID"]

_HAS_MARKERS_COLUMN = "_may_hold_marks"

_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
}


class InferenceResult(NamedTuple):
    """The inferred `schema` and the materialized `counts` of its column keys and extra keys."""

    schema: StructType
    counts: DataFrame
    columns: list[str]
    has_mixed_keys: bool

    def keys(self) -> DataFrame:
        """Return each key's `path`, `inferred_type`, `n_values`, `is_mixed` and `has_column`."""
        path = F.regexp_replace("path", f"{MARKER}k(\\w+)b", "sha256_$1")
        path = F.replace(path, F.lit(f"{MARKER}u"), F.lit(r"\u"))
        path = F.regexp_replace(path, r"`(\w+)`(?!`)|(`(?:[^`]++|``)*+`)", "$1$2")
        return self.counts.select(
            F.substr(path, F.lit(2)).alias("path"),
            "inferred_type",
            "n_values",
            "is_mixed",
            self.counts["path"].isin(self.columns).alias("has_column"),
        )


def inferred_type(stored_types: Column | str) -> Column:
    """Return the type name for a key whose values have `stored_types`, or null if they are mixed."""
    result = F.when(F.lit(False), "")
    for name, covered_types in COLUMN_TYPES.items():
        result = result.when(
            F.size(F.array_except(stored_types, F.lit(covered_types))) == 0, name
        )
    return result


def _count_keys(entries: DataFrame) -> DataFrame:
    """Count the values of each key and infer its type.

    Partial aggregation runs before the shuffle, so a key present in every record causes no skew.
    """
    value, key, stored_type, variant_schema, text = map(
        F.col, ("value", "key", "stored", "shape", "text")
    )
    # Most variant schemas are already type names, and most values need no cast to string.
    type_name = F.when(variant_schema.isin(_PLAIN_SHAPES), variant_schema).otherwise(
        json_values.type_from_variant_schema(variant_schema)
    )
    is_number = stored_type.isin(COLUMN_TYPES["double"])
    value_text = F.when(
        is_number | F.col(_HAS_MARKERS_COLUMN),
        json_values.cast_scalar(value, StringType()),
    )
    with_schema_df = with_column_evaluated_once(
        entries, "shape", F.schema_of_variant(value)
    )
    typed_df = with_column_evaluated_once(
        with_schema_df.withColumn("stored", type_name), "text", value_text
    )
    is_high_precision = is_number & (F.octet_length(text) > records.MAX_SAFE_DIGITS)
    is_high_precision &= text.rlike(records.HIGH_PRECISION_PATTERN)
    type_counts = typed_df.groupBy("parent", "key", "stored").agg(
        F.count("*").alias("n"),
        F.bool_or(text.contains(MARKER)).alias("is_marked"),
        F.bool_or(is_high_precision).alias("is_long"),
    )
    key_stats = type_counts.groupBy("parent", "key").agg(
        inferred_type(F.collect_set(F.nullif(stored_type, F.lit("VOID")))).alias(
            "pure"
        ),
        F.expr("sum(if(stored = 'VOID', 0, n)) AS n_values"),
        *(
            F.bool_or(name).eqNullSafe(True).alias(name)
            for name in ("is_marked", "is_long")
        ),
    )
    return key_stats.filter(key.isNull() | ~key.rlike(f"^{MARKER}k.*a$")).select(
        records.key_path_column(F.col("parent"), key).alias("path"),
        "parent",
        "key",
        "n_values",
        F.expr("nvl(pure, 'string') AS inferred_type"),
        F.isnull("pure").alias("is_mixed"),
        F.expr("is_marked OR is_long AND pure <=> 'double' AS is_approximate"),
    )


def _child_entries(entries: DataFrame, containers: Sequence[Row]) -> DataFrame:
    """Explode the objects and arrays listed in `containers` into the next level's entries."""
    path, value = F.col("path"), F.col("value")
    object_paths = [row.path for row in containers if row.inferred_type == "object"]
    array_paths = [row.path for row in containers if row.inferred_type == "array"]
    array_entries = F.transform(
        value.try_cast(VARIANT_ARRAY_TYPE),
        lambda item: F.struct(
            F.lit(None).cast("string").alias("key"), item.alias("value")
        ),
    )
    children = F.when(
        path.isin(object_paths), F.map_entries(value.try_cast(VARIANT_MAP_TYPE))
    )
    with_path_df = entries.withColumn(
        "path", records.key_path_column(F.col("parent"), F.col("key"))
    )
    children = children.when(path.isin(array_paths), array_entries)
    return with_path_df.select(
        _HAS_MARKERS_COLUMN, path.alias("parent"), F.inline(children)
    )


def _select_column_keys(
    counts: DataFrame,
    n_keys: int,
    wanted: set[str],
    reserved: set[str],
    max_columns: int,
) -> Iterator[Row]:
    """Yield the keys of one level that become columns, deduplicated case-insensitively."""
    # Array elements (null key) are required too. There is at most one per parent column.
    is_required = F.col("path").isin(list(wanted)) | F.isnull("key")
    eligible_df = counts.filter(~F.col("path").contains(MARKER)).withColumn(
        "is_needed", is_required
    )
    top_keys_df = (
        eligible_df.filter(~is_required)
        .orderBy(F.desc("n_values"), "path")
        .limit(max_columns)
    )
    candidates = eligible_df.filter(is_required).union(top_keys_df).collect()
    candidates.sort(key=lambda row: (not row.is_needed, -row.n_values, row.path))
    used_paths = {path.lower() for path in reserved}
    max_count_by_parent = defaultdict(int)
    wanted_lower = {path.lower() for path in wanted}
    for row in candidates:
        max_count_by_parent[row.parent] = max(
            max_count_by_parent[row.parent], row.n_values
        )
    for row in candidates:
        is_rare = (
            n_keys > max_columns
            and row.n_values * _RARE_THRESHOLD < max_count_by_parent[row.parent]
        )
        is_allowed = row.is_needed or not (is_rare or row.path.lower() in wanted_lower)
        if (
            is_allowed
            and row.path.lower() not in used_paths
            and (row.key or "").lower() != EXTRA_KEYS_COLUMN
        ):
            used_paths.add(row.path.lower())
            yield row


def _build_schema(columns: Sequence[Row], overflow_paths: set[str]) -> StructType:
    children = defaultdict(list)
    for row in columns:
        children[row.parent].append(row)

    def build_struct(path: str, level: int) -> StructType:
        fields = [
            build_field(row, level)
            for row in sorted(children[path], key=lambda row: row.key)
        ]
        is_lossless = not any(
            f.metadata or records.has_extra_keys_field(f.dataType) for f in fields
        )
        if path in overflow_paths or not is_lossless:
            fields.append(StructField(EXTRA_KEYS_COLUMN, VARIANT_MAP_TYPE))
        return StructType(fields)

    def build_field(row: Row, level: int) -> StructField:
        data_type = _SCALAR_TYPES.get(row.inferred_type)
        is_approximate = row.is_approximate
        if data_type is None and level == MAX_DEPTH:
            data_type = VariantType()
        elif row.inferred_type == "object":
            # Fall back to a map because file formats do not support empty structs.
            data_type = build_struct(row.path, level + 1) or MapType(
                StringType(), StringType()
            )
        elif row.inferred_type == "array":
            items = [build_field(item, level + 1) for item in children[row.path]]
            data_type = ArrayType(items[0].dataType if items else StringType())
            is_approximate |= any(item.metadata for item in items)
        is_approximate &= not records.has_extra_keys_field(data_type)
        return StructField(
            row.key or "",
            data_type,
            True,
            APPROXIMATE_METADATA if is_approximate else {},
        )

    return build_struct("", 1)


def _build_string_schema(field_paths: Iterable[Sequence[str]]) -> StructType:
    """Build a nested schema with a string field at each path, given as a sequence of segments."""
    children = defaultdict(list)
    for first, *rest in filter(None, field_paths):
        children[first].append(rest)
    fields = [
        StructField(key, _build_string_schema(children[key]) or StringType())
        for key in sorted(children)
    ]
    return StructType(fields)


def infer_schema(
    audited_df: DataFrame,
    wanted: Iterable[str] = (),
    reserved: Iterable[str] = (),
    max_columns: int = MAX_COLUMNS,
) -> InferenceResult:
    """Infer a schema from the key counts of all readable files, which must be parsed in exact mode.

    Dotted names in `wanted` become columns if they occur at all, and names in `reserved` never do.
    Each level gets at most `max_columns` additional columns. `audited_df` is scanned once per
    level, so it should be cached. Fields are sorted by name, and an extra-keys map is added only
    where needed. If there are no files or no keys, the schema has the `wanted` fields as strings.
    """
    workspace, count_dfs, columns, overflow_paths = (
        Workspace(audited_df.sparkSession, "keys"),
        [],
        [],
        set(),
    )
    wanted_segments = list(map(field_steps, wanted))
    wanted_paths = {
        path
        for segments in wanted_segments
        for path in accumulate(segments, records.key_path, initial="")
    }
    reserved_paths = {records.key_path("", name) for name in reserved}
    n_mixed = 0
    files = audited_df.withColumn(
        _HAS_MARKERS_COLUMN, json_values.may_contain_markers(F.col("document"))
    )
    elements = explode_elements(files, VARIANT_MAP_TYPE)
    entries = elements.selectExpr(
        _HAS_MARKERS_COLUMN, "'' AS parent", "explode(_record)"
    )
    for level in range(1, MAX_DEPTH + 1):
        counts, metrics = workspace.save_measuring(
            _count_keys(entries),
            f"level-{level}",
            F.count("*").alias("n_keys"),
            F.count_if("is_mixed").alias("n_mixed"),
        )
        selected = list(
            _select_column_keys(
                counts, metrics["n_keys"], wanted_paths, reserved_paths, max_columns
            )
        )
        if len(selected) < metrics["n_keys"]:
            extra_keys_df = counts.filter(
                ~F.col("path").isin([row.path for row in selected])
            )
            # Safe to collect: only keys with columns are expanded, so there are few parents.
            overflow_paths.update(
                row.parent
                for row in extra_keys_df.select("parent").distinct().collect()
            )
        count_dfs.append(counts)
        columns += selected
        n_mixed += metrics["n_mixed"]
        if not (
            containers := [
                row for row in selected if row.inferred_type not in _SCALAR_TYPES
            ]
        ):
            break
        entries = _child_entries(entries, containers)
    schema = _build_schema(columns, overflow_paths) or _build_string_schema(
        wanted_segments
    )
    return InferenceResult(
        schema, union_all(count_dfs), [row.path for row in columns], n_mixed > 0
    )


def _stringify_mixed_values(
    schema: StructType, is_mixed: Callable[[str, Column], Column]
) -> Column:
    """Return the `_typed` column with extra-key values stringified where `is_mixed(path, key)`."""

    def stringify_map(extra_keys: Column, path: str) -> Column:
        def stringify_if_mixed(key: Column, value: Column) -> Column:
            return F.when(
                is_mixed(path, key), json_values.to_string_variant(value)
            ).otherwise(value)

        return F.transform_values(extra_keys, stringify_if_mixed)

    return records.transform_extra_keys(F.col("_typed"), schema, stringify_map)


def _stringify_mixed_keys(df: DataFrame, inference: InferenceResult) -> DataFrame:
    """Convert the values of mixed-type extra keys in the `_typed` struct to strings.

    A small set of keys is inlined as an `isin` lookup, which avoids an extra scan of the records.
    """
    mixed_df = inference.counts.filter("is_mixed")
    key_names_df = mixed_df.filter("key IS NOT NULL").select("parent", "key")
    if (
        n_bytes := estimate_table_bytes(key_names_df)
    ) > NAMED_KEY_BYTES or not fits_broadcast(n_bytes):
        return _stringify_mixed_keys_by_join(
            df, inference.schema, mixed_df.select("path")
        )
    keys_by_parent = defaultdict(list)
    for parent, key in key_names_df.collect():
        keys_by_parent[parent].append(key)
    stringified = _stringify_mixed_values(
        inference.schema, lambda path, key: key.isin(keys_by_parent[path])
    )
    return df.withColumn("_typed", stringified)


def _stringify_mixed_keys_by_join(
    df: DataFrame, schema: StructType, mixed_df: DataFrame
) -> DataFrame:
    """Stringify the extra keys whose `path` is in `mixed_df`, using a join to handle any number.

    Records with the same extra keys share a result, so it is computed once per distinct key set
    and joined back on a hash of that set.
    """
    workspace = Workspace(df.sparkSession, "mixed-keys")
    paths = F.array_distinct(records.extra_key_paths(F.col("_typed"), schema))
    df = with_column_evaluated_once(df, "_paths", paths).withColumn(
        "_keys", F.unhex(F.sha2(F.array_join("_paths", ","), 256))
    )
    key_set_paths_df = df.select("_keys", F.explode("_paths").alias("path")).distinct()
    lookup_df = (
        lookup_join(key_set_paths_df, mixed_df, ["path"], "left_semi")
        .groupBy("_keys")
        .agg(F.collect_list("path").alias("_mixed"))
    )

    def is_mixed(path: str, key: Column) -> Column:
        return F.array_contains("_mixed", records.key_path_column(F.lit(path), key))

    joined_df = lookup_join(df, workspace.save(lookup_df, "answers"), ["_keys"])
    return joined_df.withColumn("_typed", _stringify_mixed_values(schema, is_mixed))


def read_inferred_records(
    audited_df: DataFrame, inference: InferenceResult, keep_cols: KeepColumns = ()
) -> DataFrame:
    """Like `read_records`, but with the inferred schema. No keys are renamed or values lost."""
    schema = inference.schema
    if not records.has_extra_keys_field(schema):
        return read_records(audited_df, schema, keep_cols)
    elements = explode_elements(audited_df, VARIANT_MAP_TYPE)
    fields = records.extract_object_fields(F.col("_record"), schema)
    if inference.has_mixed_keys:
        elements = _stringify_mixed_keys(
            elements.withColumn("_typed", F.struct(*fields)), inference
        )
        fields = [
            F.col("_typed")[f.name].alias(f.name, metadata=f.metadata) for f in schema
        ]
    return elements.select(*keep_cols, *fields)
