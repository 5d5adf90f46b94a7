"""Resolve fields from the alternative keys (aliases) that producers use for them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from rowsieve.functions.json_values import strict_cast

# Maps each field name to its aliases, highest priority first.
Aliases = Mapping[str, Sequence[str]]


def _is_usable(value: Column, data_type: DataType) -> Column:
    typed_value = strict_cast(value, data_type)
    return (
        typed_value != ""
        if isinstance(data_type, StringType)
        else typed_value.isNotNull()
    )


def resolve_aliases(record: Column, schema: StructType, aliases: Aliases) -> Column:
    """Return an array with the alias selected from the map `record` for each field, or null.

    A value is usable if its JSON type matches the field's type and it is not an empty string. A
    field in `aliases` without a usable value falls back to its first usable alias.
    """
    selected_aliases = []
    for field, candidates in aliases.items():
        data_type = schema[field].dataType
        alias_expr = F.when(
            _is_usable(record[field], data_type), F.lit(None).cast("string")
        )
        for alias in candidates:
            alias_expr = alias_expr.when(_is_usable(record[alias], data_type), alias)
        selected_aliases.append(alias_expr)
    return F.array(*selected_aliases)


def apply_aliases(record: Column, selected_aliases: Column, aliases: Aliases) -> Column:
    """Rename the selected aliases in the map `record` to their field names; drop other aliases."""
    known_keys = [
        *aliases,
        *(alias for candidates in aliases.values() for alias in candidates),
    ]
    json_null = F.parse_json(F.lit("null"))
    values = [
        F.coalesce(
            F.try_element_at(record, F.coalesce(selected_aliases[i], F.lit(field))),
            json_null,
        )
        for i, field in enumerate(aliases)
    ]
    return F.map_concat(
        F.map_from_arrays(F.lit(list(aliases)), F.array(*values)),
        F.map_filter(record, lambda key, _: ~key.isin(known_keys)),
    )
