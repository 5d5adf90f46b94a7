"""Add or replace columns using registered functions, as in an `add_fields` step."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.fields import unknown_name_error

# A field function takes the run timestamp and returns the new column.
FunctionRegistry = Mapping[str, Callable[[datetime], Column]]

BUILT_IN_FUNCTIONS: FunctionRegistry = MappingProxyType({"current_timestamp": F.lit})


def add_fields(
    df: DataFrame,
    fields: Iterable[Mapping[str, str]],
    run_time: datetime | None = None,
    functions: FunctionRegistry = BUILT_IN_FUNCTIONS,
    skip_unknown: bool = False,
) -> DataFrame:
    """Add a column for each `{"name": ..., "function": ...}`, replacing any of the same name.

    `run_time` defaults to the current time, captured once per call. Spark's `current_timestamp()`
    is evaluated per action, so two sinks of one dataset would get different processing timestamps.
    """
    columns = build_field_columns(
        fields, run_time or datetime.now(UTC), functions, skip_unknown
    )
    return df.withColumns(columns) if columns else df


def build_field_columns(
    fields: Iterable[Mapping[str, str]],
    run_time: datetime,
    functions: FunctionRegistry,
    skip_unknown: bool,
) -> dict[str, Column]:
    # Spark column names are case-insensitive, so keep the last of any that differ only by case.
    columns = {}
    for field in fields:
        if field["function"] in functions:
            columns[field["name"].lower()] = field["name"], functions[
                field["function"]
            ](run_time)
        elif not skip_unknown:
            raise unknown_name_error("function", field["function"], functions)
    return dict(columns.values())


def with_run_timestamp(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Set `dt` to the run timestamp."""
    return add_fields(df, [{"name": "dt", "function": "current_timestamp"}], run_time)
