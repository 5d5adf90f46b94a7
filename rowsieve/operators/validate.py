"""Split a DataFrame into accepted and rejected rows, with error details for each rejected row.

Validation is a filter and a projection, so it never shuffles and also works on streams.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rowsieve.functions.fields import find_field, unknown_name_error
from rowsieve.functions.rules import BUILT_IN_RULES, RuleRegistry

# The error column and its struct fields. Consumers of rejected rows depend on these names.
ERROR_COLUMN = "arraycoderrorbyfield"
ERROR_KEYS = ("field", "validation", "error_message")

ERROR_TYPE = ArrayType(
    StructType([StructField(key, StringType()) for key in ERROR_KEYS])
)


class Check(NamedTuple):
    """One rule applied to one field."""

    field: str
    rule: str

    @property
    def label(self) -> str:
        return f"{self.field}:{self.rule}"


class Split(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def expand_checks(validations: Iterable[Mapping]) -> tuple[Check, ...]:
    """Flatten a spec's `[{"field": ..., "validations": [...]}]`, keeping order and duplicates."""
    return tuple(
        Check(item["field"], rule)
        for item in validations
        for rule in item["validations"]
    )


class Verdict:
    """Column expressions for the per-row results of a list of checks against a schema.

    An unknown field raises `WiringError`. So does an unknown rule, unless `skip_unknown` drops
    its check: a silently skipped typo would let invalid rows through. If `within` is given, the
    checks apply to that struct, for example to each element of an array.
    """

    def __init__(
        self,
        schema: StructType,
        checks: Iterable[tuple[str, str]],
        rules: RuleRegistry = BUILT_IN_RULES,
        skip_unknown: bool = False,
        within: Column | None = None,
    ):
        self.rules = rules
        self.checks: list[Check] = []
        self.passes: list[Column] = []
        for check in map(Check._make, checks):
            field = find_field(schema, check.field, within)
            if check.rule in rules:
                self.checks.append(check)
                self.passes.append(rules[check.rule].passes(field))
            elif not skip_unknown:
                raise unknown_name_error("rule", check.rule, rules)

    @cached_property
    def fails(self) -> list[Column]:
        return [~passed for passed in self.passes]

    @cached_property
    def accepted(self) -> Column:
        return _tree_reduce(operator.and_, self.passes) if self.passes else F.lit(True)

    @cached_property
    def rejected(self) -> Column:
        return ~self.accepted

    @property
    def branch(self) -> Column:
        return F.when(self.accepted, "ok").otherwise("ko")

    @property
    def errors(self) -> Column:
        """An array with one entry per check, in order: null if passed, else field, rule, message."""
        entries = []
        for check, failed in zip(self.checks, self.fails):
            error_values = (*check, self.rules[check.rule].message)
            entries.append(F.when(failed, F.struct(*map(F.lit, error_values))))
        return F.array(*entries).cast(ERROR_TYPE)

    def failed_labels(self, labels: Sequence[str] | None = None) -> Column:
        """Return the failed checks' labels (default `field:rule`), in order and comma-separated."""
        labels = labels or [check.label for check in self.checks]
        return F.concat_ws(
            ",", *(F.when(failed, label) for failed, label in zip(self.fails, labels))
        )

    @property
    def n_failed(self) -> Column:
        return _tree_reduce(
            operator.add, [F.lit(0), *(failed.cast("int") for failed in self.fails)]
        )

    def explained(self, rejected_df: DataFrame) -> DataFrame:
        return rejected_df.withColumn(ERROR_COLUMN, self.errors)

    def split(self, df: DataFrame) -> Split:
        return Split(df.filter(self.accepted), self.explained(df.filter(self.rejected)))


def _tree_reduce(combine, columns: Sequence[Column]) -> Column:
    """Reduce as a balanced tree, so thousands of checks do not overflow the analyzer's stack."""
    if len(columns) <= 8:
        return reduce(combine, columns)
    middle = len(columns) // 2
    return combine(
        _tree_reduce(combine, columns[:middle]), _tree_reduce(combine, columns[middle:])
    )


def validate_fields(
    df: DataFrame,
    checks: Iterable[tuple[str, str]],
    rules: RuleRegistry = BUILT_IN_RULES,
    skip_unknown: bool = False,
) -> Split:
    """Apply `(field, rule)` checks. Every row, including duplicates, goes to exactly one branch.

    Accepted rows keep their schema. Rejected rows have the error column added or replaced.
    """
    return Verdict(df.schema, checks, rules, skip_unknown).split(df)


def explode_errors(rejected_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per failed check: `keep_columns`, its index `slot`, and the error fields."""
    exploded_df = rejected_df.select(
        *keep_columns, F.posexplode(ERROR_COLUMN).alias("slot", "error")
    )
    return exploded_df.filter("error IS NOT NULL").select(
        *keep_columns, "slot", "error.*"
    )


def non_empty_errors(errors: Column | str = ERROR_COLUMN) -> Column:
    """Return the non-null entries of a stored error array, or an empty array if it is null."""
    return F.coalesce(F.array_compact(errors), F.array())
