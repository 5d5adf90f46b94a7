"""Validation rules: two built-in rules, plus factories for common custom ones.

A rule registry maps the names used in specs to rules. Extend the built-in registry to add your own:

    rules = BUILT_IN_RULES | {"adult": in_range(18, 120), "even": Rule("Odd", lambda v: v % 2 == 0)}
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowsieve.functions.fields import Field
from rowsieve.functions.text import trim_whitespace


@dataclass(frozen=True)
class Rule:
    """A predicate on a field's value, and the error message reported when it fails.

    A null value or a null predicate result counts as a failure, so every row is either
    accepted or rejected.
    """

    message: str
    test: Callable[[Column], Column]

    def passes(self, field: Field) -> Column:
        return field.value.isNotNull() & F.coalesce(
            self.test(field.value), F.lit(False)
        )


@dataclass(frozen=True)
class _PresenceRule(Rule):
    """A rule that requires a non-null value and applies its predicate only to string fields.

    These predicates return null only for null input, so they need no `coalesce`. Omitting it lets
    Spark push both the accepted-row and the rejected-row filter down to a Parquet scan.
    """

    def passes(self, field: Field) -> Column:
        if isinstance(field.data_type, StringType):
            return field.value.isNotNull() & self.test(field.value)
        return field.value.isNotNull()


RuleRegistry = Mapping[str, Rule]

# Downstream consumers of rejected records rely on these rule names and messages.
BUILT_IN_RULES: RuleRegistry = MappingProxyType(
    {
        "notNull": _PresenceRule("Field is null", lambda text: F.lit(True)),
        "notEmpty": _PresenceRule("Field is empty", lambda text: text != ""),
    }
)


def not_blank(message: str = "Field is blank") -> Rule:
    """Require a string to contain at least one non-whitespace character."""
    return _PresenceRule(message, lambda text: trim_whitespace(text) != "")


def in_range(low, high, message: str | None = None) -> Rule:
    """Require the value to be between `low` and `high`, inclusive."""
    return Rule(
        message or f"Field is not between {low} and {high}",
        lambda v: v.between(low, high),
    )


def matches(pattern: str, message: str | None = None) -> Rule:
    """Require the entire value, including any trailing newline, to match a Java regex."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return Rule(
        message or f"Field does not match {pattern}",
        lambda v: v.rlike(anchored_pattern),
    )


def not_after(other_field: str, message: str | None = None) -> Rule:
    """Require the value to be less than or equal to `other_field` in the same row."""
    return Rule(
        message or f"Field is after {other_field}", lambda v: v <= F.col(other_field)
    )
