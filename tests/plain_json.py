"""Reference implementation for the Spark JSON readers, using Python's json module."""

from __future__ import annotations

import json

INVALID = object()


def _reject_constant(constant: str):
    raise ValueError(constant)


def parse(text: str):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return INVALID


def is_long(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def extract_person(record: dict) -> tuple:
    """Return (name, age, office), with None for any missing or wrongly typed field."""
    name, age, office = (record.get(key) for key in ("name", "age", "office"))
    return (
        name if isinstance(name, str) else None,
        age if is_long(age) else None,
        office if isinstance(office, str) else None,
    )


def status(body: str) -> str:
    value = parse(body)
    if value is INVALID:
        return "not_json"
    if not isinstance(value, list) or not all(isinstance(item, dict) for item in value):
        return "not_array"
    raw_nulls = [
        [item.get(key) is None for key in ("name", "age", "office")] for item in value
    ]
    typed_nulls = [[field is None for field in extract_person(item)] for item in value]
    return "read" if raw_nulls == typed_nulls else "bad_types"


def is_source(file_name: str) -> bool:
    return file_name.endswith(".json") and "/" not in file_name
