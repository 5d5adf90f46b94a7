"""A minimal intake spec with input data and expected output, for tests to run and customize."""

from __future__ import annotations

import json
from pathlib import Path

PEOPLE = [
    {"name": "Rubén", "age": 39, "office": ""},
    {"name": "Miguel", "office": "RIO"},
    {"name": "Maria", "age": 31, "office": "RIO"},
]

# The exact serialized output that topic and discard consumers receive for `PEOPLE`.
ACCEPTED_MESSAGE = (
    '{"age":31,"name":"Maria","office":"RIO","dt":"2024-05-01T00:00:00.000Z"}'
)
DISCARD_LINES = [
    '{"age":39,"name":"Rubén","office":"","arraycoderrorbyfield":'
    '[{"field":"office","validation":"notEmpty","error_message":"Field is empty"},null]}',
    '{"name":"Miguel","office":"RIO","arraycoderrorbyfield":'
    '[null,{"field":"age","validation":"notNull","error_message":"Field is null"}]}',
]


def validate_step(name: str, source: str, *checks: tuple[str, str]) -> dict:
    validations = [{"field": field, "validations": [rule]} for field, rule in checks]
    return {
        "name": name,
        "type": "validate_fields",
        "params": {"input": source, "validations": validations},
    }


def timestamp_step(name: str, source: str) -> dict:
    fields = [{"name": "dt", "function": "current_timestamp"}]
    return {
        "name": name,
        "type": "add_fields",
        "params": {"input": source, "addFields": fields},
    }


def folder_sink(
    source: str, path: Path | str, file_format: str = "JSON", mode: str = "OVERWRITE"
) -> dict:
    return {
        "name": source,
        "input": source,
        "format": file_format,
        "paths": [str(path)],
        "saveMode": mode,
    }


def setup_intake_spec(root: Path) -> dict:
    """Write `PEOPLE` to `root/in` and return a spec that uses none of the optional keys."""
    (root / "in").mkdir(exist_ok=True)
    (root / "in" / "people.json").write_text(
        json.dumps(PEOPLE, ensure_ascii=False), "utf-8"
    )
    dataflow = {
        "name": "intake",
        "sources": [{"name": "people", "path": "./in/*", "format": "JSON"}],
        "transformations": [
            validate_step(
                "checked", "people", ("office", "notEmpty"), ("age", "notNull")
            ),
            timestamp_step("stamped", "checked_ok"),
        ],
        "sinks": [
            {
                "name": "published",
                "input": "stamped",
                "format": "KAFKA",
                "topics": ["person"],
            },
            folder_sink("checked_ko", root / "discards"),
        ],
    }
    return {"dataflows": [dataflow]}


def get_source(spec: dict) -> dict:
    return spec["dataflows"][0]["sources"][0]


def steps(spec: dict) -> list[dict]:
    return spec["dataflows"][0]["transformations"]


def sinks(spec: dict) -> list[dict]:
    return spec["dataflows"][0]["sinks"]
