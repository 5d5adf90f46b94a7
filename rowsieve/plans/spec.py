"""Parse the spec, a JSON document that defines dataflows with their sources, steps and sinks.

This module only validates the document's structure. Name references are validated when a
dataflow is opened.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from rowsieve import storage
from rowsieve.errors import SpecLayoutError

VALIDATE_FIELDS = "validate_fields"
ADD_FIELDS = "add_fields"

# Used when a Kafka sink does not specify `topics`.
DEFAULT_TOPIC = "person"


@dataclass(frozen=True)
class Source:
    name: str
    path: str
    format: str
    schema: str | None = None
    options: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Step:
    name: str
    type: str
    params: Mapping[str, Any]

    @property
    def outputs(self) -> tuple[str, ...]:
        """Names of the output datasets. The first is the default input of the next step."""
        if self.type == VALIDATE_FIELDS:
            return f"{self.name}_ok", f"{self.name}_ko"
        return (self.name,)


@dataclass(frozen=True)
class Sink:
    name: str
    input: str
    format: str
    paths: tuple[str, ...] = ()
    topics: tuple[str, ...] = ()
    save_mode: str | None = None
    key: str | None = None
    bootstrap_servers: str | None = None
    partition_by: tuple[str, ...] = ()
    options: Mapping[str, Any] = field(default_factory=dict)
    in_place: bool = False
    max_bytes: int | None = None
    oversized: str | None = None
    outbox: str | None = None
    part_by: str | None = None
    n_waves: int | None = None

    @property
    def publishes(self) -> bool:
        return self.format.upper() == "KAFKA"

    @property
    def folders(self) -> tuple[str, ...]:
        """Output directories. For a Kafka sink, the directory for oversized messages, if any."""
        return tuple(filter(None, [self.oversized])) if self.publishes else self.paths

    @property
    def destinations(self) -> tuple[str, ...]:
        return (
            self.topics + self.folders if self.publishes else self.paths or self.topics
        )

    @property
    def fields(self) -> list[str]:
        """Fields referenced by the sink, which must exist in its input."""
        return list(filter(None, [self.key, self.part_by, *self.partition_by]))


@dataclass(frozen=True)
class Dataflow:
    name: str
    sources: tuple[Source, ...]
    steps: tuple[Step, ...]
    sinks: tuple[Sink, ...]


def load_spec(spark: SparkSession, path: str) -> list[Dataflow]:
    """Load a spec from any file system that Spark can access."""
    return parse_spec(storage.read_text(spark, path))


def parse_spec(document: str | Mapping) -> list[Dataflow]:
    """Parse a JSON string or dict into dataflows. Raise `SpecLayoutError` if it is malformed."""
    if isinstance(document, str):
        try:
            document = json.loads(document)
        except (ValueError, RecursionError) as error:
            raise SpecLayoutError(f"the spec is not JSON: {error}") from error
    _validate_structure(document, _SPEC_SCHEMA, "spec")
    return [
        Dataflow(
            flow["name"],
            tuple(_parse_source(source) for source in flow["sources"]),
            tuple(_parse_step(step, flow["name"]) for step in flow["transformations"]),
            tuple(_parse_sink(sink) for sink in flow["sinks"]),
        )
        for flow in document["dataflows"]
    ]


def _parse_source(source: Mapping) -> Source:
    return Source(**{key: value for key, value in source.items() if value is not None})


def _parse_step(step: Mapping, flow_name: str) -> Step:
    if step["type"] in _PARAMS_SCHEMAS:
        _validate_structure(
            step["params"],
            _PARAMS_SCHEMAS[step["type"]],
            f"{flow_name}.{step['name']}.params",
        )
    return Step(**step)


def _parse_sink(sink: Mapping) -> Sink:
    is_kafka = sink["format"].upper() == "KAFKA"
    paths = sink.get("paths")
    topics = sink.get("topics")
    if paths is None and topics is None and not is_kafka:
        raise SpecLayoutError(f"sink {sink['name']!r} lists no paths")
    for key, required_key in _OPTION_DEPENDENCIES.items():
        if sink.get(key) is not None and not (
            is_kafka and sink.get(required_key) is not None
        ):
            raise SpecLayoutError(
                f"sink {sink['name']!r}: {key!r} needs a topic and {required_key!r}"
            )
    return Sink(
        name=sink["name"],
        input=sink["input"],
        format=sink["format"],
        paths=tuple(paths or ()),
        topics=(DEFAULT_TOPIC,) if is_kafka and topics is None else tuple(topics or ()),
        save_mode=sink.get("saveMode") or ("append" if sink.get("oversized") else None),
        key=sink.get("key"),
        bootstrap_servers=sink.get("bootstrapServers"),
        partition_by=tuple(sink.get("partitionBy") or ()),
        options=sink.get("options") or {},
        in_place=bool(sink.get("inPlace")),
        max_bytes=sink.get("maxBytes"),
        oversized=sink.get("oversized"),
        outbox=sink.get("outbox"),
        part_by=sink.get("partBy"),
        n_waves=sink.get("waves"),
    )


# Maps a Kafka sink option to the option it requires.
_OPTION_DEPENDENCIES = {
    "maxBytes": "oversized",
    "oversized": "maxBytes",
    "partBy": "outbox",
    "waves": "outbox",
}

# A schema is a type, a list containing the item schema, or a dict in which "key?" is optional and
# `...` allows additional keys. Without `...`, unknown keys are rejected as likely typos.
_SOURCE_SCHEMA = {
    "name": str,
    "path": str,
    "format": str,
    "schema?": str,
    "options?": dict,
}
_STEP_SCHEMA = {"name": str, "type": str, "params": dict}
_SINK_SCHEMA = {
    "name": str,
    "input": str,
    "format": str,
    "paths?": [str],
    "topics?": [str],
    "saveMode?": str,
    "key?": str,
    "bootstrapServers?": str,
    "partitionBy?": [str],
    "options?": dict,
    "inPlace?": bool,
    "maxBytes?": int,
    "oversized?": str,
    "outbox?": str,
    "partBy?": str,
    "waves?": int,
}
_DATAFLOW_SCHEMA = {
    "name": str,
    "sources": [_SOURCE_SCHEMA],
    "transformations": [_STEP_SCHEMA],
    "sinks": [_SINK_SCHEMA],
}
_SPEC_SCHEMA = {"dataflows": [_DATAFLOW_SCHEMA], ...: None}
_PARAMS_SCHEMAS = {
    VALIDATE_FIELDS: {
        "input": str,
        "validations": [{"field": str, "validations": [str], ...: None}],
        ...: None,
    },
    ADD_FIELDS: {
        "input?": str,
        "addFields": [{"name": str, "function": str, ...: None}],
        ...: None,
    },
}

_TYPE_NAMES = {
    str: "text",
    bool: "true or false",
    int: "a positive integer",
    list: "a list",
    dict: "an object",
}


def _validate_structure(value: Any, schema: Any, path: str) -> None:
    expected_type = schema if isinstance(schema, type) else type(schema)
    if (
        not isinstance(value, expected_type)
        or expected_type is int
        and (value is True or value < 1)
    ):
        raise SpecLayoutError(f"{path} must be {_TYPE_NAMES[expected_type]}")
    if isinstance(schema, list):
        for index, item in enumerate(value):
            _validate_structure(item, schema[0], f"{path}[{index}]")
    elif isinstance(schema, dict):
        schema_keys = {key.removesuffix("?"): key for key in schema if key is not ...}
        if ... not in schema and (
            unknown_keys := sorted(value.keys() - schema_keys.keys())
        ):
            raise SpecLayoutError(f"{path} has the unknown key {unknown_keys[0]!r}")
        for name, key in schema_keys.items():
            if value.get(name) is not None:
                _validate_structure(value[name], schema[key], f"{path}.{name}")
            elif not key.endswith("?"):
                raise SpecLayoutError(f"{path} lacks {name!r}")
