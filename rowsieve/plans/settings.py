"""Runtime settings that vary between runs of the same spec, such as locations and run time."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from rowsieve import storage
from rowsieve.errors import WiringError
from rowsieve.functions.fields import unknown_name_error
from rowsieve.functions.rules import BUILT_IN_RULES, RuleRegistry
from rowsieve.operators.enrich import BUILT_IN_FUNCTIONS, FunctionRegistry
from rowsieve.plans.spec import Sink, Source
from rowsieve.sinks.files import WriteHook
from rowsieve.sinks.topics import Broker, FolderBroker, KafkaBroker


@dataclass(frozen=True, kw_only=True)
class RunSettings:
    """Runtime configuration for a single run.

    Attributes:
        input_root: Base directory for relative source paths.
        tables: Mapping of table name to path. If set, every source path must be one of its keys.
        output_root: Base directory for relative sink paths.
        confine_output: Restrict all sinks to `output_root`. Intended for untrusted specs.
        broker: The broker to publish to. Overrides a sink's `bootstrapServers`.
        run_time: The value of `current_timestamp`. Defaults to the start time of the run.
        run_id: Identifies the run's outboxes. Reusing an ID resumes that run's pending deliveries.
        rules: Registry of validation rules available to specs.
        functions: Registry of field functions available to specs.
        skip_unknown: Skip unknown rules and functions instead of rejecting the dataflow.
        concurrent_sinks: Maximum number of sinks that write concurrently. If greater than one,
            write order is not guaranteed and sinks must not share a directory.
        tap: Hook called with each file sink path and its DataFrame. Returns the DataFrame to write.
    """

    input_root: str | None = None
    tables: Mapping[str, str] | None = None
    output_root: str | None = None
    confine_output: bool = False
    broker: Broker | None = None
    run_time: datetime | None = None
    run_id: str | None = None
    rules: RuleRegistry = field(default_factory=BUILT_IN_RULES.copy)
    functions: FunctionRegistry = field(default_factory=BUILT_IN_FUNCTIONS.copy)
    skip_unknown: bool = False
    concurrent_sinks: int = 1
    tap: WriteHook | None = None

    def started(self) -> RunSettings:
        """Return a copy with `run_time` and `run_id` set, so all steps and retries share them."""
        run_time = self.run_time or datetime.now(UTC)
        run_id = self.run_id or uuid.uuid4().hex
        return replace(self, run_time=run_time, run_id=run_id)

    def source_path(self, source: Source) -> str:
        if self.tables is None:
            return storage.resolve_path(source.path, self.input_root)
        if source.path not in self.tables:
            raise unknown_name_error("table", source.path, self.tables)
        return self.tables[source.path]

    def sink_paths(self, sink: Sink) -> list[str]:
        return [self.output_path(sink, path) for path in sink.folders]

    def output_path(self, sink: Sink, path: str) -> str:
        segments = set(path.split("/"))
        if segments <= {"", "."}:
            raise WiringError(f"sink {sink.name!r} must name a folder, not {path!r}")
        if self.confine_output and (storage.is_absolute(path) or ".." in segments):
            raise WiringError(f"the path {path!r} leaves the output folder")
        return storage.resolve_path(path, self.output_root)

    def broker_for(self, sink: Sink) -> Broker:
        """Return the run's broker, falling back to the sink's bootstrap servers.

        A Kafka broker also receives the sink's `kafka.*` options.
        """
        if not self.broker and not sink.bootstrap_servers:
            raise WiringError(f"sink {sink.name!r} has no broker to publish to")
        broker = self.broker or KafkaBroker(sink.bootstrap_servers)
        kafka_options = {
            key: value
            for key, value in sink.options.items()
            if key.startswith("kafka.")
        }
        return _apply_broker_options(broker, kafka_options)


def _apply_broker_options(
    broker: Broker | None, kafka_options: Mapping[str, str]
) -> Broker | None:
    if isinstance(broker, KafkaBroker):
        return replace(broker, options={**kafka_options, **broker.options})
    if isinstance(broker, FolderBroker):
        return replace(
            broker, forward_to=_apply_broker_options(broker.forward_to, kafka_options)
        )
    return broker
