"""Run a dataflow: open its sources, apply its steps in order, and write its sinks in order.

Steps only build DataFrames, so Spark plans each sink as one pass from stored rows to the
destination, without a shuffle. JSON files are parsed once for all sinks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowsieve.errors import SinkError
from rowsieve.frames import run_in_parallel
from rowsieve.functions.fields import find_field
from rowsieve.plans.branches import materialize_by_branch
from rowsieve.plans.folders import (
    validate_output_folders,
    with_overwrite_for_new_folders,
)
from rowsieve.plans.inputs import (
    Datasets,
    JsonSource,
    holds_json_arrays,
    open_files,
    read_table,
)
from rowsieve.plans.outputs import write_sink
from rowsieve.plans.resuming import files_of_run
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Dataflow, Sink, parse_spec
from rowsieve.plans.wiring import apply_steps, validate_dataflow, referenced_fields
from rowsieve.sources.landing import LandingZone
from rowsieve.storage import workspaces_removed_by

log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """The write result for one path or topic. `n_rows` is None if the save mode skipped it."""

    dataflow: str
    sink: str
    destination: str
    n_rows: int | None


DeliveryListener = Callable[[Delivery], None]

# Source overrides by source name: a DataFrame of records, or the files of a JSON source.
Inputs = Mapping[str, DataFrame | LandingZone]


@contextmanager
def open_dataflow(
    spark: SparkSession,
    flow: Dataflow,
    settings: RunSettings = RunSettings(),
    inputs: Inputs | None = None,
) -> Iterator[Datasets]:
    """Yield a dataflow's named datasets without writing any sink. `inputs` override sources."""
    validate_dataflow(flow)
    overrides = inputs or {}
    source_datasets = dict(overrides)
    precomputed_branches = {}
    with ExitStack() as stack:
        for source in flow.sources:
            if isinstance(overrides.get(source.name), DataFrame):
                continue
            if not holds_json_arrays(source):
                source_datasets[source.name] = read_table(
                    spark, source, settings.source_path(source)
                )
                continue
            json_source = JsonSource(source)
            landing = overrides.get(source.name) or json_source.landing(
                spark, settings.source_path(source)
            )
            if json_source.needs_one_pass:
                datasets, branches = materialize_by_branch(
                    flow, json_source, landing, settings
                )
                precomputed_branches |= branches
            else:
                files_context = open_files(
                    landing.bodies(), source, wanted=referenced_fields(flow)
                )
                datasets = stack.enter_context(files_context)
            source_datasets |= datasets
        yield apply_steps(flow, source_datasets, settings, precomputed_branches)


@contextmanager
def open_attempt(
    spark: SparkSession,
    flow: Dataflow,
    settings: RunSettings,
    inputs: Inputs | None = None,
) -> Iterator[Datasets]:
    """Like `open_dataflow`, but for one attempt at writing the sinks of a started run.

    A run with an outbox reads the same files in every attempt. The intermediate tables behind the
    datasets hold a copy of every record, so they are deleted when the block exits, even on error.
    """
    validate_dataflow(flow)
    overrides = inputs or {}
    sources_to_read = [
        source for source in flow.sources if source.name not in overrides
    ]
    with ExitStack() as stack:
        with workspaces_removed_by(stack), files_of_run(
            spark, flow, sources_to_read, settings
        ) as landings:
            datasets = stack.enter_context(
                open_dataflow(spark, flow, settings, {**overrides, **landings})
            )
        yield datasets


def run_dataflow(
    spark: SparkSession,
    flow: Dataflow,
    settings: RunSettings = RunSettings(),
    inputs: Inputs | None = None,
    on_delivery: DeliveryListener | None = None,
    delivery_name: str | None = None,
) -> list[Delivery]:
    """Validate a dataflow, then write its sinks in their declared order.

    Errors that can be detected up front are raised before the first write. Writes are not atomic
    across sinks: a later failure raises `SinkError`, and a rerun republishes messages, unless the
    sink has an outbox and the same run id is used.

    With `delivery_name`, each folder gets a `delivery=...` subfolder that a rerun with the same
    name overwrites, regardless of save mode. Streams use this to make batch replays idempotent.
    """
    settings = settings.started()
    with open_attempt(spark, flow, settings, inputs) as datasets:
        if delivery_name is None:
            sources_to_read = [
                source for source in flow.sources if source.name not in (inputs or {})
            ]
            validate_output_folders(spark, sources_to_read, flow.sinks, settings)
        return write_sinks(spark, flow, datasets, settings, on_delivery, delivery_name)


def write_sinks(
    spark: SparkSession,
    flow: Dataflow,
    datasets: Datasets,
    settings: RunSettings,
    on_delivery: DeliveryListener | None = None,
    delivery_name: str | None = None,
) -> list[Delivery]:
    """Write the `datasets` of an open dataflow to its sinks (the write phase of `run_dataflow`)."""
    for sink in flow.sinks:
        for name in sink.fields:
            find_field(datasets[sink.input].schema, name)
        if sink.publishes:
            settings.broker_for(sink)
    settings, completed = settings.started(), []

    def write_one_sink(sink_index: int, sink: Sink) -> list[Delivery]:
        # Sinks may share a folder or a topic, and must not overwrite each other's output.
        sink_delivery_name = delivery_name and f"{delivery_name}-{sink_index}"
        # A retry may split file sinks, so count only publishing sinks to keep the id stable.
        sink_id = f"{flow.name}-{sum(previous.publishes for previous in flow.sinks[:sink_index])}"
        try:
            row_counts = write_sink(
                sink, datasets[sink.input], settings, sink_id, sink_delivery_name
            )
            deliveries = [
                Delivery(flow.name, sink.name, *result)
                for result in zip(sink.destinations, row_counts)
            ]
            completed.extend(deliveries)
            for delivery in deliveries:
                log.info("%s", delivery)
                if on_delivery:
                    on_delivery(delivery)
        except Exception as error:
            raise SinkError(flow.name, sink.name, completed, settings.run_id) from error
        return deliveries

    sink_results = run_in_parallel(
        spark, write_one_sink, enumerate(flow.sinks), settings.concurrent_sinks
    )
    return [delivery for deliveries in sink_results for delivery in deliveries]


def run_spec(
    spark: SparkSession,
    spec: str | Mapping | Sequence[Dataflow],
    settings: RunSettings = RunSettings(),
    retries: int = 0,
    on_delivery: DeliveryListener | None = None,
    run_attempt: Callable[..., list[Delivery]] = run_dataflow,
) -> list[Delivery]:
    """Run the dataflows of a spec in order; a later one may read what an earlier one wrote.

    All dataflows are validated before the first runs. One that fails while writing its sinks is
    logged and retried up to `retries` times, with the same run timestamp. New and overwritten
    folders then contain each row exactly once. Topics and appends to existing folders get
    at-least-once delivery. A sink with an outbox sends only unacknowledged messages.

    `run_attempt` runs one attempt of one dataflow, and is called like `run_dataflow`.
    """
    flows = parse_spec(spec) if isinstance(spec, (str, Mapping)) else spec
    for flow in flows:
        validate_dataflow(flow)
    settings = settings.started()
    deliveries: list[Delivery] = []
    for flow in flows:
        retry_flows = (
            [with_overwrite_for_new_folders(spark, flow, settings)] * retries
            if retries
            else []
        )
        for attempt, attempt_flow in enumerate([flow, *retry_flows]):
            try:
                deliveries += run_attempt(
                    spark, attempt_flow, settings, on_delivery=on_delivery
                )
                break
            except SinkError as error:
                log.error(
                    "attempt %d failed: %s (%s)", attempt + 1, error, error.__cause__
                )
                if attempt == retries:
                    raise
    return deliveries
