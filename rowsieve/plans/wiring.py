"""Connect a dataflow's sources, steps and sinks by dataset name."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from rowsieve.errors import WiringError
from rowsieve.frames import quote
from rowsieve.functions.fields import unknown_name_error
from rowsieve.operators.enrich import add_fields
from rowsieve.operators.validate import ERROR_COLUMN, expand_checks, validate_fields
from rowsieve.plans.inputs import Datasets, dataset_names
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import ADD_FIELDS, VALIDATE_FIELDS, Dataflow, Step
from rowsieve.sinks.files import parse_file_format, parse_save_mode
from rowsieve.sinks.topics import DEFAULT_KEY


def _apply_validate_fields(
    table: DataFrame, step: Step, settings: RunSettings
) -> Sequence[DataFrame]:
    checks = expand_checks(step.params["validations"])
    return validate_fields(table, checks, settings.rules, settings.skip_unknown)


def _apply_add_fields(
    table: DataFrame, step: Step, settings: RunSettings
) -> Sequence[DataFrame]:
    fields = step.params["addFields"]
    return [
        add_fields(
            table, fields, settings.run_time, settings.functions, settings.skip_unknown
        )
    ]


_STEP_HANDLERS = {
    VALIDATE_FIELDS: _apply_validate_fields,
    ADD_FIELDS: _apply_add_fields,
}


def resolve_step_inputs(flow: Dataflow) -> Iterator[tuple[Step, str]]:
    """Yield each step with the name of its input dataset.

    The input defaults to the previous step's first output, or to the last source for the first step.
    """
    default_input = flow.sources[-1].name if flow.sources else ""
    for step in flow.steps:
        yield step, step.params.get("input") or default_input
        default_input = step.outputs[0]


def dataset_roots(flow: Dataflow) -> dict[str, str]:
    """Map each dataset name to the source dataset it is derived from."""
    roots = {name: name for source in flow.sources for name in dataset_names(source)}
    for step, input_name in resolve_step_inputs(flow):
        roots |= dict.fromkeys(step.outputs, roots[input_name])
    return roots


def referenced_fields(flow: Dataflow) -> set[str]:
    """Return the fields that the dataflow validates, sets, or uses as message or partition keys."""
    names = {
        DEFAULT_KEY,
        ERROR_COLUMN,
        *(name for sink in flow.sinks for name in sink.fields),
    }
    for step in flow.steps:
        if step.type == VALIDATE_FIELDS:
            names.update(item["field"] for item in step.params["validations"])
        else:
            names.update(quote(item["name"]) for item in step.params["addFields"])
    return names


def validate_dataflow(flow: Dataflow) -> None:
    """Reject unknown datasets, step types, formats and save modes without reading any data."""
    known_datasets = {name for source in flow.sources for name in dataset_names(source)}
    for step, input_name in resolve_step_inputs(flow):
        if step.type not in _STEP_HANDLERS:
            raise unknown_name_error("step type", step.type, _STEP_HANDLERS)
        if input_name not in known_datasets:
            raise unknown_name_error("dataset", input_name, known_datasets)
        known_datasets.update(step.outputs)
    for sink in flow.sinks:
        if sink.input not in known_datasets:
            raise unknown_name_error("dataset", sink.input, known_datasets)
        if not sink.publishes:
            parse_file_format(sink.format)
            parse_save_mode(sink.save_mode)
            if sink.topics and not sink.paths:
                raise WiringError(
                    f"sink {sink.name!r} lists topics but writes {sink.format} files"
                )


def split_by_source(flow: Dataflow) -> list[Dataflow]:
    """Split a dataflow into one dataflow per source that feeds a sink.

    Steps never combine sources, so the split does not change the output.
    """
    validate_dataflow(flow)
    if len(flow.sources) == 1:
        return [flow]
    source_by_dataset = {
        name: source for source in flow.sources for name in dataset_names(source)
    }
    resolved_steps = []
    for step, input_name in resolve_step_inputs(flow):
        source = source_by_dataset[input_name]
        resolved_steps.append(
            (source, replace(step, params={**step.params, "input": input_name}))
        )
        source_by_dataset |= dict.fromkeys(step.outputs, source)
    subflows = (
        Dataflow(
            f"{flow.name}.{source.name}",
            (source,),
            tuple(
                step for step_source, step in resolved_steps if step_source is source
            ),
            tuple(
                sink for sink in flow.sinks if source_by_dataset[sink.input] is source
            ),
        )
        for source in flow.sources
    )
    return [subflow for subflow in subflows if subflow.sinks]


def apply_steps(
    flow: Dataflow,
    sources: Mapping[str, DataFrame],
    settings: RunSettings,
    precomputed: Mapping[int, Sequence[DataFrame]] | None = None,
) -> Datasets:
    """Apply all steps with a shared run time and return the source and derived datasets.

    `precomputed` holds the outputs of steps already applied during the read, keyed by step index.
    """
    settings = settings.started()
    datasets = dict(sources)
    for step_index, (step, input_name) in enumerate(resolve_step_inputs(flow)):
        handler = _STEP_HANDLERS[step.type]
        results = (precomputed or {}).get(step_index) or handler(
            datasets[input_name], step, settings
        )
        datasets.update(zip(step.outputs, results, strict=True))
    return datasets
