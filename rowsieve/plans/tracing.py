"""Trace each source row through a chain of steps in a single scan."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.errors import WiringError
from rowsieve.frames import quote
from rowsieve.operators.enrich import build_field_columns
from rowsieve.operators.validate import ERROR_COLUMN, Verdict, expand_checks
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import VALIDATE_FIELDS, Dataflow
from rowsieve.plans.wiring import validate_dataflow, resolve_step_inputs

DATASET_COLUMN = "dataset"


def trace_rows(flow: Dataflow, df: DataFrame, settings: RunSettings) -> DataFrame:
    """Apply the steps to `df`, the first source, and tag each row with its final `dataset`.

    Equivalent to a union of the leaf datasets, but avoids scanning the source once per dataset.
    Each dataset may be the input of at most one step.
    """
    validate_dataflow(flow)
    input_names = [name for _, name in resolve_step_inputs(flow)]
    if len(set(input_names)) < len(input_names):
        raise WiringError(f"dataflow {flow.name!r} forks, so a row has no single end")
    run_time = settings.run_time or datetime.now(UTC)
    df = df.withColumn(DATASET_COLUMN, F.lit(flow.sources[0].name))
    for step, input_name in resolve_step_inputs(flow):
        is_step_input = F.col(DATASET_COLUMN) == input_name
        if step.type == VALIDATE_FIELDS:
            checks = expand_checks(step.params["validations"])
            validation = Verdict(
                df.schema, checks, settings.rules, settings.skip_unknown
            )
            valid_name, invalid_name = step.outputs
            updates = {
                ERROR_COLUMN: (is_step_input & validation.rejected, validation.errors),
                DATASET_COLUMN: (
                    is_step_input,
                    F.when(validation.accepted, valid_name).otherwise(invalid_name),
                ),
            }
        else:
            fields = step.params["addFields"]
            new_columns = build_field_columns(
                fields, run_time, settings.functions, settings.skip_unknown
            )
            updates = {
                name: (is_step_input, column) for name, column in new_columns.items()
            }
            updates[DATASET_COLUMN] = (is_step_input, F.lit(step.outputs[0]))
        existing_columns = {name.lower(): F.col(quote(name)) for name in df.columns}
        df = df.withColumns(
            {
                name: F.when(condition, value).otherwise(
                    existing_columns.get(name.lower())
                )
                for name, (condition, value) in updates.items()
            }
        )
    return df
