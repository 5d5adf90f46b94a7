"""Parse and validate a landing folder in one pass for all sinks, writing it partitioned by branch.

Each record is stored with its file's status, partitioned by its validation results. Every sink
then reads only its own partition. Nothing is parsed twice or cached on executors, so executor loss
between sinks causes no recomputation, and the landing folder is not needed after the pass.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.frames import quote
from rowsieve.operators.validate import Verdict, expand_checks
from rowsieve.plans.inputs import Datasets, JsonSource
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import VALIDATE_FIELDS, Dataflow
from rowsieve.plans.wiring import resolve_step_inputs
from rowsieve.sources.json_arrays import audit_files
from rowsieve.sources.json_files import merge_split_files
from rowsieve.sources.landing import LandingZone
from rowsieve.storage import Workspace

_FILE, _PLACE = "_of_file", "_place_in_file"

_MAX_OPEN_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def _get_source_verdicts(
    flow: Dataflow, source_name: str, schema: StructType, settings: RunSettings
) -> dict[int, Verdict]:
    """Return a `Verdict` for each step that validates the source directly, keyed by step index."""
    verdicts = {}
    for step_index, (step, input_name) in enumerate(resolve_step_inputs(flow)):
        if step.type == VALIDATE_FIELDS and input_name == source_name:
            checks = expand_checks(step.params["validations"])
            verdicts[step_index] = Verdict(
                schema, checks, settings.rules, settings.skip_unknown
            )
        if source_name in step.outputs:
            break
    return verdicts


def materialize_by_branch(
    flow: Dataflow, source: JsonSource, landing: LandingZone, settings: RunSettings
) -> tuple[Datasets, dict[int, tuple]]:
    """Return the source's datasets and each validation's (accepted, rejected) pair by step index.

    Enables concurrent output file writers, unless the session already configures them, so tasks
    need not sort rows by branch. The setting is not restored, as a running write may rely on it.
    """
    spark = landing.spark
    spark.conf.set(_MAX_OPEN_WRITERS_KEY, spark.conf.get(_MAX_OPEN_WRITERS_KEY, "8"))
    audited_df = audit_files(landing.bodies(), source.binding_schema, source.is_exact)
    file_metadata = F.struct(*audited_df.drop("document").columns).alias(_FILE)
    keep_columns = [
        file_metadata,
        F.struct("source_position", "opens_array").alias(_PLACE),
        *source.origin,
    ]
    parsed_df = source.declared_records(audited_df, keep_columns, every_file=True)
    schema = parsed_df.drop(_FILE, _PLACE).schema
    verdicts = _get_source_verdicts(flow, source.name, schema, settings)
    flags = {
        f"_passes_{step_index}": verdict.accepted
        for step_index, verdict in verdicts.items()
    }
    flagged_df = parsed_df.select(
        "*", *(flag.alias(name) for name, flag in flags.items())
    )
    materialized_df = Workspace(spark, "branches").save(
        flagged_df, "rows", partitionBy=list(flags)
    )

    summaries_df = materialized_df.filter(f"{_PLACE}.opens_array").select(f"{_FILE}.*")
    elements_df = materialized_df.filter(f"{_PLACE}.source_position IS NOT NULL")
    # Nest each record in a struct so that its fields cannot collide with `file_name`.
    nested_df = elements_df.selectExpr(f"{_FILE}.file_name", "struct(*) AS row")
    merged_df, files_df = merge_split_files(nested_df, summaries_df)
    records_df = merged_df.select("row.*")
    columns = list(map(quote, schema.names))
    branches = {}
    for (step_index, verdict), passed in zip(
        verdicts.items(), map(F.col, flags), strict=True
    ):
        accepted_df, rejected_df = (
            records_df.filter(condition).select(columns)
            for condition in (passed, ~passed)
        )
        branches[step_index] = accepted_df, verdict.explained(rejected_df)
    return {
        source.name: records_df.select(columns),
        **source.file_lists(files_df),
    }, branches
