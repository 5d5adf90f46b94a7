"""Pin every attempt of a run to the input files of its first attempt.

An outbox is populated only once. If a retry also read newly arrived files, it would write their
rejected records and report the files as processed, but never publish their accepted records.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rowsieve import storage
from rowsieve.errors import WiringError
from rowsieve.plans.inputs import JsonSource, holds_json_arrays
from rowsieve.plans.outputs import outbox_folder
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Dataflow, Source
from rowsieve.sources.landing import LandingZone

_COMPLETION_MARKER = "_complete"


def _filter_landing(
    landing: LandingZone, file_names_df: DataFrame, run_id: str
) -> LandingZone:
    manifest_df = landing.manifest.join(
        file_names_df.hint("merge"), "file_name", "left_semi"
    )
    filtered_landing = LandingZone(
        landing.spark, landing.folder, landing.split_above, manifest_df
    )
    if n_missing := file_names_df.count() - filtered_landing.totals["n_files"]:
        raise WiringError(
            f"run {run_id} cannot go on: {n_missing} of its files left {filtered_landing.folder}"
        )
    return filtered_landing


@contextmanager
def files_of_run(
    spark: SparkSession,
    flow: Dataflow,
    sources: Iterable[Source],
    settings: RunSettings,
) -> Iterator[dict[str, LandingZone]]:
    """Yield a started run's landing zones by JSON source name, or an empty dict without an outbox.

    The first attempt to complete the block saves the file names next to the outbox. Later attempts
    leave newer files for the next run, and raise if any of the saved files is missing.
    """
    sink = next((sink for sink in flow.sinks if sink.outbox), None)
    landings, unsaved_landings = {}, {}
    for source in filter(holds_json_arrays, sources) if sink else ():
        source_id = f"{flow.name}-{source.name}"
        folder = outbox_folder(sink, settings, run=settings.run_id, source=source_id)
        landing = JsonSource(source).landing(spark, settings.source_path(source))
        if storage.exists(spark, storage.join(folder, _COMPLETION_MARKER)):
            file_names_df = spark.read.schema("file_name string").parquet(folder)
            landing = _filter_landing(landing, file_names_df, settings.run_id)
        else:
            unsaved_landings[folder] = landing
        landings[source.name] = landing
    yield landings
    for folder, landing in unsaved_landings.items():
        landing.manifest.select("file_name").write.parquet(folder, "overwrite")
        storage.create_text(spark, storage.join(folder, _COMPLETION_MARKER), "")
