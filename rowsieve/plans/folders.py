"""Validate sink folders and choose their save modes for retries, before the first write."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import SparkSession

from rowsieve import storage
from rowsieve.errors import DestinationExistsError, WiringError
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Dataflow, Sink, Source
from rowsieve.sinks.files import raise_if_exists, parse_save_mode
from rowsieve.sources.landing import normalize_landing_path


def validate_output_folders(
    spark: SparkSession,
    sources: Iterable[Source],
    sinks: Iterable[Sink],
    settings: RunSettings,
) -> None:
    """Raise if a write would overwrite the run's input or is not allowed by its save mode."""
    input_paths = [
        storage.qualify_path(spark, normalize_landing_path(settings.source_path(s)))
        for s in sources
    ]
    output_paths: list[str] = []
    for sink in sinks:
        if sink.outbox:
            settings.output_path(sink, sink.outbox)
        if not sink.folders:
            continue
        mode = parse_save_mode(sink.save_mode)
        for path in settings.sink_paths(sink):
            target = storage.qualify_path(spark, path)
            if mode == "overwrite" and any(
                storage.paths_overlap(target, folder) for folder in input_paths
            ):
                raise WiringError(
                    f"sink {sink.name!r} would overwrite its own input at {target}"
                )
            if mode == "error":
                raise_if_exists(spark, [target])
                if any(storage.contains(target, folder) for folder in output_paths):
                    raise DestinationExistsError(
                        f"{target} is written by an earlier sink"
                    )
            output_paths.append(target)


def with_overwrite_for_new_folders(
    spark: SparkSession, flow: Dataflow, settings: RunSettings
) -> Dataflow:
    """The dataflow for a retry, in which each folder that does not exist yet is overwritten.

    Whatever a failed attempt leaves there is the run's own. Under its declared mode a retry would
    refuse that folder, add to it, or skip it and so lose the rows.
    """
    sinks, seen_folders = [], []
    for sink in flow.sinks:
        new_paths, other_paths = [], []
        for path, folder in zip(sink.folders, settings.sink_paths(sink)):
            folder = storage.qualify_path(spark, folder)
            has_overlap = any(
                storage.paths_overlap(folder, other) for other in seen_folders
            )
            (
                other_paths
                if has_overlap or storage.exists(spark, folder)
                else new_paths
            ).append(path)
            seen_folders.append(folder)
        if not new_paths:
            sinks.append(sink)
            continue
        sinks.append(replace(sink, paths=tuple(new_paths), save_mode="overwrite"))
        if other_paths:
            sinks.append(replace(sink, paths=tuple(other_paths)))
    return replace(flow, sinks=tuple(sinks))
