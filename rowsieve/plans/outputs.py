"""Write a dataset to a sink declared in a spec."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame

from rowsieve import storage
from rowsieve.functions.fields import find_field
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Sink
from rowsieve.sinks.files import write_files
from rowsieve.sinks.outbox import NUM_WAVES, PART_COLUMN, Outbox
from rowsieve.sinks.topics import encode_messages, send_messages, split_by_size


def write_sink(
    sink: Sink,
    df: DataFrame,
    settings: RunSettings,
    sink_id: str,
    delivery_name: str | None = None,
) -> list[int | None]:
    """Write `df` and return the row count for each destination, or None where it was skipped.

    `sink_id` uniquely identifies the sink within its run, and is stable across attempts.
    """
    if not sink.destinations:
        return []
    if sink.publishes:
        return _write_topic_sink(sink, df, settings, sink_id, delivery_name)
    write_args = sink.options, sink.partition_by
    return _write_file_sink(sink, df, settings, delivery_name, sink.format, *write_args)


def outbox_folder(sink: Sink, settings: RunSettings, /, **partitions: str) -> str:
    """Return the sink's outbox path with a `NAME=VALUE` segment for each of `partitions`."""
    segments = (f"{name}={quote(value, safe='')}" for name, value in partitions.items())
    return storage.join(settings.output_path(sink, sink.outbox), *segments)


def _write_file_sink(
    sink: Sink,
    df: DataFrame,
    settings: RunSettings,
    delivery_name: str | None,
    file_format: str,
    *write_args,
) -> list[int | None]:
    paths, mode, in_place = settings.sink_paths(sink), sink.save_mode, sink.in_place
    if delivery_name is not None:
        paths = [storage.join(path, f"delivery={delivery_name}") for path in paths]
        mode, in_place = "overwrite", True
    return write_files(
        df, paths, file_format, mode, *write_args, in_place=in_place, tap=settings.tap
    )


def _write_topic_sink(
    sink: Sink,
    df: DataFrame,
    settings: RunSettings,
    sink_id: str,
    delivery_name: str | None,
) -> list[int | None]:
    broker = settings.broker_for(sink)
    outbox = None
    oversized_counts = [None] * len(sink.folders)
    if sink.outbox:
        folder = outbox_folder(
            sink, settings, run=delivery_name or settings.run_id, sink=sink_id
        )
        outbox = Outbox(df.sparkSession, folder)

    if not (outbox and outbox.is_filled):
        options = {k: v for k, v in sink.options.items() if not k.startswith("kafka.")}
        partition_columns = list(sink.partition_by)
        if sink.part_by:
            df = df.withColumn(PART_COLUMN, find_field(df.schema, sink.part_by).value)
            partition_columns.append(PART_COLUMN)
        messages_df = encode_messages(df, sink.key, options, partition_columns)
        if sink.max_bytes is not None:
            messages_df, oversized_df = split_by_size(messages_df, sink.max_bytes)
            oversized_counts = _write_file_sink(
                sink, oversized_df, settings, delivery_name, "json"
            )
        if outbox:
            outbox.fill(messages_df, sink.n_waves or NUM_WAVES)

    if outbox:
        n_rows = outbox.deliver(broker, sink.topics)
    else:
        n_rows = send_messages(messages_df, broker, sink.topics, delivery_name)
    return [n_rows] * len(sink.topics) + oversized_counts
