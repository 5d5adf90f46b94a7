"""Run a spec's dataflow as a stream, applying the batch job's steps and sinks per micro-batch.

Each batch is written to its own `delivery=...` subfolder of every sink. A batch replayed after a
restart overwrites that subfolder, so file sinks are exactly-once and Kafka is at-least-once.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowsieve import storage
from rowsieve.errors import WiringError
from rowsieve.frames import cached
from rowsieve.plans.dataflow import run_dataflow
from rowsieve.plans.inputs import JsonSource, holds_json_arrays, read_table
from rowsieve.plans.settings import RunSettings
from rowsieve.plans.spec import Dataflow, Source
from rowsieve.plans.wiring import validate_dataflow
from rowsieve.sources.landing import normalize_landing_path, list_source_files
from rowsieve.stores.arrivals import ArrivalLog
from rowsieve.streaming.runner import StreamSettings, batch_output_name


def stream_dataflow(
    spark: SparkSession,
    flow: Dataflow,
    settings: RunSettings,
    stream_settings: StreamSettings,
) -> StreamingQuery:
    """Monitor the folder of the dataflow's only source and process each new file once.

    For multiple sources, start one stream per dataflow returned by `split_by_source`.

    Files must be added atomically, by renaming them into place.

    A folder of JSON arrays is listed once per trigger, and the listing is joined with the file
    names stored in the checkpoint. Spark's built-in file source would keep all those names in
    driver memory, scan every subfolder, and skip empty files and names starting with `_` or `.`.

    For a JSON source, declare the schema, since a batch may have too few records for schema
    inference, and set `onBroken` to `skip` unless a malformed file should fail the stream.
    """
    source = _prepare_dataflow(spark, flow, settings)
    path = settings.source_path(source)
    if not holds_json_arrays(source):
        stream_df = read_table(spark, source, path, as_stream=True)
        return stream_rows(stream_df, flow, settings, stream_settings)
    landing_dir = normalize_landing_path(path)
    if not storage.exists(spark, landing_dir) or not storage.is_folder(
        spark, landing_dir
    ):
        raise WiringError(f"the landing folder {landing_dir} does not exist")
    arrival_log = ArrivalLog(
        spark, storage.join(stream_settings.checkpoint, flow.name, "arrivals")
    )

    def process_batch(trigger_df: DataFrame, batch_id: int) -> None:
        session = trigger_df.sparkSession
        output_name = batch_output_name(trigger_df, batch_id)
        new_files = arrival_log.new_files(
            list_source_files(session, landing_dir), batch_id
        )
        if new_files is None:
            return
        with ExitStack() as cleanup:
            with storage.workspaces_removed_by(cleanup):
                files = JsonSource(source).landing(session, landing_dir, new_files)
            run_dataflow(
                session, flow, settings, {source.name: files}, delivery_name=output_name
            )

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream_settings.for_each_batch(trigger_stream, flow.name, process_batch)


def stream_rows(
    stream_df: DataFrame,
    flow: Dataflow,
    settings: RunSettings,
    stream_settings: StreamSettings,
    cache: bool = False,
) -> StreamingQuery:
    """Run the dataflow with `stream_df` as its only source.

    Each sink reads the batch separately, which is cheapest for files. Enable `cache` if the
    stream is stateful or expensive to re-read, such as a Kafka topic.
    """
    source = _prepare_dataflow(stream_df.sparkSession, flow, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inputs = {source.name: batch_df}
        output_name = batch_output_name(batch_df, batch_id)
        with cached(batch_df, cache):
            run_dataflow(
                batch_df.sparkSession, flow, settings, inputs, delivery_name=output_name
            )

    return stream_settings.for_each_batch(stream_df, flow.name, process_batch)


def _prepare_dataflow(
    spark: SparkSession, flow: Dataflow, settings: RunSettings
) -> Source:
    """Validate the dataflow, create its sink folders up front, and return its only source."""
    validate_dataflow(flow)
    if len(flow.sources) != 1:
        raise WiringError(
            f"dataflow {flow.name!r} needs exactly one source to run as a stream"
        )
    for path in [path for sink in flow.sinks for path in settings.sink_paths(sink)]:
        storage.make_folder(spark, path)
    return flow.sources[0]
