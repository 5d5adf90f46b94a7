"""Start streaming queries, wait for them, and replay stored tables through them."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowsieve import storage
from rowsieve.session import session_defaults

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# In update mode, a no-data batch only evicts expired state, which the next batch does anyway.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming job.

    Without an `interval` such as "1 minute", the job processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = storage.join(self.checkpoint, name)
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).trigger(**trigger)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a `foreachBatch` query. A restart may replay the last batch with the same ID.

        State that grows with input volume would not fit in the executor heaps. With `large_state`
        it is stored in RocksDB, unless the session already configures a state store provider.
        """
        defaults = dict(_ROCKSDB_STATE_CONF if large_state else {})
        defaults |= _DISABLE_NO_DATA_BATCHES_CONF if output_mode == "update" else {}
        with session_defaults(stream_df.sparkSession, defaults):
            return (
                self.writer(stream_df, name)
                .outputMode(output_mode)
                .foreachBatch(batch_handler)
                .start()
            )

    def watermark_before(self, batch_df: DataFrame, name: str, batch_id: int) -> Column:
        """Return the timestamp up to which this batch's stateful operators drop rows as late.

        This is the previous batch's watermark, which Spark records in the offset log.
        """
        watermark_ms = 0
        if batch_id:
            offset_log_path = storage.join(
                self.checkpoint, name, "offsets", str(batch_id - 1)
            )
            _, metadata, *_ = storage.read_text(
                batch_df.sparkSession, offset_log_path
            ).splitlines()
            watermark_ms = json.loads(metadata)["batchWatermarkMs"]
        return F.timestamp_millis(F.lit(watermark_ms))


def batch_output_name(batch_df: DataFrame, batch_id: int | str) -> str:
    """Return a name for a micro-batch's output that is stable across replays.

    It includes the query ID stored in the checkpoint: a query with a new checkpoint restarts its
    batch IDs at zero and must not overwrite the previous query's output.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def split_by_time(df: DataFrame, time_col: str, n_slices: int) -> Iterator[DataFrame]:
    """Split `df` into equal time ranges, oldest first. `time_col` must not contain nulls."""
    column = F.col(time_col)
    min_ts, max_ts = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_ts, span = min_ts or 0, (max_ts or 0) - (min_ts or 0) + 1
    bounds = [min_ts + span * index // n_slices for index in range(n_slices + 1)]
    for start, end in pairwise(F.timestamp_micros(F.lit(bound)) for bound in bounds):
        yield df.filter((column >= start) & (column < end))


def replay(
    df: DataFrame,
    time_col: str,
    landing_dir: str,
    start_queries: Callable[[DataFrame], Sequence[StreamingQuery]],
    n_increments: int,
) -> None:
    """Replay a stored table through a streaming job in `time_col` order, simulating live input.

    Each increment is appended to `landing_dir`. The job then resumes from its checkpoint,
    processes the new files and stops.
    """
    spark = df.sparkSession
    for increment_df in split_by_time(df, time_col, n_increments):
        increment_df.write.parquet(landing_dir, "append")
        await_all(
            start_queries(spark.readStream.schema(df.schema).parquet(landing_dir))
        )
