"""Stateful event-time jobs: streaming deduplication and windowed rates.

Both expect the stream in arrival order. They process only rows whose event time is at most a
fixed delay before their arrival time and quarantine the rest. The watermark lags by that delay,
so it bounds the state without dropping in-order rows. A row that is so far out of order that it
falls behind the watermark is also quarantined.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsieve import storage
from rowsieve.frames import cached, union_all
from rowsieve.functions.time import follows_within, to_micros
from rowsieve.operators.validate import Verdict
from rowsieve.sinks.files import write_files
from rowsieve.streaming.runner import StreamSettings, batch_output_name


@dataclass(frozen=True)
class LatenessPolicy:
    """Defines which rows are on time. `disorder` is the tolerated deviation from arrival order."""

    event_time: str
    arrival: str
    max_delay: timedelta
    disorder: timedelta = timedelta(minutes=1)

    @property
    def holds(self) -> Column:
        return follows_within(self.event_time, self.arrival, self.max_delay)

    def watermarked(self, stream_df: DataFrame) -> DataFrame:
        """Drop rows whose event time is null, after arrival or too old, and add the watermark."""
        watermark_delay = f"{to_micros(self.max_delay + self.disorder)} microseconds"
        # Null out invalid event times first, so they cannot advance the watermark in any query plan.
        masked_df = stream_df.withColumn(
            self.event_time, F.when(self.holds, F.col(self.event_time))
        )
        return masked_df.dropna(subset=[self.event_time]).withWatermark(
            self.event_time, watermark_delay
        )

    def start(
        self,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        batch_handler: Callable[[DataFrame, int], None],
        quarantine_dir: str,
        stream_settings: StreamSettings,
        name: str,
        state_expiry: Column | None = None,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Apply `aggregate` to the on-time rows and pass each batch's updates to `batch_handler`.

        All other rows are written to `quarantine_dir` as Parquet, as are rows whose state has
        expired. That happens once the watermark reaches `state_expiry` (default: the event time).
        """
        results_df = aggregate(self.watermarked(stream_df)).select(
            F.struct("*").alias("result")
        )
        combined_df = union_all(
            [results_df, stream_df.select(F.struct("*").alias("row"))]
        )
        state_expiry = F.col(self.event_time) if state_expiry is None else state_expiry

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            is_expired = state_expiry <= stream_settings.watermark_before(
                batch_df, name, batch_id
            )
            output_dir = storage.join(
                quarantine_dir, f"delivery={batch_output_name(batch_df, batch_id)}"
            )
            with cached(batch_df):
                batch_handler(
                    batch_df.filter("result IS NOT NULL").select("result.*"), batch_id
                )
                input_df = batch_df.filter("row IS NOT NULL").select("row.*")
                late_df = input_df.filter(~self.holds | is_expired)
                write_files(
                    late_df, [output_dir], "parquet", "overwrite", in_place=True
                )

        return stream_settings.for_each_batch(
            combined_df, name, process_batch, "update", large_state
        )


def first_sightings(
    timely: DataFrame, record: Sequence[str], stamp: str = "dt"
) -> DataFrame:
    """Deduplicate on the `record` columns, emitting each record in its first batch (`update` mode).

    `record` must include the watermarked column. This uses an aggregation instead of
    `dropDuplicates`, because in a stream only aggregations combine duplicates before the shuffle.
    A record is new if it has appeared in only one batch. Batches are identified by their
    timestamp, which is stable across replays and is stored in the `stamp` column.
    """
    return (
        timely.select(*record, F.current_timestamp().alias("_batch"))
        .groupBy(*record)
        .agg(F.min("_batch").alias(stamp), F.max("_batch").alias("_last_batch"))
        .filter(F.col(stamp) == F.col("_last_batch"))
        .drop("_last_batch")
    )


def window_counts(
    timely: DataFrame, verdict: Verdict, event_time: str, length: str, slide: str
) -> DataFrame:
    """Return running `n_rows` and `n_rejected` counts per `window_start` (`update` mode)."""
    return (
        timely.groupBy(F.window(event_time, length, slide))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(verdict.rejected).alias("n_rejected"),
        )
        .select(F.col("window.start").alias("window_start"), "n_rows", "n_rejected")
    )
