"""Match each rejected event in a stream to its earliest subsequent correction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsieve import storage
from rowsieve.frames import union_all
from rowsieve.functions.time import (
    follows_within,
    to_micros,
    micros_between,
    seconds_between,
)
from rowsieve.operators.skew import skew_join
from rowsieve.operators.validate import Check, Verdict
from rowsieve.sinks.files import write_files
from rowsieve.stores.keyed import KeyedTable
from rowsieve.streaming.runner import StreamSettings

# Rejected events have a null `fix_event_id`. For a correction, `event_id` is the event it corrects.
_EVENT_REF_SCHEMA = "event_id bigint, received_at timestamp, fix_event_id bigint"

_OUTCOME_SCHEMA = (
    "event_id bigint, fix_event_id bigint, wait_seconds bigint,"
    " preference struct<promptness: bigint, seniority: bigint>"
)


class CorrectionMatcher:
    """Stores one outcome per rejected event under `root`: its earliest correction so far, if any.

    A correction is an accepted event whose `corrects_id` references the rejected event and that
    arrives within `match_window` after it. The stream must be ordered by `received_at` to within
    `allowed_lateness`. Events later than that may have missed their match, and are also written to
    the `out_of_order` folder.

    A stream-stream join would send all duplicates and corrections of a rejected event to one task,
    and would emit an unmatched event only once later input had advanced the watermark. Instead,
    each batch is deduplicated, joined with skewed keys handled separately, and upserted into a
    table that is always up to date. State for the next batch is stored as Parquet, with retention
    bounded by `match_window` plus `allowed_lateness`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        checks: Sequence[Check],
        match_window: timedelta = timedelta(hours=24),
        allowed_lateness: timedelta = timedelta(minutes=1),
    ):
        self.root = root
        self.checks = checks
        self.patience = match_window
        self.disorder = allowed_lateness
        outcomes_path = storage.join(root, "outcomes")
        self.table = KeyedTable(
            spark,
            outcomes_path,
            _OUTCOME_SCHEMA,
            ["event_id"],
            ["preference"],
            snapshot_every=10,
        )

    def start(self, events_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
        validated_df = events_df.withColumn(
            "accepted", Verdict(events_df.schema, self.checks).accepted
        )
        event_refs_df = validated_df.selectExpr(
            "if(accepted, corrects_id, event_id) AS event_id",
            "received_at",
            "if(accepted, event_id, NULL) AS fix_event_id",
        ).filter("event_id IS NOT NULL")
        return settings.for_each_batch(event_refs_df, "corrections", self._match)

    def outcomes(self) -> DataFrame:
        """Return each rejected `event_id` with `fix_event_id` and `wait_seconds`.

        Both are null for events with no matching correction.
        """
        return self.table.read().drop("preference")

    def _match(self, batch_df: DataFrame, batch_no: int) -> None:
        spark = batch_df.sparkSession
        current_df = batch_df.withColumn("is_new", F.lit(True))
        if batch_no:
            previous_state_df = spark.read.schema(_EVENT_REF_SCHEMA).parquet(
                self._open_folder(batch_no - 1)
            )
            max_received_at = previous_state_df.agg(
                F.unix_micros(F.max("received_at"))
            ).first()[0]
            age = F.lit(max_received_at).cast("long") - F.unix_micros("received_at")
            late_path = storage.join(self.root, "out_of_order", f"batch={batch_no}")
            late_df = batch_df.filter(age > to_micros(self.disorder))
            write_files(late_df, [late_path], "parquet", "overwrite", in_place=True)
            current_df = union_all(
                [current_df, self._still_relevant(previous_state_df, age)]
            )
        deduplicated_df = current_df.groupBy(
            "event_id", "received_at", F.col("fix_event_id").isNull().alias("is_reject")
        ).agg(
            F.min("fix_event_id").alias("fix_event_id"), F.max("is_new").alias("is_new")
        )
        state_path = self._open_folder(batch_no)
        deduplicated_df.write.parquet(state_path, "overwrite")
        state_df = spark.read.schema(deduplicated_df.schema).parquet(state_path)

        rejected_df = state_df.filter("is_reject")
        corrections_df = state_df.filter("NOT is_reject").select(
            "event_id", "received_at", "fix_event_id"
        )
        rejection_times_df = rejected_df.select(
            "event_id", F.col("received_at").alias("rejected_at")
        )
        joined_df = skew_join(corrections_df, rejection_times_df, ["event_id"], "inner")
        # The table keeps the greatest `preference`; bitwise NOT makes that the earliest correction.
        matched_df = joined_df.filter(
            follows_within("rejected_at", "received_at", self.patience)
        ).select(
            "event_id",
            "fix_event_id",
            seconds_between("rejected_at", "received_at").alias("wait_seconds"),
            F.struct(
                F.bitwise_not(micros_between("rejected_at", "received_at")).alias(
                    "promptness"
                ),
                F.bitwise_not("fix_event_id").alias("seniority"),
            ).alias("preference"),
        )
        self.table.merge(
            union_all([matched_df, rejected_df.filter("is_new").select("event_id")])
        )

    def _still_relevant(self, state_df: DataFrame, age: Column) -> DataFrame:
        """Evict expired state, keeping rejected events and corrections that can still match."""
        ttl = F.when(
            F.col("fix_event_id").isNull(), to_micros(self.patience)
        ).otherwise(0)
        return state_df.filter(age <= ttl + to_micros(self.disorder))

    def _open_folder(self, batch_no: int) -> str:
        """Return the state folder for a batch.

        Two folders alternate, because even a replayed batch needs only the previous batch's state.
        """
        return storage.join(self.root, f"open-{batch_no % 2}")
