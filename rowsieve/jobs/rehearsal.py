"""Fault injection helpers for verifying on real data that a run is safe to restart."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.errors import RowsieveError
from rowsieve.frames import union_all
from rowsieve.sinks.files import WriteHook
from rowsieve.sinks.outbox import PART_COLUMN
from rowsieve.sinks.topics import Broker


class SimulatedInterruption(RowsieveError):
    """Raised to interrupt a run deliberately when testing restart recovery."""


class StopAfterFirstWrite:
    """Progress callback that raises `SimulatedInterruption` after the first write only."""

    def __init__(self) -> None:
        self.has_stopped = False

    def __call__(self, *progress) -> None:
        if not self.has_stopped:
            self.has_stopped = True
            raise SimulatedInterruption(f"stopped for a rehearsal after {progress}")


def inject_write_failure(failing_path: str) -> WriteHook:
    """Return a hook that fails the last task writing to `failing_path`, after the others start."""

    def write_hook(path: str, df: DataFrame) -> DataFrame:
        failure_expr = F.raise_error(
            f"the write to {path} fails for a rehearsal"
        ).isNull()
        failing_df = (
            df.sparkSession.range(1, numPartitions=1).filter(failure_expr).select()
        )
        return union_all([df, failing_df]) if path == failing_path else df

    return write_hook


@dataclass(frozen=True)
class FlakyBroker:
    """Wraps `broker` to simulate failures in one outbox `attempt`, and tags messages with it.

    Each outbox part is sent in full or not at all. Parts matching `refuses` are not sent, and parts
    matching `forgets` are not acknowledged. Both are predicates on `PART_COLUMN`.
    """

    broker: Broker
    attempt: int
    refuses: Column
    forgets: Column

    def send(
        self, messages: DataFrame, topics: Sequence[str], delivery: str | None = None
    ) -> DataFrame:
        accepted_df = messages.filter(~self.refuses)
        self.broker.send(
            accepted_df.withColumn("attempt", F.lit(self.attempt)), topics, delivery
        )
        return accepted_df.filter(~self.forgets).select(PART_COLUMN)
