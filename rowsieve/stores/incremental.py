"""Incrementally load new rows into the `accepted` and `discards` tables, exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve import storage
from rowsieve.errors import RowsieveError
from rowsieve.frames import quote, union_all
from rowsieve.operators.validate import Check, validate_fields
from rowsieve.sinks.files import write_files

TABLES = ("accepted", "discards")


class Checkpoint(NamedTuple):
    """The last committed run and its arrival high-water mark, in microseconds since the epoch."""

    run_no: int = 0
    handled_until: int | None = None


class IncrementalLoad:
    """Two tables under `root`, partitioned by the `run_no` that added each row.

    A run writes its own partition of each table and then commits with a progress marker. An
    uncommitted run is invisible to readers and the next run overwrites its partitions, so a
    failure at any point neither loses nor duplicates rows.

    Progress is a high-water mark on `arrival_col`, which must be non-decreasing. The mark is
    pushed down to the scan as a filter, so old row groups are skipped. Rows exactly at the mark
    are compared with those already stored for that timestamp, so the rest of a partially loaded
    delivery is still picked up.
    """

    def __init__(
        self, spark: SparkSession, root: str, checks: Sequence[Check], arrival_col: str
    ):
        self.spark = spark
        self.root = root
        self.checks = checks
        self.arrival = arrival_col

    def progress(self) -> Checkpoint:
        folder = storage.join(self.root, "progress")
        markers = [
            name for name in storage.list_names(self.spark, folder) if name[0].isdigit()
        ]
        if not markers:
            return Checkpoint()
        marker_json = storage.read_text(self.spark, storage.join(folder, markers[-1]))
        return Checkpoint(**json.loads(marker_json))

    def run(
        self, df: DataFrame, on_written: Callable[[str, int], None] | None = None
    ) -> Checkpoint:
        """Load the rows of `df` that no committed run has processed.

        `on_written` is called with each table's name and row count as soon as it is written.
        """
        checkpoint = self.progress()
        arrival = F.col(self.arrival)
        if checkpoint.handled_until is not None:
            watermark = F.timestamp_micros(F.lit(checkpoint.handled_until))
            stored_df = union_all(
                self._stored(name, df.schema, checkpoint) for name in TABLES
            )
            boundary_df = df.filter(arrival == watermark).exceptAll(
                stored_df.filter(arrival == watermark)
            )
            df = df.filter(arrival > watermark).union(boundary_df)
        # Pin the upper bound first so both tables stay consistent if the input grows mid-run.
        max_arrival = df.agg(F.unix_micros(F.max(arrival))).first()[0]
        new_rows_df = df.filter(
            arrival <= F.timestamp_micros(F.lit(max_arrival).cast("long"))
        )

        new_checkpoint = Checkpoint(
            checkpoint.run_no + 1,
            checkpoint.handled_until if max_arrival is None else max_arrival,
        )
        for name, output_df in zip(TABLES, validate_fields(new_rows_df, self.checks)):
            partition_path = storage.join(
                self.root, name, f"run_no={new_checkpoint.run_no}"
            )
            (n_rows,) = write_files(
                output_df, [partition_path], "parquet", "overwrite", in_place=True
            )
            if on_written:
                on_written(name, n_rows)
        marker_path = storage.join(
            self.root, "progress", f"{new_checkpoint.run_no:010d}.json"
        )
        storage.create_text(
            self.spark, marker_path, json.dumps(new_checkpoint._asdict())
        )
        return new_checkpoint

    def _stored(
        self, name: str, schema: StructType, checkpoint: Checkpoint
    ) -> DataFrame:
        stored_df = self.spark.read.schema(schema).parquet(
            storage.join(self.root, name)
        )
        return stored_df.filter(F.col("run_no") <= checkpoint.run_no).select(
            *map(quote, schema.names)
        )

    def read(self, name: str) -> DataFrame:
        """Read the committed rows of the `accepted` or `discards` table."""
        last_run_no = self.progress().run_no
        if not last_run_no:
            raise RowsieveError(f"no run has finished under {self.root}")
        stored_df = self.spark.read.parquet(storage.join(self.root, name))
        return stored_df.filter(F.col("run_no") <= last_run_no)
