"""Track the files a stream has ingested from its landing folder in a table that can be joined.

Each batch that finds new files logs their names as a numbered segment before delivering them.
Every second segment also compacts the previous one, every fourth the previous three, and so on.
After a million such batches, at most twenty segments must be read to list every file.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve import storage
from rowsieve.sources.file_tasks import LISTING_SCHEMA
from rowsieve.storage import Workspace


def _covering_parts(segment_no: int) -> set[int]:
    """Return the segments that together hold every file name up to `segment_no` exactly once."""
    return {segment_no >> bit << bit for bit in range(segment_no.bit_length())}


class ArrivalLog:
    """A log of the files ingested by a single stream, stored in `folder`.

    Files are identified by name and stay in the log after they are removed from the source.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        # Segments are named NUMBER-BATCH. Other entries are staging folders left by killed runs.
        names = (
            name for name in storage.list_names(spark, folder) if name[0].isdigit()
        )
        self._batch_of = dict(map(int, name.split("-")) for name in names)

    def new_files(self, listing_df: DataFrame, batch_no: int) -> DataFrame | None:
        """Return the rows of `listing_df` whose `file_name` is new, or None if there are none.

        A replayed batch gets the same files as its first attempt, even if more have arrived since.
        """
        segment_no = max(self._batch_of, default=0)
        if self._batch_of.get(segment_no) != batch_no:
            segment_no += 1
            if not self._add(listing_df, segment_no, batch_no):
                return None
        return (
            self._read([segment_no])
            .filter(F.col("batch_no") == batch_no)
            .drop("batch_no")
        )

    def _add(self, listing_df: DataFrame, segment_no: int, batch_no: int) -> bool:
        if previous_segments := _covering_parts(segment_no - 1):
            listing_df = listing_df.join(
                self._read(previous_segments).hint("merge"), "file_name", "left_anti"
            )
        staging = Workspace(self.spark, "draft", within=self.folder)
        try:
            new_files_df = listing_df.withColumn(
                "batch_no", F.lit(batch_no).cast("bigint")
            )
            _, metrics = staging.save_measuring(
                new_files_df, "part", F.count("*").alias("n_files")
            )
            if not metrics["n_files"]:
                return False
            if segments_to_compact := previous_segments - _covering_parts(segment_no):
                self._read(segments_to_compact).hint("rebalance").write.parquet(
                    staging.path("part"), "append"
                )
            storage.rename(
                self.spark, staging.path("part"), self._path(segment_no, batch_no)
            )
            self._batch_of[segment_no] = batch_no
            return True
        finally:
            staging.remove()

    def _path(self, segment_no: int, batch_no: int) -> str:
        return storage.join(self.folder, f"{segment_no}-{batch_no}")

    def _read(self, segments: Iterable[int]) -> DataFrame:
        paths = [
            self._path(segment_no, self._batch_of[segment_no])
            for segment_no in segments
        ]
        return self.spark.read.schema(f"{LISTING_SCHEMA}, batch_no bigint").parquet(
            *paths
        )
