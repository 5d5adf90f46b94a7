"""A plain Parquet table that supports upserts, with one current row per key."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsieve import storage
from rowsieve.operators.skew import latest_per_key

_VERSION_FOLDER = re.compile(r"(\d+)-(snapshot|changes)")


class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest `order` for each key.

    Merges are therefore idempotent and order-independent. To delete a key, merge a tombstone row
    and filter it out on read; the tombstone also prevents older rows from reappearing.

    Each merge writes a new version folder and leaves earlier ones unchanged, so neither readers
    nor failed writes encounter a partially overwritten table. Every `snapshot_every`-th version is
    a full snapshot; the others hold only their own changes, which keeps frequent small merges
    cheap. Versions older than the latest snapshot are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str],
        snapshot_every: int = 10,
    ):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.order = order
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.snapshot_every = snapshot_every

    def merge(self, df: DataFrame) -> None:
        next_version, active_folders = self._versions()
        df = df.select(self.schema.names)
        is_snapshot = not active_folders or len(active_folders) >= self.snapshot_every
        if is_snapshot and active_folders:
            df = df.unionByName(self._scan(active_folders))
        name = f"{next_version:010d}-{'snapshot' if is_snapshot else 'changes'}"
        folder = storage.join(self.root, name)
        latest_per_key(df, self.keys, self.order).to(self.schema).write.parquet(folder)
        storage.create_text(self.spark, storage.join(folder, "_MERGED"), "")

    def read(self) -> DataFrame:
        _, active_folders = self._versions()
        if not active_folders:
            return self.spark.createDataFrame([], self.schema)
        stored_df = self._scan(active_folders)
        if len(active_folders) > 1:
            stored_df = latest_per_key(stored_df, self.keys, self.order)
        return stored_df.select(self.schema.names)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _versions(self) -> tuple[int, list[str]]:
        """Return the next version number and the committed folders back to the latest snapshot."""
        names = storage.list_names(self.spark, self.root)
        versions = [match for match in map(_VERSION_FOLDER.fullmatch, names) if match]
        active_folders = []
        for version in reversed(versions):
            folder = storage.join(self.root, version[0])
            if storage.exists(self.spark, storage.join(folder, "_MERGED")):
                active_folders.append(folder)
                if version[2] == "snapshot":
                    break
        return (int(versions[-1][1]) + 1 if versions else 0), active_folders
