"""A Parquet table that supports hard deletes, with an audit receipt for each erased row."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from rowsieve import storage
from rowsieve.frames import quote
from rowsieve.storage import Workspace

ERASED_AT = "erased_at"


class ErasableTable:
    """A table under `root` made up of its `rows`, erasure `receipts` and a write-ahead log.

    Erasure must not leave an older version behind, so the rows are overwritten in place. To make
    that safe, the full result is first staged and recorded in the log. An erasure interrupted
    after that point is completed by the next call. Concurrent writes are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, ids: Sequence[str]
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.ids = ids
        self._receipt = StructType([schema[name] for name in ids]).add(
            ERASED_AT, TimestampType()
        )

    def append(self, df: DataFrame) -> None:
        self._complete()
        df.to(self.schema).write.parquet(self._path("rows"), "append")

    def rows(self) -> DataFrame:
        return self._read("rows", self.schema)

    def receipts(self) -> DataFrame:
        """Return the `ids` and `ERASED_AT` of each erased row. No other columns are retained."""
        return self._read("receipts", self._receipt)

    def erase(self, mark_rows: Callable[[DataFrame], DataFrame]) -> int:
        """Erase the rows to which `mark_rows` adds a non-null `ERASED_AT`, and return their count.

        Rows are evaluated in a single pass. If none are erased, no files change.
        """
        last_erasure_no = self._complete()
        workspace = Workspace(self.spark, "erasure")
        is_kept = F.col(ERASED_AT).isNull()
        marked_df = mark_rows(self.rows()).select(
            *map(quote, self._receipt.names),
            F.when(is_kept, F.struct(*map(quote, self.schema.names))).alias("row"),
            is_kept.alias("is_kept"),
        )
        staged_df = workspace.save(marked_df, "outcome", partitionBy="is_kept")
        if n_erased := staged_df.filter("NOT is_kept").count():
            entry = {
                "outcome": workspace.path("outcome"),
                "schema": marked_df.schema.jsonValue(),
            }
            entry_path = self._path("log", f"{last_erasure_no + 1:010d}.begun")
            storage.create_text(self.spark, entry_path, json.dumps(entry))
            self._complete()
        workspace.remove()
        return n_erased

    def _complete(self) -> int:
        """Apply the latest erasure in the log if it is still pending, and return its number."""
        entries = [
            n
            for n in storage.list_names(self.spark, self._path("log"))
            if n[0].isdigit()
        ]
        erasure_no, _, state = (entries or ["0.done"])[-1].partition(".")
        if state == "begun":
            entry = json.loads(
                storage.read_text(self.spark, self._path("log", entries[-1]))
            )
            reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
            staged_df = reader.parquet(entry["outcome"])
            receipts_df = staged_df.filter("NOT is_kept").drop("row", "is_kept")
            receipts_df.write.parquet(
                self._path("receipts", f"erasure={erasure_no}"), "overwrite"
            )
            staged_df.filter("is_kept").select("row.*").write.parquet(
                self._path("rows"), "overwrite"
            )
            storage.create_text(self.spark, self._path("log", f"{erasure_no}.done"), "")
        return int(erasure_no)

    def _path(self, *names: str) -> str:
        return storage.join(self.root, *names)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        self._complete()
        storage.make_folder(self.spark, self._path(name))
        stored_df = self.spark.read.schema(schema).parquet(self._path(name))
        return stored_df.select(*map(quote, schema.names))
