"""Resumable publishing using an outbox that persists messages and tracks acknowledgements.

Messages are grouped into *parts*, the unit of acknowledgement. Parts are bucketed into a few
*waves*, each sent as one Spark write. The number of parts is unbounded because parts and their
acknowledgements are stored as tables, and the driver only collects per-wave counts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve import storage
from rowsieve.errors import UnacknowledgedError
from rowsieve.frames import run_in_parallel
from rowsieve.functions.records import SIDECAR_METADATA
from rowsieve.operators.skew import lookup_join
from rowsieve.sinks.topics import Broker
from rowsieve.storage import Workspace

# String column that identifies a message's part to the broker.
PART_COLUMN = "outbox_part"

NUM_WAVES = 8

_PARTS_SCHEMA = f"wave int, {PART_COLUMN} string, n_messages bigint"


class Outbox:
    """Stores the messages and acknowledgements of a single publish under `root`.

    Delivery is at-least-once. A part is resent only if it was rejected or its acknowledgement was
    lost, and the resent messages are identical, including timestamps. An outbox does not support
    concurrent attempts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @property
    def is_filled(self) -> bool:
        return storage.exists(self.spark, self._path("filled.json"))

    def fill(self, messages: DataFrame, n_waves: int = NUM_WAVES) -> None:
        """Persist `messages`. An interrupted call is not committed and is safe to retry.

        Messages are grouped into parts by `PART_COLUMN`, with null treated as an empty string.
        Without that column, messages are hash-partitioned by key and each wave is a single part.
        """
        part_id = F.pmod(F.xxhash64("key"), F.lit(n_waves))
        if PART_COLUMN in messages.columns:
            part_id = F.coalesce(F.col(PART_COLUMN).cast("string"), F.lit(""))
        wave = (
            F.pmod(F.xxhash64(part_id), F.lit(n_waves))
            if PART_COLUMN in messages.columns
            else part_id
        )
        bucketed_df = messages.withColumns(
            {PART_COLUMN: part_id.cast("string"), "wave": wave.cast("int")}
        )
        bucketed_df = bucketed_df.withMetadata(PART_COLUMN, SIDECAR_METADATA)
        self._write(bucketed_df, "messages", "wave")
        stored_df = self._read("messages", bucketed_df.schema)
        self._write(
            stored_df.groupBy("wave", PART_COLUMN).agg(
                F.count("*").alias("n_messages")
            ),
            "parts",
        )
        storage.make_folder(self.spark, self._path("acknowledged"))
        storage.create_text(
            self.spark, self._path("filled.json"), bucketed_df.schema.json()
        )

    def parts(self) -> DataFrame:
        """Return one row per part with its `wave`, `n_messages` and `is_acknowledged` flag."""
        acked_df = (
            self._read("acknowledged", f"{PART_COLUMN} string")
            .select(PART_COLUMN)
            .distinct()
        )
        ack_flags_df = acked_df.withColumn("is_acknowledged", F.lit(True)).hint("merge")
        return (
            self._read("parts", _PARTS_SCHEMA)
            .join(ack_flags_df, PART_COLUMN, "left")
            .fillna(False)
        )

    def deliver(self, broker: Broker, topics: Sequence[str]) -> int:
        """Send each unacknowledged part once and return the total message count of all parts.

        A failed wave does not stop the others. After all waves have been attempted,
        `UnacknowledgedError` is raised if any part is still unacknowledged.
        """
        workspace = Workspace(self.spark, "attempt")
        try:
            return self._deliver(workspace.save(self.parts(), "parts"), broker, topics)
        finally:
            workspace.remove()

    def _deliver(
        self, parts_df: DataFrame, broker: Broker, topics: Sequence[str]
    ) -> int:
        wave_stats = parts_df.groupBy("wave").agg(
            F.sum("n_messages").alias("n_messages"),
            F.count_if(~F.col("is_acknowledged")).alias("n_pending"),
            F.bool_or("is_acknowledged").alias("is_begun"),
        )
        wave_stats = wave_stats.collect()
        schema_json = json.loads(
            storage.read_text(self.spark, self._path("filled.json"))
        )
        stored_df = self._read("messages", StructType.fromJson(schema_json))
        failures = []

        def send_wave(wave: int, has_acked_parts: bool) -> int:
            in_wave = F.col("wave") == wave
            pending_df = parts_df.filter(in_wave & ~F.col("is_acknowledged")).select(
                PART_COLUMN
            )
            messages = stored_df.filter(in_wave).drop("wave")
            if has_acked_parts:
                messages = lookup_join(messages, pending_df, [PART_COLUMN], "left_semi")
            try:
                return self._acknowledge(pending_df, broker.send(messages, topics))
            except Exception as error:
                failures.append(error)
                return 0

        pending_waves = [
            (row.wave, row.is_begun) for row in wave_stats if row.n_pending
        ]
        n_acknowledged = sum(run_in_parallel(self.spark, send_wave, pending_waves))
        if (
            n_unacknowledged := sum(row.n_pending for row in wave_stats)
            - n_acknowledged
        ):
            raise UnacknowledgedError(self.root, n_unacknowledged) from next(
                iter(failures), None
            )
        return sum(row.n_messages for row in wave_stats)

    def _acknowledge(self, sent_df: DataFrame, acks_df: DataFrame | None) -> int:
        if acks_df is not None:
            sent_df = sent_df.join(
                acks_df.select(PART_COLUMN).distinct().hint("merge"),
                PART_COLUMN,
                "left_semi",
            )
        ack_path = storage.join("acknowledged", f"receipt={uuid.uuid4().hex}")
        self._write(sent_df, ack_path)
        return self._read(ack_path, sent_df.schema).count()

    def _path(self, name: str) -> str:
        return storage.join(self.root, name)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _write(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        df.write.parquet(self._path(name), "overwrite", partition_by)
