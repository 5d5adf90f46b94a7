"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a ring of 64-bit hashes, and a key maps to the first node at or
after its own hash. A shard accepts keys in the order of a second hash until it reaches capacity.
Overflowing keys move clockwise in later rounds, skipping the nodes of full shards. Each round fills
at least one shard, usually half of the open ones, and processes only the previous round's overflow.

Everything runs as DataFrame operations. The driver collects one load summary per shard and round.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.llm.tables import join_materialized, deduplicate_by_id
from rowsieve.storage import Workspace

_LEAST, _GREATEST = -(2**63), 2**63 - 1


def _lookup_by_shard(values: Mapping[int, int], n_shards: int) -> Column:
    literals = ", ".join(f"{values.get(shard, 0)}L" for shard in range(n_shards))
    return F.expr(f"array({literals})[shard]")


def build_hash_ring(spark: SparkSession, n_shards: int, n_replicas: int) -> DataFrame:
    """Return each virtual node's `shard` and ring `point`. Adding a shard moves no other nodes."""
    nodes = spark.range(n_shards * n_replicas, numPartitions=1).selectExpr(
        f"CAST(id div {n_replicas} AS INT) AS shard", f"id % {n_replicas} AS replica"
    )
    return nodes.select("shard", F.xxhash64("shard", "replica").alias("point"))


def _with_ring_shard(keys: DataFrame, ring: DataFrame, n_nodes: int) -> DataFrame:
    """Add the `shard` of the first node clockwise from each key.

    The ring is split into about as many equal segments as it has nodes, so each key is compared
    only with the few arcs in its segment. The broadcast arc table has under three rows per node.
    """
    shift = 64 - n_nodes.bit_length()
    ring_window = Window.orderBy("point", "shard")
    # Keys past the last node wrap around to the first.
    closed_ring = ring.union(
        ring.agg(F.min(F.struct("point", "shard")).shard, F.lit(_GREATEST))
    )
    arcs = closed_ring.withColumn(
        "previous", F.lag("point").over(ring_window)
    ).selectExpr(
        "*",
        f"explode(sequence(shiftright(nvl(previous, {_LEAST}), {shift}),"
        f" shiftright(point, {shift}))) AS segment",
    )
    position = F.xxhash64("doc_id")
    is_past_previous = F.isnull("previous") | (position > F.col("previous"))
    return (
        keys.withColumn("segment", F.shiftright(position, shift))
        .join(F.broadcast(arcs), "segment")
        .filter(is_past_previous & (position <= F.col("point")))
        .select(*keys.columns, "shard")
    )


def _with_queue_position(keys: DataFrame, n_open: int) -> DataFrame:
    """Add `rows_ahead` and `weight_ahead`: the count and weight of preceding keys in the shard.

    Each shard's queue is bucketed by the leading bits of its sort hash, so the per-shard window
    sums only bucket totals. There are a few buckets per shuffle partition, regardless of key count.
    """
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = F.xxhash64("doc_id", F.lit(1))
    bucketed = keys.withColumn(
        "lot", F.shiftright(sort_hash, 63 - (16 * n_partitions // n_open).bit_length())
    )
    amounts = {"rows_ahead": F.lit(1), "weight_ahead": F.col("weight")}

    def sum_preceding(amount: Column | str, window: Window) -> Column:
        return F.zeroifnull(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    shard_window = Window.partitionBy("shard").orderBy("lot")
    bucket_offsets = (
        bucketed.groupBy("shard", "lot")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns({name: sum_preceding(name, shard_window) for name in amounts})
    )
    bucket_window = Window.partitionBy("shard", "lot").orderBy(sort_hash, "doc_id")
    return bucketed.join(F.broadcast(bucket_offsets), ["shard", "lot"]).withColumns(
        {
            name: F.col(name) + sum_preceding(amount, bucket_window)
            for name, amount in amounts.items()
        }
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    balance: str = "rows",
    slack: float | Fraction = 0,
    n_replicas: int = 512,
) -> DataFrame:
    """Return each document's `doc_id`, `size`, `text_crc32`, `shard` and zero-based `slot` in it.

    `size` is the text's length in UTF-8 bytes plus one, with null treated as empty. `balance`
    selects whether load is measured in `rows` or `bytes`, the sum of sizes. A shard's capacity is
    `1 + slack` times the mean load. Without slack, row counts differ by at most one (`rows`), or no
    shard exceeds the mean size by a whole document (`bytes`). With slack, fewer keys are reassigned
    when the table changes.

    An added shard receives its share of the keys, and few others move. Sharding is by id, so
    duplicate texts cause no skew. Rows are deduplicated by id, keeping the greatest text. Empty
    input produces no rows, and some shards stay empty if there are fewer rows than shards.
    """
    if balance not in ("rows", "bytes") or min(n_shards, n_replicas) < 1 or slack < 0:
        raise ValueError(
            "balance rows or bytes over at least one shard, with no negative slack"
        )
    workspace = Workspace(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc_metadata = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    pending, totals = workspace.save_measuring(
        doc_metadata.withColumn(
            "weight", F.col("size") if balance == "bytes" else F.lit(1)
        ),
        "keys",
        F.expr("zeroifnull(sum(weight)) AS weight"),
    )
    base_capacity, remainder = divmod(
        math.ceil(totals["weight"] * (1 + Fraction(slack))), n_shards
    )
    free_capacity = {
        shard: base_capacity + (shard < remainder) for shard in range(n_shards)
    }
    row_counts = dict.fromkeys(free_capacity, 0)
    assignments = []
    ring = build_hash_ring(docs.sparkSession, n_shards, n_replicas)
    for round_no in count():
        n_open = max(sum(c > 0 for c in free_capacity.values()), 1)
        capacity_col = _lookup_by_shard(free_capacity, n_shards)
        candidates = _with_ring_shard(
            pending, ring.filter(capacity_col > 0), n_open * n_replicas
        )
        slot = F.when(
            F.col("weight_ahead") < capacity_col,
            _lookup_by_shard(row_counts, n_shards) + F.col("rows_ahead"),
        )
        round_result = workspace.save(
            _with_queue_position(candidates, n_open).select(
                *candidates.columns, slot.alias("slot")
            ),
            f"round-{round_no}",
        )
        assignments.append(round_result.filter("slot IS NOT NULL"))
        pending = round_result.filter("slot IS NULL").drop("shard", "slot")
        loads = round_result.groupBy("shard").agg(
            F.count("slot"),
            F.expr("sum(nvl2(slot, weight, 0))"),
            F.count_if(F.isnull("slot")),
        )
        n_overflowing = 0
        for shard, n_assigned, assigned_weight, n_rejected in loads.collect():
            row_counts[shard] += n_assigned
            free_capacity[shard] -= assigned_weight
            n_overflowing += n_rejected
        if not n_overflowing:
            return union_all(assignments).drop("weight")


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` to a new Parquet table partitioned by `shard`.

    A shard may be written by many tasks. Each file holds a contiguous, ascending range of slots.
    """
    rows = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), "text")
    assigned = join_materialized(
        rows, assignment.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_rows = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.select("shard", "slot", "doc_id", "text").write.parquet(
        path, partitionBy="shard"
    )
