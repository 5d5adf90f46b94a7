"""Find linked members within each bucket without materializing all candidate pairs.

Candidate generation assigns ids to buckets, and a skewed bucket may hold a third of all ids. Each
bucket is therefore split into blocks of bounded weight, and a task compares one or two blocks. It
returns a spanning forest, which has fewer links than members but the same connected components as
the full set of linked pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.tables import join_materialized
from rowsieve.llm.tasks import ColumnBatch, map_groups
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

# Takes a batch and returns a function of (row index, candidate indices), which gives a boolean
# mask of the candidates linked to that row.
LinkPredicate = Callable[[ColumnBatch], Callable[[int, np.ndarray], np.ndarray]]

# A member's weight is its payload size plus a fixed overhead, which bounds the rows per block.
BLOCK_WEIGHT = 8 << 20
MEMBER_OVERHEAD_BYTES = 8 << 10

TILE_KEYS = ["bucket", "left", "right"]


def find_candidate_buckets(postings: DataFrame) -> DataFrame:
    """Return the `id`, `bucket` postings whose bucket has more than one member.

    Near-duplicates collide in many buckets, so buckets with identical members are deduplicated.
    Note that `postings` is read more than once.
    """
    buckets = (
        postings.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    bucket_ids = Workspace(postings.sparkSession, "buckets").save(
        buckets.select("bucket"), "shared"
    )
    return lookup_join(postings, bucket_ids, ["bucket"], "inner")


def _n_blocks(weight: Column) -> Column:
    return F.ceil(F.zeroifnull(F.sum(weight)) / BLOCK_WEIGHT)


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("id", "bucket"), n_blocks_col)


def _member_weight() -> Column:
    return F.col("n_bytes") + MEMBER_OVERHEAD_BYTES


def in_tiles(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replicate materialized `members` into tiles (block pairs) for pairwise comparison.

    Each `loose` member shares a tile with every other member of its bucket. Non-loose blocks are
    never paired with each other, so replication grows only with the number of loose members. A
    tile is identified by `TILE_KEYS`; each row also carries its own `block` and its payload.
    """
    workspace = Workspace(members.sparkSession, "tiles")
    is_loose = F.col("loose")
    block_counts = members.groupBy("bucket").agg(
        _n_blocks(F.when(is_loose, _member_weight())).alias("n_loose"),
        _n_blocks(F.when(~is_loose, _member_weight())).alias("n_firm"),
    )
    block_counts = workspace.save(block_counts.filter("n_loose > 0"), "shapes")
    block = F.when(is_loose, _assign_block("n_loose")).otherwise(
        F.col("n_loose") + _assign_block("n_firm")
    )
    assignments = lookup_join(members, block_counts, ["bucket"], "inner").withColumn(
        "block", block
    )
    paired_blocks = F.expr("sequence(0, n_loose + if(loose, n_firm, 0) - 1)")
    return (
        join_materialized(payloads, workspace.save(assignments, "placed"), "id")
        .withColumn("partner", F.explode(paired_blocks))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .drop("n_loose", "n_firm", "partner")
    )


def _build_spanning_forest(
    rows: ColumnBatch,
    predicate: LinkPredicate,
    seed_rows: np.ndarray,
    sides: np.ndarray,
) -> np.ndarray:
    """Return the index of each row's tree root. The `seed_rows` start out as a single tree.

    A row is compared only with unvisited rows that have a different value in `sides`, so a cluster
    of near-duplicates costs one comparison per member.
    """
    n_rows, is_linked = len(sides), predicate(rows)
    roots = np.arange(n_rows)
    unvisited = np.ones(n_rows, bool)
    for stack in [seed_rows.tolist(), *([row] for row in range(n_rows))]:
        if not stack or not unvisited[stack[0]]:
            continue
        root = stack[0]
        roots[stack], unvisited[stack] = root, False
        while stack:
            current = stack.pop()
            candidates = np.flatnonzero(unvisited & (sides != sides[current]))
            if len(candidates):
                neighbours = candidates[is_linked(current, candidates)]
                roots[neighbours], unvisited[neighbours] = root, False
                stack.extend(neighbours.tolist())
    return roots


def _flag_unresolved_members(
    trees: DataFrame, find_vertex_cover: Callable | None, workspace: Workspace
) -> DataFrame:
    """Flag members as `loose` so that every unresolved link has at least one loose endpoint.

    Both the members not connected to the pivot and those returned by `find_vertex_cover` satisfy
    this. The smaller set is chosen for each unresolved bucket.
    """
    is_unreached = ~F.col("reached")
    if find_vertex_cover is None:
        return trees.withColumn("loose", is_unreached)
    unresolved = workspace.save(
        trees.filter(is_unreached).select("bucket").distinct(), "unsettled"
    )
    members = lookup_join(trees, unresolved, ["bucket"], "left_semi")
    cover = find_vertex_cover(
        workspace.save(members.select("id").distinct(), "doubtful")
    )
    flagged = members.join(
        cover.withColumn("sociable", F.lit(True)).hint("merge"), "id", "left"
    )
    flagged = workspace.save(flagged.fillna(False), "marked")
    strategies = flagged.groupBy("bucket").agg(
        (F.count_if("sociable") < F.count_if(is_unreached)).alias("by_sociable")
    )
    is_loose = F.when(F.col("by_sociable"), F.col("sociable")).otherwise(is_unreached)
    with_strategy = lookup_join(
        flagged, workspace.save(strategies, "fewer"), ["bucket"]
    )
    return with_strategy.select(*trees.columns, is_loose.alias("loose"))


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    predicate: LinkPredicate,
    find_vertex_cover: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links `a`, `b` with the same components as all linked pairs that share a bucket.

    `members` has `id`, `bucket` and `n_bytes`, the size of its row in `payloads`. `payloads` has
    `id` and the columns that `predicate` needs. The first pass compares the members of each block
    with each other and with the pivot, the bucket's minimum id. This resolves small buckets, and
    large buckets of near-duplicates, in linear time. In the second pass, members of large buckets
    that are not connected to the pivot are compared with all other members, tile by tile.

    `find_vertex_cover` can avoid most of the second pass. Given a DataFrame of `id`, it returns a
    subset such that no two of the remaining ids are linked.
    """
    workspace = Workspace(members.sparkSession, "links")
    members = workspace.save(members.select("id", "bucket", "n_bytes"), "members")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), _n_blocks(_member_weight()).alias("n_blocks")
    )
    with_stats = lookup_join(
        members, workspace.save(bucket_stats, "shapes"), ["bucket"]
    )
    # Aggregate to one row per id so each payload is joined once, however many buckets it is in.
    memberships = with_stats.groupBy("id").agg(
        F.collect_list(F.struct(*with_stats.columns)).alias("places")
    )
    all_blocks = F.expr("sequence(0, n_blocks - 1)")
    blocks = F.when(F.expr("id = pivot"), all_blocks).otherwise(
        F.array(_assign_block("n_blocks"))
    )
    block_rows = (
        join_materialized(payloads, workspace.save(memberships, "places"), "id")
        .select(*payloads.drop("id").columns, F.inline("places"))
        .withColumn("block", F.explode(blocks))
    )

    def link_block(rows: ColumnBatch):
        ids = rows["id"]
        roots = _build_spanning_forest(
            rows, predicate, np.flatnonzero(ids == rows["pivot"]), np.arange(len(ids))
        )
        reached = (ids[roots] == rows["pivot"]) | (rows["n_blocks"] == 1)
        emit_mask = (ids != ids[roots]) | (rows["n_blocks"] > 1) & (
            ids != rows["pivot"]
        )
        result = {name: rows[name][emit_mask] for name in ("id", "bucket", "n_bytes")}
        yield {**result, "root": ids[roots][emit_mask], "reached": reached[emit_mask]}

    schema = "id long, bucket long, n_bytes long, root long, reached boolean"
    trees, metrics = workspace.save_measuring(
        map_groups(block_rows, ["bucket", "block"], link_block, schema),
        "trees",
        F.count_if(~F.col("reached")).alias("n_stray"),
    )
    links = trees.selectExpr("id AS a", "root AS b")
    if not metrics["n_stray"]:
        return links

    def link_tile(rows: ColumnBatch):
        ids = rows["id"]
        is_diagonal = rows["left"][0] == rows["right"][0]
        sides = np.arange(len(ids)) if is_diagonal else rows["block"]
        roots = ids[
            _build_spanning_forest(
                rows, predicate, np.flatnonzero(rows["reached"]), sides
            )
        ]
        is_new_link = ~rows["reached"] & (ids != roots)
        yield {"a": ids[is_new_link], "b": roots[is_new_link]}

    tiles = in_tiles(
        _flag_unresolved_members(trees.drop("root"), find_vertex_cover, workspace),
        payloads,
    )
    return links.union(map_groups(tiles, TILE_KEYS, link_tile, "a long, b long"))
