"""Resolve parent-child links to their root, at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.frames import union_all
from rowsieve.operators.skew import fits_broadcast, lookup_join, estimate_row_bytes
from rowsieve.storage import Workspace

# Extra pointer jumps that reuse a broadcast are much cheaper than another iteration.
_JUMPS_PER_BROADCAST = 7


def find_roots(
    edges_df: DataFrame, child_col: str, parent_col: str, workspace: Workspace
) -> DataFrame:
    """Add `root` and `depth` to a forest given as one row per child, using pointer jumping.

    The first join resolves the roots' direct children, usually most rows, and excludes them from
    further work. Each deeper row tracks an ancestor and that ancestor's parent. Every iteration
    advances the row's pointer to its ancestor's pointer, so a chain of n edges takes at most about
    log2(n) iterations. Each is checkpointed in `workspace`, so losing an executor recomputes at
    most the current one.
    """
    edge_bytes = estimate_row_bytes(edges_df.select(child_col, parent_col).schema)
    edges_df, stats = workspace.save_measuring(
        edges_df, "links", F.sum(edge_bytes).alias("all")
    )
    grandparents_df = edges_df.select(
        F.col(child_col).alias(parent_col), F.col(parent_col).alias("_grandparent")
    )
    has_grandparent = F.col("_grandparent").isNotNull()
    joined_df, stats = workspace.save_measuring(
        lookup_join(
            edges_df, grandparents_df, [parent_col], lookup_bytes=stats["all"] or 0
        ),
        "grandparents",
        F.count_if(has_grandparent).alias("n_open"),
        F.sum(F.when(has_grandparent, edge_bytes)).alias("deep"),
    )
    root_children_df = joined_df.filter(~has_grandparent).withColumns(
        {"root": F.col(parent_col), "depth": F.lit(1)}
    )
    current_df = joined_df.filter(has_grandparent).selectExpr(
        *edges_df.columns,
        f"{parent_col} AS _via",
        "_grandparent AS root",
        "2 AS depth",
        "false AS _done",
    )
    # A pointer row holds slightly more than twice as many values as an edge.
    pointer_bytes = 3 * (stats["deep"] or 0)
    n_unresolved = stats["n_open"]
    resolved_dfs: list[DataFrame] = []

    for iteration in range(n_unresolved.bit_length() + 2):
        if not n_unresolved:
            result_df = union_all([root_children_df, *resolved_dfs, current_df])
            return result_df.select(*edges_df.columns, "root", "depth")
        pointers_df = union_all([*resolved_dfs, current_df]).selectExpr(
            f"{child_col} AS _via", "struct(_via, root, depth, _done) AS _next"
        )
        next_df = current_df.filter("NOT _done")
        for _ in range(_JUMPS_PER_BROADCAST if fits_broadcast(pointer_bytes) else 1):
            next_df = lookup_join(
                next_df, pointers_df, ["_via"], lookup_bytes=pointer_bytes
            ).selectExpr(
                *edges_df.columns,
                "coalesce(_next._via, _via) AS _via",
                "coalesce(_next.root, root) AS root",
                "depth + coalesce(_next.depth - 1, 0) AS depth",
                "coalesce(_next._done, true) AS _done",
            )
        if iteration:
            resolved_dfs.append(current_df.filter("_done"))
        current_df, counts = workspace.save_measuring(
            next_df, f"roots-{iteration}", F.expr("count_if(NOT _done) AS n_open")
        )
        n_unresolved = counts["n_open"]
    raise ValueError("the links form a cycle")
