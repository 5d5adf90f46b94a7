"""Canonical ids for exact duplicates, and connected components of links between ids."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]

_BYTES_PER_PARENT = 32


def with_canonical_ids(materialized: DataFrame, workspace: Workspace) -> DataFrame:
    """Add `original`, the minimum `id` per fingerprint, and `n_copies`, the number of such rows.

    A row with a null fingerprint is its own `original`. Duplicates are counted by partial
    aggregation before the shuffle, so even very large groups stay in their partitions.
    """
    duplicate_groups = (
        materialized.dropna(subset=FINGERPRINT_COLUMNS)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min("id").alias("original"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    return (
        lookup_join(
            materialized,
            workspace.save(duplicate_groups, "copies"),
            FINGERPRINT_COLUMNS,
        )
        .withColumns(
            {
                "original": F.expr("nvl(original, id)"),
                "n_copies": F.expr("nvl(n_copies, 1)"),
            }
        )
        .drop(*FINGERPRINT_COLUMNS)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `id` in the links `a`, `b` with its `component_id`, the minimum reachable id.

    Each iteration moves both endpoints of every link to their minimum neighbours (Liu and Tarjan,
    2019), so even long chains converge quickly. Each iteration is materialized to truncate the
    lineage.
    """
    workspace = Workspace(links.sparkSession, "components")
    oriented = links.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    edges = workspace.save(oriented.distinct(), "links")
    for iteration in count():
        parents, parent_metrics = workspace.save_measuring(
            edges.groupBy("a").agg(F.min("b").alias("parent")),
            f"parents-{iteration}",
            F.count("*").alias("n_rows"),
        )
        endpoints = edges.select("a", "b")
        for endpoint in "ab":
            parent_lookup = parents.toDF(endpoint, f"above_{endpoint}")
            endpoints = lookup_join(
                endpoints,
                parent_lookup,
                [endpoint],
                "left",
                parent_metrics["n_rows"] * _BYTES_PER_PARENT,
            )
        rewired = endpoints.selectExpr(
            "a",
            "least(above_a, nvl(above_b, b)) AS low",
            "greatest(above_a, nvl(above_b, b)) AS high",
        ).selectExpr("explode(array(a, high)) AS a", "low AS b", "low != high AS moved")
        edges, edge_metrics = workspace.save_measuring(
            rewired.filter("a != b")
            .groupBy("a", "b")
            .agg(F.max("moved").alias("moved")),
            f"links-{iteration}",
            F.count_if("moved").alias("n_moved"),
        )
        if not edge_metrics["n_moved"]:
            break
    roots = edges.select("b", "b").toDF("a", "b").distinct()
    return workspace.save(
        edges.select("a", "b").union(roots).toDF("id", "component_id"), "result"
    )
