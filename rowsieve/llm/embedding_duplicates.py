"""Near-duplicate embeddings: join on spherical-cap filters, verify candidates, and count links.

1. Deduplicate identical vectors and list-decode each distinct one to the filters it passes.
2. Verify vectors that share a filter by exact cosine similarity, and build connected components.
3. Count each link once, in the first filter that its two vectors share.

Embeddings are usually biased towards a common mean, which would skew most of them into the same
few caps. Vectors are therefore centred on their group's mean before filtering. Centring preserves
distances, so the threshold distance corresponds to a wider angle for vectors closer to the mean.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import extend
from rowsieve.llm.buckets import (
    TILE_KEYS,
    in_tiles,
    find_candidate_buckets,
    find_spanning_links,
)
from rowsieve.llm.cap_filters import MIN_COSINE, CapFilters, design_filters
from rowsieve.llm.components import (
    FINGERPRINT_COLUMNS,
    connected_components,
    with_canonical_ids,
)
from rowsieve.llm.tables import join_materialized
from rowsieve.llm.tasks import ColumnBatch, map_chunks, map_groups
from rowsieve.llm.vectors import group_by_dimension, to_unit_matrix, prepare_vectors
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

# Pseudo-count of zero vectors that shrinks each mean, so centring barely shifts small groups.
_UNSEEN_VECTORS = 100

# Fallback filter id for vectors too close to their mean to have a meaningful direction from it.
_CORE = -1

_L2_NORM_SQL = "sqrt(aggregate({0}, 0D, (total, x) -> total + double(x) * x))".format


def _sum_unit_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Return the count `n_vectors` and the sum `total` of the L2-normalized vectors per `key`.

    All vectors with the same key must have the same dimension.
    """

    def sum_batch(batch: ColumnBatch):
        for indices, unit_vectors in group_by_dimension(batch["vector"]):
            keys, key_indices, counts = np.unique(
                batch[key][indices], False, True, True
            )
            totals = np.add.reduceat(
                unit_vectors[np.argsort(key_indices)], np.cumsum(counts) - counts
            )
            yield {key: keys, "n_vectors": counts, "total": list(totals)}

    schema = f"{key} long, n_vectors long, total array<double>"
    sorted_totals = F.array_sort(F.collect_list(F.struct("pos", "total")))
    return (
        map_chunks(vectors.select(key, "vector"), sum_batch, schema)
        .select(key, "n_vectors", F.posexplode("total"))
        .groupBy(key, "pos")
        .agg(F.sum("n_vectors").alias("n_vectors"), F.sum("col").alias("total"))
        .groupBy(key)
        .agg(
            F.max("n_vectors").alias("n_vectors"), sorted_totals["total"].alias("total")
        )
    )


def assign_centred_filters(
    centred: np.ndarray, threshold: float, filters: CapFilters
) -> tuple[np.ndarray, np.ndarray]:
    """Return all passing (row, filter) pairs for unit vectors with their mean subtracted."""
    radii = np.linalg.norm(centred, axis=1).clip(1e-9)
    cosines = 1 - (1 - threshold) / radii**2
    # The two ranges overlap, so a pair that straddles the boundary still collides in one of them.
    outer = np.flatnonzero(cosines > 0.4)
    inner = np.flatnonzero(cosines < MIN_COSINE)
    rows, filter_ids = filters.passed_by(
        centred[outer] / radii[outer, None], cosines[outer]
    )
    return np.append(outer[rows], inner), np.append(
        filter_ids, np.repeat(_CORE, len(inner))
    )


def _build_postings(
    distinct: DataFrame, means: DataFrame, threshold: float, miss_rate: float
):
    filter_cache: dict[tuple[int, int], CapFilters] = {}

    def emit_postings(batch: ColumnBatch):
        for indices, unit_vectors in group_by_dimension(batch["vector"]):
            n_vectors = batch["n_vectors"][indices]
            centroids = (
                np.stack(batch["total"][indices])
                / (n_vectors + _UNSEEN_VECTORS)[:, None]
            )
            scales = np.ceil(np.log2(n_vectors.clip(1024))).astype(int)
            for scale in np.unique(scales).tolist():
                if (
                    cache_key := (1 << scale, unit_vectors.shape[1])
                ) not in filter_cache:
                    filter_cache[cache_key] = design_filters(*cache_key, miss_rate)
                centred = (unit_vectors - centroids)[scales == scale]
                hit_rows, filter_ids = assign_centred_filters(
                    centred, threshold, filter_cache[cache_key]
                )
                row_indices = indices[scales == scale][hit_rows]
                buckets = extend(
                    batch["scope"][row_indices].view(np.uint64),
                    filter_ids.view(np.uint64),
                )
                sizes = np.repeat(unit_vectors[0].nbytes, len(row_indices))
                yield {
                    "id": batch["id"][row_indices],
                    "bucket": buckets.view(np.int64),
                    "n_bytes": sizes,
                }

    with_means = lookup_join(
        distinct.select("id", "scope", "vector"), means, ["scope"], "inner"
    )
    return map_chunks(
        with_means, emit_postings, "id long, bucket long, n_bytes long", 1024
    )


def _count_links(
    members: DataFrame, postings: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Sum `n_copies` over the linked neighbours of each row in the materialized `members`.

    By the triangle inequality, members within half the threshold angle of their component's
    centroid are all linked to each other, so a large, tight cluster needs no pairwise comparisons.
    The remaining (`loose`) members are compared with those that share a filter with them.
    """
    centroids = workspace.save(_sum_unit_vectors(members, "component_id"), "centres")
    dot_sql = "aggregate(zip_with(vector, total, (x, y) -> x * y), 0D, (so_far, x) -> so_far + x)"
    centroid_cosine = F.expr(
        f"try_divide({dot_sql}, {_L2_NORM_SQL('vector')} * {_L2_NORM_SQL('total')})"
    )
    is_tight = centroid_cosine.between(
        math.cos(math.acos(threshold) / 2) + 1e-9, 1 + 1e-9
    )
    flagged = lookup_join(members, centroids, ["component_id"]).select(
        "id",
        "component_id",
        "n_copies",
        "n_bytes",
        (~is_tight.eqNullSafe(True)).alias("loose"),
    )
    flagged, metrics = workspace.save_measuring(
        flagged, "judged", F.count_if("loose").alias("n_loose")
    )
    tight = flagged.filter("NOT loose")
    totals = tight.groupBy("component_id").agg(F.sum("n_copies").alias("n_tight"))
    counts = lookup_join(
        tight, workspace.save(totals, "tight"), ["component_id"]
    ).selectExpr("id", "n_tight - n_copies AS n_links")
    if not metrics["n_loose"]:
        return counts

    def count_tile_links(batch: ColumnBatch):
        unit_vectors = to_unit_matrix(batch["vector"])
        left, right = (
            np.flatnonzero(batch["block"] == batch[side]) for side in ("left", "right")
        )
        is_linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            left[:, None] != right
        )
        row_indices = np.repeat(
            np.arange(len(unit_vectors)), list(map(len, batch["buckets"]))
        )
        buckets = np.concatenate(batch["buckets"])
        is_earlier = buckets < batch["bucket"][0]
        earlier_buckets, col_indices = np.unique(
            buckets[is_earlier], return_inverse=True
        )
        membership = np.zeros((len(unit_vectors), len(earlier_buckets)), np.float32)
        membership[row_indices[is_earlier], col_indices] = 1
        is_linked &= membership[left] @ membership[right].T == 0
        yield {"id": batch["id"][left], "n_links": is_linked @ batch["n_copies"][right]}
        if batch["left"][0] != batch["right"][0]:
            yield {
                "id": batch["id"][right],
                "n_links": batch["n_copies"][left] @ is_linked,
            }

    bucket_members = workspace.save(
        join_materialized(postings.select("id", "bucket"), flagged, "id"), "placed"
    )
    buckets = bucket_members.groupBy("id").agg(
        F.collect_list("bucket").alias("buckets")
    )
    tiles = in_tiles(
        bucket_members, members.select("id", "vector").join(buckets.hint("merge"), "id")
    )
    counts = map_groups(
        tiles, TILE_KEYS, count_tile_links, "id long, n_links long"
    ).union(counts)
    return counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept`.

    `kept` is true for the minimum id in each component. Two vectors of the same dimension are
    linked if their cosine similarity is at least `threshold` and, when `within` names a column,
    they have the same value in it. A pair exactly at the threshold is missed with probability about
    `miss_rate`, more similar pairs are missed far less often, and there are no false positives.

    A vector is never linked if it is null or zero, contains a null or non-finite element, or has a
    null `within` value. Rows are deduplicated by id, keeping the greatest embedding. Empty input
    gives empty output.
    """
    if threshold < MIN_COSINE:
        raise ValueError(f"a cosine of {threshold} is too low for these filters")
    workspace = Workspace(vectors.sparkSession, "embedding-duplicates")
    rows = prepare_vectors(
        vectors, (F.col(within) if within else F.lit(0)).alias("group")
    )
    is_valid = F.col("vector").isNotNull() & F.col("group").isNotNull()
    scope = F.xxhash64("group", F.size("vector"))
    fingerprints = (
        F.when(is_valid, F.xxhash64(F.lit(name), scope, "vector")).alias(name)
        for name in FINGERPRINT_COLUMNS
    )
    rows = rows.select(
        "id", "vector", F.when(is_valid, scope).alias("scope"), *fingerprints
    )
    rows = with_canonical_ids(workspace.save(rows, "vectors"), workspace)
    distinct = rows.filter("id = original AND scope IS NOT NULL")

    def build_cosine_predicate(batch: ColumnBatch):
        unit_vectors = to_unit_matrix(batch["vector"])
        return (
            lambda row, candidates: unit_vectors[candidates] @ unit_vectors[row]
            >= threshold
        )

    means = workspace.save(
        _sum_unit_vectors(distinct, "scope").filter("n_vectors > 1"), "means"
    )
    postings = workspace.save(
        _build_postings(distinct, means, threshold, miss_rate), "postings"
    )
    candidate_postings = workspace.save(find_candidate_buckets(postings), "shared")
    links = find_spanning_links(
        candidate_postings, distinct.select("id", "vector"), build_cosine_predicate
    )
    components = connected_components(links)
    payloads = distinct.selectExpr(
        "id", "vector", "n_copies", "8L * size(vector) AS n_bytes"
    )
    members = workspace.save(join_materialized(payloads, components, "id"), "members")
    counts = _count_links(members, candidate_postings, threshold, workspace)
    linked = workspace.save(join_materialized(counts, components, "id"), "linked")
    return lookup_join(
        rows, linked.withColumnRenamed("id", "original"), ["original"]
    ).selectExpr(
        "id AS vec_id",
        "nvl(n_links, 0) + n_copies - 1 AS n_links",
        "nvl(component_id, original) AS component_id",
        "id = nvl(component_id, original) AS kept",
    )
