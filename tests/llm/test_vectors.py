"""Test nearest-neighbour search and embedding deduplication against brute force."""

import itertools
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.llm import buckets, jobs, neighbours
from rowsieve.llm.cap_filters import N_BLOCKS, design_filters
from rowsieve.llm.embedding_duplicates import (
    assign_centred_filters,
    find_embedding_duplicates,
)
from rowsieve.llm.neighbours import (
    IndexCell,
    build_index,
    measure_recall,
    nearest_neighbours,
)
from rowsieve.operators import skew
from tests.llm.corpus import (
    collect_by_id,
    make_embeddings_df,
    reference_connected_components,
)
from tests.support import records, read_table_rows

DEGENERATE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def l2_normalize(matrix):
    matrix = np.asarray(matrix, np.float64)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def neighbours_by_query(result):
    by_query = defaultdict(list)
    for row in sorted(records(result), key=lambda row: row["rank"]):
        by_query[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(by_query[row["query_id"]])
    return by_query


def compute_recall(matches_by_query, matrix, query_ids):
    cosines = l2_normalize(matrix) @ l2_normalize(matrix).T
    n_hits = 0
    assert sorted(matches_by_query) == list(query_ids)
    for query_id, matches in matches_by_query.items():
        ids, scores = map(list, zip(*matches, strict=True))
        assert (
            scores == pytest.approx(cosines[query_id, ids], abs=1e-12) and len(ids) == 5
        )
        assert scores == sorted(scores, reverse=True) and query_id not in ids
        n_hits += len(set(ids) & set(np.argsort(-cosines[query_id])[1:6]))
    return n_hits / (5 * len(matches_by_query))


@pytest.mark.parametrize(("n_codes", "prefix_bits"), [(300, 0), (3000, 3), (100, 16)])
def test_probe_returns_each_code_within_radius_exactly_once(n_codes, prefix_bits):
    rng = np.random.default_rng(0)
    bits = rng.random((n_codes, neighbours.CODE_BITS)) < rng.random((n_codes, 1))
    codes = np.packbits(bits, axis=1).view(np.uint16)
    distances = (bits != bits[0]).sum(axis=1)
    prefixes = codes.astype(int) >> 16 - prefix_bits
    for prev_radius, radius in itertools.pairwise(
        [-1, 0, 23, 24, 50, 64, neighbours.CODE_BITS]
    ):
        actual = []
        for table, table_prefixes in enumerate(prefixes.T):
            for prefix in set(
                table_prefixes[
                    np.bitwise_count(table_prefixes ^ table_prefixes[0]) <= radius // 8
                ]
            ):
                rows = np.flatnonzero(table_prefixes == prefix)
                cell = IndexCell(codes[rows], table, prefix_bits)
                actual.extend(rows[cell.probe(codes[0], prev_radius, radius)])
        assert (
            sorted(actual)
            == np.flatnonzero(
                (distances > prev_radius) & (distances <= radius)
            ).tolist()
        )


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    sample = l2_normalize(
        rng.standard_normal((20, 64))[rng.integers(0, 20, 900)] + rng.random((900, 64))
    )
    learned = neighbours.learn_rotation(sample)
    untrained = neighbours.learn_rotation(sample[:0])
    assert np.abs(sample @ learned).mean() > 1.05 * np.abs(sample @ untrained).mean()


@pytest.mark.parametrize(("width", "n_clusters"), [(64, 4000), (8, 30), (200, 30)])
def test_recall_across_multiple_shards_and_cells(spark, monkeypatch, width, n_clusters):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 2500)
    monkeypatch.setattr(neighbours, "CELL_CODES", 1300)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((n_clusters, width))[
        rng.integers(0, n_clusters, 4800)
    ]
    matrix = (centres + rng.standard_normal(centres.shape)).astype(np.float32)
    vectors = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(matrix.tolist())]
    )
    index = build_index(vectors, sample_size=1000)
    queries = vectors.filter("vec_id % 50 = 0")
    result = nearest_neighbours(index, queries)
    recall = compute_recall(neighbours_by_query(result), matrix, range(0, 4800, 50))
    assert recall >= 0.9 and measure_recall(index, queries, result) == pytest.approx(
        recall
    )


def test_search_handles_edge_case_rows(spark):
    valid_vectors = [
        [1.0, 0.0],
        [1e200, 0.0],
        [1e-200, 0.0],
        [-1.0, 0.0],
        [0.0, 2.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (n, vector, None) for n, vector in enumerate(valid_vectors + DEGENERATE_VECTORS)
    ]
    vectors = make_embeddings_df(
        spark, [*rows, rows[0], (None, [1.0, 0.0], 0)], pa.float64
    )
    actual = neighbours_by_query(nearest_neighbours(build_index(vectors), vectors))
    assert sorted(actual) == [0, 1, 2, 3, 4]
    assert actual[1] == [(0, 1.0), (2, 1.0), (4, 0.0), (3, -1.0)]


def test_oversized_vectors_do_not_increase_index_dimension(spark):
    rng = np.random.default_rng(5)
    rows = [
        (n, vector, 0) for n, vector in enumerate(rng.normal(size=(300, 64)).tolist())
    ]
    oversized = l2_normalize(rng.normal(size=100_000))
    rows += [
        (300, oversized.tolist(), 0),
        (301, rotate_to_cosine(oversized, 0.99, rng).tolist(), 0),
    ]
    vectors = make_embeddings_df(spark, rows)
    index = build_index(vectors)
    assert index.rotation.shape == (64, neighbours.CODE_BITS)
    assert (
        nearest_neighbours(index, vectors.filter("vec_id = 300")).first().vec_id == 301
    )
    assert find_embedding_duplicates(vectors).filter("NOT kept").first().vec_id == 301


def test_search_breaks_ties_by_lowest_id(spark):
    vector = np.random.default_rng(2).random(64).tolist()
    vectors = make_embeddings_df(spark, [(n, vector, 0) for n in range(500)])
    actual = neighbours_by_query(
        nearest_neighbours(build_index(vectors), vectors.filter("vec_id = 2"))
    )
    assert [vec_id for vec_id, _ in actual[2]] == [0, 1, 3, 4, 5]


def test_search_job_meets_recall_target(spark, sample_data):
    rows = sorted(
        read_table_rows(sample_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    actual = neighbours_by_query(jobs.nearest_embeddings(spark, sample_data))
    assert (
        compute_recall(
            actual, [row["embedding"] for row in rows], range(0, len(rows), 50)
        )
        >= 0.9
    )


def test_list_decoding_matches_brute_force():
    code = design_filters(10, 48, 0.01).code
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((40, 48)))
    n_codewords = code.codewords.shape[2]
    combinations = itertools.product(range(n_codewords), repeat=N_BLOCKS)
    directions = np.array(
        [
            code.codewords[range(N_BLOCKS), :, indices].ravel()
            for indices in combinations
        ]
    )
    expected = set(zip(*np.nonzero(vectors @ directions.T >= code.level), strict=True))
    assert (
        set(zip(*code.decode(vectors), strict=True)) == expected and len(expected) > 40
    )


@pytest.mark.parametrize("n_vectors", [500, 50_000])
def test_filter_collision_rate_is_high_at_threshold_and_low_for_random_pairs(n_vectors):
    rng = np.random.default_rng(0)
    filters = design_filters(n_vectors, 64, 1e-3)
    left = l2_normalize(rng.standard_normal((2000, filters.width)))

    def compute_collision_rate(right):
        decoded = (filters.passed_by(side, 0.93) for side in (left, right))
        keys = [filter_ids * 2000 + rows for rows, filter_ids in decoded]
        return len(np.unique(np.intersect1d(*keys) % 2000)) / 2000

    assert compute_collision_rate(rotate_to_cosine(left, 0.93, rng)) >= 0.995
    assert compute_collision_rate(np.roll(left, 1, axis=0)) < 30 / n_vectors + 0.002


def make_anisotropic_pairs(n_vectors, rng, pair_cosine=0.931):
    """Return vectors with mean cosine 0.75 and near duplicates with the same mean component."""
    residuals = l2_normalize(rng.standard_normal((n_vectors, 63)))
    paired_residuals = rotate_to_cosine(residuals, (pair_cosine - 0.75) / 0.25, rng)
    return [
        np.insert(0.5 * side, 0, 0.75**0.5, axis=1)
        for side in (residuals, paired_residuals)
    ]


def test_comparison_count_scales_near_linearly_for_anisotropic_vectors():
    def count_comparisons(n_vectors):
        matrix, _ = make_anisotropic_pairs(n_vectors, np.random.default_rng(6))
        filters = design_filters(n_vectors, 64, 1e-4)
        _, filter_ids = assign_centred_filters(
            matrix - matrix.mean(axis=0), 0.93, filters
        )
        bucket_sizes = np.unique(filter_ids, return_counts=True)[1]
        return (bucket_sizes * (bucket_sizes - 1) // 2).sum()

    count_10k = count_comparisons(10_000)
    count_20k = count_comparisons(20_000)
    assert count_20k < 3 * count_10k and count_20k < 0.01 * 20_000**2 / 2


def test_job_finds_injected_duplicates_in_anisotropic_vectors(spark, tmp_path):
    rng = np.random.default_rng(7)
    originals, near_duplicates = make_anisotropic_pairs(2000, rng)
    near_mean = rotate_to_cosine(np.tile(np.eye(64)[0], (5, 1)), 0.98, rng)
    matrix = np.vstack(
        [originals, near_duplicates[:100], originals[:20], near_mean]
    ).astype(np.float32)
    labels = np.arange(len(matrix)) % 50 == 7
    rows = [(n, vector, int(labels[n])) for n, vector in enumerate(matrix.tolist())]
    make_embeddings_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(rows)), zip(*np.nonzero(adjacency), strict=True)
    )
    actual = collect_by_id(
        jobs.near_duplicate_embeddings(spark, str(tmp_path)), "vec_id"
    )
    assert {n: tuple(row.values())[1:] for n, row in actual.items()} == {
        n: (adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()
    }


@pytest.mark.parametrize("cramped", [False, True])
def test_duplicates_match_brute_force(spark, monkeypatch, cramped):
    if cramped:
        monkeypatch.setattr(buckets, "BLOCK_WEIGHT", 15 * buckets.MEMBER_OVERHEAD_BYTES)
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)
    rng = np.random.default_rng(3)
    originals = l2_normalize(rng.standard_normal((120, 64)))
    chain = list(
        itertools.accumulate(
            range(20), lambda v, _: rotate_to_cosine(v, 0.95, rng), initial=originals[1]
        )
    )
    cluster = rotate_to_cosine(
        np.tile(originals[0], (90, 1)), rng.uniform(0.93, 0.999, (90, 1)), rng
    )
    near_threshold = rotate_to_cosine(
        originals[60:], np.tile([[0.929], [0.931]], (30, 1)), rng
    )
    matrix = rng.permutation(
        np.vstack(
            [
                originals,
                chain,
                cluster,
                cluster[:9],
                near_threshold,
                [originals[2]] * 40,
            ]
        )
    )
    matrix = np.vstack([matrix, matrix[:50]]).astype(np.float32)
    labels = np.arange(len(matrix)) >= len(matrix) - 50
    rows = [(n, vector, int(labels[n])) for n, vector in enumerate(matrix.tolist())]
    singletons = (
        [(v, 0) for v in DEGENERATE_VECTORS * 2]
        + [(rows[0][1], None)] * 2
        + [(rows[0][1] + [0.0], 0)]
    )
    rows += [(len(matrix) + n, *row) for n, row in enumerate(singletons)]

    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(rows)), zip(*np.nonzero(adjacency), strict=True)
    )
    degrees = [*(adjacency.sum(axis=1) - 1), *[0] * len(singletons)]
    vectors = make_embeddings_df(spark, [*rows, rows[5], (None, rows[5][1], 0)])
    actual = collect_by_id(find_embedding_duplicates(vectors, within="label"), "vec_id")
    assert {n: tuple(row.values())[1:] for n, row in actual.items()} == {
        n: (degrees[n], root, root == n) for n, root in roots.items()
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert nearest_neighbours(build_index(empty_df), empty_df).isEmpty()
    assert find_embedding_duplicates(empty_df).isEmpty()
