"""Test connected components, the Hamming join and near-duplicate detection against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.llm import buckets, jobs, near_duplicates
from rowsieve.llm.components import connected_components
from rowsieve.llm.hamming import SYMBOL_DTYPE, HammingIndex, hamming_components
from rowsieve.llm.near_duplicates import find_near_duplicates
from rowsieve.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    reference_connected_components,
    random_text,
    table,
)
from tests.llm.test_language_model import tokenize
from tests.support import assert_distributed, read_table_rows


def collect_components(result):
    return {
        node: row["component_id"] for node, row in collect_by_id(result, "id").items()
    }


def assert_matches_all_pairs(result, texts):
    words = {doc_id: tuple(tokenize(text)[:-1]) for doc_id, text in texts.items()}
    shingles = {
        n: {w[i : i + 5] for i in range(max(len(w) - 4, bool(w)))}
        for n, w in words.items()
    }

    def is_near_duplicate(a, b):
        min_size, max_size = sorted((len(a), len(b)))
        return (
            min_size
            and 4 * min_size >= 3 * max_size
            and 7 * len(a & b) >= 3 * (min_size + max_size)
        )

    roots = reference_connected_components(
        shingles,
        (
            p
            for p in combinations(shingles, 2)
            if is_near_duplicate(shingles[p[0]], shingles[p[1]])
        ),
    )
    actual = {
        n: (row["n_shingles"], row["component_id"], row["kept"])
        for n, row in collect_by_id(result).items()
    }
    assert actual == {n: (len(shingles[n]), roots[n], roots[n] == n) for n in shingles}


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, n) for n in range(1000, 1200)),
        (1000, 1000),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3300, 3600)) for _ in range(250)
    ] * 2
    result = connected_components(table(spark, edges, a=pa.int64(), b=pa.int64()))
    assert collect_components(result) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_hamming_join_finds_all_pairs_within_radius(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_WEIGHT", 6 * buckets.MEMBER_OVERHEAD_BYTES)
    index = HammingIndex(n_chunks=3, chunk_symbols=4)
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 6, (300, index.n_symbols)).astype(SYMBOL_DTYPE)
    signatures[:100, :3] = 9
    close_pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if (signatures[a] != signatures[b]).sum() <= 5
    ]
    df = table(
        spark, enumerate(map(bytes, signatures)), n=pa.int64(), signature=pa.binary()
    )
    expected = reference_connected_components(
        {node for pair in close_pairs for node in pair}, close_pairs
    )
    assert index.radius == 5 and len(set(expected.values())) > 10
    assert (
        collect_components(hamming_components(df.withColumn("id", df.n), index))
        == expected
    )


@pytest.mark.parametrize("cramped", [False, True])
def test_near_duplicates_match_brute_force_on_edge_cases(spark, monkeypatch, cramped):
    if cramped:
        monkeypatch.setattr(buckets, "BLOCK_WEIGHT", 12 * buckets.MEMBER_OVERHEAD_BYTES)
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)
    base_text = random_text(200, 1)
    long_text = random_text(60_000, 2)
    boundary_words = random_text(104, 3).split()
    edit_chain = [random_text(150, 4)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base_text, 1 + seed % 7, seed) for seed in range(70)),
        *edit_chain,
        *[
            long_text,
            apply_random_edits(long_text, 500, 0),
            base_text.upper().replace(" ", "\n"),
            "two words",
            "Two  words",
        ],
        *(" ".join(boundary_words[:n]) for n in (104, 79, 60)),
        *[random_text(30, 5)] * 50,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (1, None), (None, base_text)]
    assert_matches_all_pairs(
        find_near_duplicates(make_documents_df(spark, rows)), dict(enumerate(texts))
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_WEIGHT", 30 * buckets.MEMBER_OVERHEAD_BYTES)
    pages = [f"{random_text(168, 0)} {random_text(36, seed)}" for seed in range(1, 300)]
    texts = dict(
        enumerate([*pages, *(apply_random_edits(page, 2, 0) for page in pages[::60])])
    )
    original_in_tiles = buckets.in_tiles
    row_counts = []

    def spy_in_tiles(members, payloads):
        tiles = original_in_tiles(members, payloads)
        row_counts.extend([tiles.count()] * ("shingles" in payloads.columns))
        return tiles

    monkeypatch.setattr(buckets, "in_tiles", spy_in_tiles)
    assert_matches_all_pairs(
        find_near_duplicates(make_documents_df(spark, texts.items())), texts
    )
    # An all-pairs comparison would replicate each page across 11 tiles.
    assert sum(row_counts) < 1.5 * len(texts)


def test_candidates_are_matched_regardless_of_signature_distance(spark, monkeypatch):
    # These two texts have signatures known to be farther apart than the Hamming radius.
    words = [f"w4874x{n}" for n in range(8)]
    texts = {1: " ".join(words), 2: " ".join(words[:7])}
    single_component_df = spark.createDataFrame(
        [(1, 1), (2, 1)], "id long, component_id long"
    )
    monkeypatch.setattr(
        near_duplicates, "hamming_components", lambda *_: single_component_df
    )
    assert_matches_all_pairs(
        find_near_duplicates(make_documents_df(spark, texts.items())), texts
    )


def test_job_matches_brute_force(spark, sample_data):
    result = jobs.near_duplicate_documents(spark, sample_data)
    assert_distributed(result)
    assert_matches_all_pairs(
        result,
        {d["doc_id"]: d["text"] for d in read_table_rows(sample_data, "documents")},
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
