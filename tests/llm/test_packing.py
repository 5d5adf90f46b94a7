"""Test cutting-stock planning and verify that sequence packing is lossless."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rowsieve.llm import jobs, packing
from rowsieve.llm.cutting_stock import plan_bins, price_patterns, solve_relaxation
from rowsieve.llm.tokens import pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    make_documents_df,
    random_text,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import records, read_table_rows


def test_pricing_finds_highest_value_pattern():
    rng = np.random.default_rng(1)
    sizes = np.array([3, 4, 7, 9])
    feasible_patterns = [
        c for c in itertools.product(range(7), repeat=4) if sizes @ c <= 20
    ]
    for prices in rng.uniform(-0.2, 1, (20, 4)):
        (best,) = price_patterns(sizes, prices, 20, 1)
        assert prices @ best == pytest.approx(
            max(prices @ c for c in feasible_patterns if any(c))
        )


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211.0, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demands, 100, gap=0)
    assert patterns @ pattern_counts == pytest.approx(demands)
    assert pattern_counts.sum() == pytest.approx(452.25, abs=0.5)


def test_plan_outperforms_greedy_packing_on_adversarial_input():
    # First-fit decreasing needs 11,000 bins here.
    assert plan_bins({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100).total() <= 9010


@pytest.mark.parametrize("scale", [1, 10**9])
def test_planned_item_counts_match_histogram(scale):
    rng = random.Random(scale)
    sample_counts = Counter(
        int(rng.lognormvariate(4.3, 1)) % 512 + 1 for _ in range(3000)
    )
    histogram = {size: n * scale for size, n in sample_counts.items()}
    plan = plan_bins(histogram, 512)
    packed_counts = Counter()
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= 512
        for size in pattern:
            packed_counts[size] += n_bins
    assert packed_counts == histogram
    assert plan.total() <= 1.01 * sum(size * n for size, n in histogram.items()) / 512


def check_packing_and_get_padding_ratio(pieces, texts, max_tokens, max_extra_splits=0):
    """Assert that documents and sequences have no gaps or overlaps; return the padding ratio."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    assert by_document.keys() == texts.keys()
    for doc_id, group in by_document.items():
        ids = [*reference_token_ids(texts[doc_id]), 2]
        start = 0
        for piece in sorted(group, key=lambda piece: piece["start"]):
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == zlib.crc32(
                pack_ids(ids[start : start + piece["length"]])
            )
            start += piece["length"]
        assert (
            start == len(ids)
            and len(group) <= -(-len(ids) // max_tokens) + max_extra_splits
        )
    for group in by_sequence.values():
        group.sort(key=lambda piece: piece["offset"])
        *offsets, end = itertools.accumulate(
            (piece["length"] for piece in group), initial=0
        )
        assert [piece["offset"] for piece in group] == offsets and end <= max_tokens
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    return 1 - sum(piece["length"] for piece in pieces) / (
        max_tokens * len(by_sequence)
    )


@pytest.mark.parametrize("max_tokens", [64, 1001])
def test_packs_and_assembles_edge_case_rows(spark, monkeypatch, max_tokens):
    monkeypatch.setattr(packing, "PIECES_PER_RANKING", 20)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, random_text(20_000, 1), *["the same"] * 200])
    )
    docs = make_documents_df(
        spark, [*texts.items(), (3, "a"), (3, None), (None, "no id")]
    )
    packed_df = packing.pack_documents(docs, WORD_TOKENIZER, 2, max_tokens)
    pieces = records(packed_df)
    assert check_packing_and_get_padding_ratio(pieces, texts, max_tokens) < 0.05
    sequences = {
        s["sequence_id"]: s
        for s in records(packing.assemble_sequences(packed_df, 0, max_tokens))
    }
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        n = sequence["n_tokens"]
        assert sequence["ids"][4 * n :] == bytes(
            0 if n.bit_count() == 1 else 4 * (max_tokens - n)
        )


@pytest.mark.parametrize(
    ("lengths", "n_documents", "spare_cuts"),
    [
        ([3], 20_000, 0),
        ([9], 20_000, 0),
        ([25], 9000, 0),
        ([1365], 90, 0),
        ([2049, 2500], 90, 1),
    ],
)
def test_padding_stays_low_across_document_lengths(
    spark, lengths, n_documents, spare_cuts
):
    texts = {n: "a " * (lengths[n % len(lengths)] - 1) for n in range(n_documents)}
    pieces = packing.pack_documents(
        make_documents_df(spark, texts.items()), WORD_TOKENIZER, 2
    )
    assert (
        check_packing_and_get_padding_ratio(records(pieces), texts, 4096, spare_cuts)
        < 0.03
    )


def test_job_has_low_padding_ratio(spark, sample_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_data, "documents")
    }
    assert (
        check_packing_and_get_padding_ratio(
            records(jobs.packed_pieces(spark, sample_data)), texts, 4096
        )
        < 0.015
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), WORD_TOKENIZER, 2
    ).isEmpty()
