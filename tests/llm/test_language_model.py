"""Test Bloom filter error rates and compare the language model with an exact-count reference."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rowsieve.llm import bloom, jobs, language_model
from rowsieve.llm.language_model import (
    PRIOR_STRENGTH,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.support import records, read_table_rows

END_TOKEN = " "


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END_TOKEN]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            gram for t in texts for grams in self.grams(t) for gram in grams
        )
        word_counts = [n for gram, n in self.counts.items() if len(gram) == 1]
        self.n_tokens = sum(word_counts)
        self.mass = sum(word_counts) + 0.5 * (len(word_counts) + 1)
        self.totals, self.followers = Counter(), Counter()
        for gram, n in self.counts.items():
            self.totals[gram[:-1]] += n
            self.followers[gram[:-1]] += 1

    def grams(self, text):
        tokens = (END_TOKEN, *tokenize(text))
        for end in range(2, len(tokens) + 1):
            yield [tokens[end - n : end] for n in range(1, min(self.order, end) + 1)]

    def scores(self, text):
        n_tokens = n_known = base_score = score = 0
        for unigram, *higher_order_grams in self.grams(text):
            prob = (self.counts[unigram] + 0.5) / self.mass
            n_tokens = n_tokens + 1
            n_known = n_known + (unigram in self.counts)
            base_score += math.log10(prob)
            for gram in higher_order_grams:
                backoff = (PRIOR_STRENGTH + self.followers[gram[:-1]]) * prob
                prob = (max(self.counts[gram] - 1, 0) + backoff) / (
                    PRIOR_STRENGTH + self.totals[gram[:-1]]
                )
            score += math.log10(prob)
        return n_tokens, n_known, base_score, score


def assert_matches_reference(row, expected):
    n_tokens, n_known, base_score, score = expected
    assert (row["n_tokens"], row["n_known"]) == (n_tokens, n_known)
    assert row["base_score"] == pytest.approx(base_score, rel=1e-9)
    assert row["score"] == pytest.approx(score, abs=0.3 + 0.06 * n_tokens)


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 1 << 64, 40_000, np.uint64)
    counts = rng.zipf(1.7, 40_000)
    counts[::2] = 0
    filter_words = bloom.build_filter(keys, counts)
    levels = bloom.lookup_levels(
        filter_words,
        keys,
        np.zeros(len(keys), int),
        np.full(len(keys), len(filter_words)),
    )
    assert (levels >= bloom.quantise(counts)).all()
    assert (levels > bloom.quantise(counts)).mean() < 0.01
    assert bloom.LEVEL_ESTIMATES[bloom.quantise(counts)] == pytest.approx(
        counts, rel=0.2
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 20_000)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(40, 0)] * 30,
        *(random_text(300, seed, "abc") for seed in range(40)),
    ]
    eval_texts = [
        *EDGE_CASE_TEXTS,
        random_text(40, 0),
        random_text(100_000, 99, "abc"),
        "Never seen",
    ]
    model = train_language_model(
        make_documents_df(spark, enumerate(train_texts)), order
    )
    reference = ReferenceModel(train_texts, order)
    docs = make_documents_df(spark, [*enumerate(eval_texts), (3, "a"), (None, "a")])
    assert model.n_tokens == reference.n_tokens and len(model.filter.sizes) > 2

    scored = records(score_documents(docs, model))
    assert len(scored) == len(eval_texts) + 1
    for row in scored:
        assert_matches_reference(row, reference.scores(eval_texts[row["doc_id"]]))


def test_small_memory_budget_bounds_filter_size_and_error_and_preserves_exact_counts(
    spark,
):
    docs = make_documents_df(
        spark, [(seed, random_text(2000, seed, "abcd")) for seed in range(60)]
    )
    baseline = train_language_model(docs)
    n_bytes = 8 * int(baseline.filter.sizes.sum())
    compact, pruned = (
        train_language_model(docs, 2, n_bytes // divisor + 8) for divisor in (2, 5)
    )
    assert 8 * pruned.filter.sizes.sum() <= n_bytes // 5 + 8
    assert baseline.least_count == compact.least_count == 1 < pruned.least_count
    assert baseline.false_positive_rate < 0.005 < compact.false_positive_rate < 0.045
    assert pruned.false_positive_rate < 0.045

    baseline_rows, compact_rows, pruned_rows = (
        collect_by_id(score_documents(docs, model))
        for model in (baseline, compact, pruned)
    )
    for doc_id, row in baseline_rows.items():
        assert compact_rows[doc_id] == row | {
            "score": pytest.approx(row["score"], rel=0.02)
        }
        assert pruned_rows[doc_id] | {"score": 0} == row | {"score": 0}
        assert pruned_rows[doc_id]["score"] < row["score"]


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
    (row,) = records(
        score_documents(make_documents_df(spark, [(1, "two words")]), model)
    )
    assert list(row.values()) == [1, 3, 0, 0.0, 0.0]


def test_job_outperforms_unigram_baseline_on_held_out_text(spark, sample_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_data, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 2
    )
    actual = collect_by_id(jobs.language_model_scores(spark, sample_data))
    for doc_id, text in texts.items():
        assert actual[doc_id]["held_out"] == (doc_id in held_out)
        assert actual[doc_id]["train_tokens"] == reference.n_tokens
        assert_matches_reference(actual[doc_id], reference.scores(text))
    gains = [
        actual[doc_id]["score"] - actual[doc_id]["base_score"] for doc_id in held_out
    ]
    assert sum(gains) > 0 and np.median(gains) > 0
