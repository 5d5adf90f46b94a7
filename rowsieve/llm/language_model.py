"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Smoothing is interpolated absolute discounting with a discount of one. Let `r` be the repeats of an
n-gram (its count minus one), `R` the total repeats of all n-grams with the same context, and `T`
the number of distinct such n-grams. Then

    P(word | context) = (r + (PRIOR_STRENGTH + T) * P(word | shorter context))
                        / (PRIOR_STRENGTH + R + T)

and the recursion ends at unigrams with add-half smoothing. A singleton n-gram has no repeats, so it
takes no space in the filter but still counts towards `T`.

The filter has a size limit and is always distributed as a single file, which each executor fetches
once and its tasks memory-map. Exact word counts, which provide a baseline unigram score, are
unbounded and never broadcast: each block of texts sends lookup requests to their shards instead.

Words are split on ASCII whitespace, lowercased (A to Z only) and identified by a 64-bit hash. Each
text ends with a boundary token, which also serves as the context of its first word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve import storage
from rowsieve.llm import bloom, tasks
from rowsieve.llm.arrays import extend, hash_words, mix64, concat_ranges, sum_by_key
from rowsieve.llm.tables import select_text_bytes
from rowsieve.llm.tasks import (
    ColumnBatch,
    gather,
    map_chunks,
    map_groups,
    scatter,
    shard_for_hashes,
)
from rowsieve.llm.words import hash_lowercase_words
from rowsieve.session import session_defaults
from rowsieve.storage import Workspace

# Pseudo-count of unseen continuations added to every context.
PRIOR_STRENGTH = 10.0

# Bytes of text whose n-grams a task counts at a time. Bounds task memory.
TEXT_BYTES_PER_SHARD = 4 << 20

MAX_FILTER_BYTES = 4 << 30

(_BOUNDARY,) = hash_words([b" "])

# The statistics stored in the filter for each word or n-gram.
_STAT_TYPES = ("own", "repeats", "followers")

_ROWS_PER_BLOCK = 1 << 16

# Counting shuffles more data than the corpus itself, so delete the files once the model is saved.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A row is either a scored text, with its words as sorted, delta-encoded indices into the block's
# vocabulary, or a lookup request for the block's words that belong to one `shard`. Text rows have
# no shard, and a shard's count table has no block; both use this sentinel.
_NO_SHARD = -1
_BLOCKS_SCHEMA = (
    "block long, shard long, doc_id long, score double, words binary, numbers binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SharedBloomFilter:
    """The Bloom filters of all shards, concatenated in a file distributed to every executor."""

    file_name: str
    starts: np.ndarray
    sizes: np.ndarray

    @cached_property
    def bits(self) -> np.ndarray:
        return np.asarray(np.memmap(SparkFiles.get(self.file_name), np.uint64, "r"))

    def read(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated counts for `keys`, with one row per entry of `_STAT_TYPES`."""
        shards = shard_for_hashes(keys, len(self.sizes))
        starts = self.starts[shards]
        sizes = self.sizes[shards]
        levels = np.zeros((len(_STAT_TYPES), len(keys)), np.uint8)
        active = np.flatnonzero(sizes)
        # Probe a statistic only if the previous one is present, to cut lookups and false positives.
        for stat_levels, stat_type in zip(levels, _STAT_TYPES, strict=True):
            salted = _salt_keys(keys[active], stat_type)
            stat_levels[active] = bloom.lookup_levels(
                self.bits, salted, starts[active], sizes[active]
            )
            active = active[stat_levels[active] > 0]
        return bloom.LEVEL_ESTIMATES[levels]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `word_counts` is a stored table of `words` and `counts` per hash `shard`.

    `false_positive_rate` and `least_count` are the worst values across shards, and indicate whether
    the filter's size limit was too low.
    """

    filter: SharedBloomFilter
    word_counts: DataFrame
    order: int
    n_tokens: int
    n_words: int
    false_positive_rate: float
    least_count: int


class _NGrams:
    """The boundary-padded tokens of a batch of texts, and the n-grams ending at each token."""

    def __init__(self, texts: Sequence[bytes], order: int):
        words, n_words = hash_lowercase_words(texts)
        lengths = n_words + 2
        self.starts = np.cumsum(lengths) - lengths
        self.history = concat_ranges(np.zeros_like(lengths), lengths)
        self.keys = [np.full(lengths.sum(), _BOUNDARY)]
        self.keys[0][concat_ranges(self.starts + 1, n_words)] = words
        self.tails = self.keys[0].astype(np.uint32) | 1
        for _ in range(1, order):
            self.keys.append(extend(np.roll(self.keys[-1], 1), self.tails))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys of all orders, and an index into them per order and token."""
        keys, key_idx = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, key_idx.reshape(len(self.keys), -1)


def _ngram_keys(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Combine context keys (`heads`) with odd last-word hashes (`tails`). Unigrams have tail 0."""
    return np.where(tails == 0, heads, extend(heads, tails))


def _count_chunk_ngrams(rows: ColumnBatch, order: int, n_shards: int):
    ngrams = _NGrams(rows["text"], order)
    heads = [ngrams.keys[0][ngrams.history > 0]]
    tails = [np.zeros(len(heads[0]), np.uint32)]
    for context_len in range(1, order):
        ends = np.flatnonzero(ngrams.history >= context_len)
        heads.append(ngrams.keys[context_len - 1][ends - 1])
        tails.append(ngrams.tails[ends])
    heads = np.concatenate(heads)
    tails = np.concatenate(tails)
    keys = _ngram_keys(heads, tails)
    idx, counts = sum_by_key(keys, np.ones(len(keys), np.int32))
    shards = shard_for_hashes(keys[idx], n_shards)
    sharded = scatter(
        shards, heads=heads[idx], tails=tails[idx], counts=counts.astype(np.uint32)
    )
    yield sharded | {"counts": tasks.compress_slices(sharded["counts"])}


def _merge_counts(rows: ColumnBatch, n_shards: int):
    """Sum partial counts, drop singleton n-grams, and route repeats to their context's shard."""
    heads = gather(rows["heads"], np.uint64)
    tails = gather(rows["tails"], np.uint32)
    keys = _ngram_keys(heads, tails)
    idx, counts = sum_by_key(
        keys, gather(tasks.decompress_slices(rows["counts"]), np.uint32)
    )
    is_word = tails[idx] == 0
    is_repeated = ~is_word & (counts > 1)
    contexts = heads[idx[is_repeated]]
    context_idx, repeats = sum_by_key(contexts, counts[is_repeated] - 1)
    keys = np.concatenate(
        [keys[idx[is_word]], keys[idx[is_repeated]], contexts[context_idx]]
    )
    kinds = np.repeat(
        np.arange(3, dtype=np.uint8), [is_word.sum(), is_repeated.sum(), len(repeats)]
    )
    counts = np.concatenate([counts[is_word], counts[is_repeated], repeats])
    yield scatter(
        shard_for_hashes(keys, n_shards), keys=keys, kinds=kinds, counts=counts
    )


def _salt_keys(keys: np.ndarray, stat_type: str) -> np.ndarray:
    return mix64(keys + np.uint64(_STAT_TYPES.index(stat_type)))


def _build_shard(rows: ColumnBatch, max_words: int):
    keys, kinds = gather(rows["keys"], np.uint64), gather(rows["kinds"], np.uint8)
    counts = gather(rows["counts"], np.int64)
    idx, word_counts, ngram_counts, repeats = sum_by_key(
        keys, *(counts * (kinds == k) for k in range(3))
    )
    keys, is_word = keys[idx], word_counts > 0
    n_continuations = np.where(repeats > 0, word_counts + ngram_counts - repeats, 0)
    stats = np.stack(
        [np.where(is_word, word_counts, ngram_counts - 1), repeats, n_continuations]
    )

    levels = bloom.quantise(stats)
    entries_by_cutoff = np.cumsum(np.bincount(levels[0], levels.sum(axis=0))[::-1])[
        ::-1
    ]
    min_level = np.count_nonzero(entries_by_cutoff > 64 * max_words / bloom.MIN_BITS)
    stats *= levels[0] >= min_level
    salted = np.concatenate([_salt_keys(keys, stat_type) for stat_type in _STAT_TYPES])
    bits = bloom.build_filter(salted, stats.ravel(), max_words)
    yield {
        "shard": rows["shard"][:1],
        "n_tokens": [word_counts.sum()],
        "false_positive_rate": [bloom.false_positive_rate(bits)],
        "least_count": [round(bloom.LEVEL_ESTIMATES[max(min_level, 1)])],
        "bits": [bits.tobytes()],
        "words": [keys[is_word].tobytes()],
        "counts": tasks.compress_slices([word_counts[is_word].tobytes()]),
    }


def _distribute_bloom_filter(
    shards: DataFrame, n_shards: int, workspace: Workspace
) -> SharedBloomFilter:
    """Stream the shards through the driver into one file, keeping only their offsets and sizes."""
    shared = SharedBloomFilter(
        f"filter-{uuid.uuid4().hex}", *np.zeros((2, n_shards), np.int64)
    )

    def iter_shard_bytes():
        start = 0
        for shard, bits in shards.select("shard", "bits").toLocalIterator(True):
            shared.starts[shard], shared.sizes[shard] = start, len(bits) // 8
            start += len(bits) // 8
            yield bits
        # Add padding because an empty file cannot be memory-mapped.
        yield bytes(8)

    storage.create_file(
        workspace.spark, workspace.path(shared.file_name), iter_shard_bytes()
    )
    workspace.spark.sparkContext.addFile(workspace.path(shared.file_name))
    return shared


def train_language_model(
    docs: DataFrame, order: int = 2, max_filter_bytes: int = MAX_FILTER_BYTES
) -> LanguageModel:
    """Train a model by counting all n-grams up to `order` in the full texts.

    Null texts are treated as empty, and duplicates are counted. Counts are pre-aggregated per chunk
    and partitioned by n-gram hash, so neither frequent words nor frequent contexts cause skew.

    The filter grows with the corpus up to `max_filter_bytes`. Beyond that, its load first rises to
    at most twice the usual level, and then the lowest counts are pruned. The model reports these
    effects as `false_positive_rate` and `least_count`.
    """
    texts = select_text_bytes(docs).select("text")
    workspace = Workspace(docs.sparkSession, "language-model")
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_shards = n_bytes // TEXT_BYTES_PER_SHARD + 1
    partial_counts = map_chunks(
        texts,
        partial(_count_chunk_ngrams, order=order, n_shards=n_shards),
        "shard long, heads binary, tails binary, counts binary",
        _ROWS_PER_BLOCK,
        TEXT_BYTES_PER_SHARD // 2,
    )
    merged_counts = map_groups(
        partial_counts,
        ["shard"],
        partial(_merge_counts, n_shards=n_shards),
        "shard long, keys binary, kinds binary, counts binary",
    )
    shard_filters = map_groups(
        merged_counts,
        ["shard"],
        partial(_build_shard, max_words=max(max_filter_bytes // (8 * n_shards), 1)),
        "shard long, n_tokens long, false_positive_rate double, least_count long, bits binary, "
        "words binary, counts binary",
    )
    with session_defaults(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shards, metrics = workspace.save_measuring(
            shard_filters,
            "shards",
            F.expr("zeroifnull(sum(n_tokens)) AS n_tokens"),
            F.expr("zeroifnull(sum(octet_length(words) div 8)) AS n_words"),
            F.expr("nvl(max(false_positive_rate), 0) AS false_positive_rate"),
            F.expr("nvl(max(least_count), 1) AS least_count"),
        )
    shared = _distribute_bloom_filter(shards, n_shards, workspace)
    return LanguageModel(
        shared, shards.select("shard", "words", "counts"), order, **metrics
    )


def _score_block(rows: ColumnBatch, shared: SharedBloomFilter, order: int, mass: float):
    ngrams = _NGrams(rows["text"], order)
    keys, key_idx = ngrams.distinct()
    counts, repeats, n_continuations = shared.read(keys)
    probs = np.minimum((counts[key_idx[0]] + 0.5) / mass, 1)
    for context_len in range(1, order):
        context_idx = np.roll(key_idx[context_len - 1], 1)
        has_context = (ngrams.history >= context_len) & (
            n_continuations[context_idx] > 0
        )
        context_repeats = np.where(has_context, repeats[context_idx], 0)
        backoff = PRIOR_STRENGTH + n_continuations[context_idx]
        probs = (
            np.minimum(counts[key_idx[context_len]], context_repeats) + backoff * probs
        ) / (context_repeats + backoff)
    scores = np.add.reduceat(np.log10(probs) * (ngrams.history > 0), ngrams.starts)

    is_word = np.bincount(key_idx[0], minlength=len(keys)) > 0
    vocab_idx = (np.cumsum(is_word, dtype=np.uint32) - 1)[key_idx[0]]
    sorted_idx = (np.sort(idx[1:]) for idx in np.split(vocab_idx, ngrams.starts[1:]))
    deltas = [np.ediff1d(idx, to_begin=idx[0]).tobytes() for idx in sorted_idx]
    requests = scatter(
        shard_for_hashes(keys[is_word], len(shared.sizes)), words=keys[is_word]
    )
    n_texts = len(scores)
    n_requests = len(requests["shard"])
    yield {
        "block": np.repeat(rows["row_no"][0], n_texts + n_requests),
        "shard": np.append(np.repeat(_NO_SHARD, n_texts), requests["shard"]),
        "doc_id": np.pad(rows["doc_id"], (0, n_requests)),
        "score": np.pad(scores, (0, n_requests)),
        "words": [None] * n_texts + requests["words"],
        "numbers": tasks.compress_slices(deltas) + [None] * n_requests,
    }


def _lookup_word_counts(stream: Iterable[ColumnBatch]):
    """Look up the requested words. A shard's count table, if any, must precede its requests."""
    vocab, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for rows in stream:
        is_table, responses = rows["block"] == _NO_SHARD, []
        if is_table.any():
            vocab = gather(rows["words"][is_table], np.uint64)
            counts = gather(
                tasks.decompress_slices(rows["numbers"][is_table]), np.int64
            )
        for request in rows["words"][~is_table]:
            words = np.frombuffer(request, np.uint64)
            left, right = (
                np.searchsorted(vocab, words, side) for side in ("left", "right")
            )
            word_counts = np.zeros(len(words), np.int64)
            word_counts[right > left] = counts[left[right > left]]
            responses.append(word_counts.tobytes())
        requests = {name: column[~is_table] for name, column in rows.items()}
        yield requests | {
            "words": [None] * len(responses),
            "numbers": tasks.compress_slices(responses),
        }


def _add_base_scores(rows: ColumnBatch, mass: float):
    is_text = rows["shard"] == _NO_SHARD
    responses = rows["numbers"][np.argsort(rows["shard"])[is_text.sum() :]]
    deltas = tasks.decompress_slices(rows["numbers"][is_text])
    vocab_idx = [
        np.frombuffer(buffer, np.uint32).cumsum(dtype=np.int64) for buffer in deltas
    ]
    counts = gather(tasks.decompress_slices(responses), np.int64)[
        np.concatenate(vocab_idx)
    ]
    n_tokens = np.array(list(map(len, vocab_idx)))
    starts = np.cumsum(n_tokens) - n_tokens
    yield {
        "doc_id": rows["doc_id"][is_text],
        "n_tokens": n_tokens,
        "n_known": np.add.reduceat(np.sign(counts), starts),
        "base_score": np.add.reduceat(np.log10((counts + 0.5) / mass), starts),
        "score": rows["score"][is_text],
    }


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    Both scores are log10 probabilities. `score` comes from map-side Bloom filter lookups, and
    `base_score` from exact unigram counts with add-half smoothing. `n_known` is the number of tokens
    seen in training. No text is shuffled.

    A null or blank text is scored as a single boundary token, duplicate rows are preserved, and
    empty input gives empty output. A model trained on no data has only one possible outcome, so all
    its scores are 0.
    """
    mass = model.n_tokens + 0.5 * (model.n_words + 1)
    # A block's id is its first `row_no`, which is nondeterministic, so save the blocks before use.
    texts = select_text_bytes(docs, F.monotonically_increasing_id().alias("row_no"))
    score_fn = partial(_score_block, shared=model.filter, order=model.order, mass=mass)
    blocks = Workspace(docs.sparkSession, "scores").save(
        map_chunks(
            texts, score_fn, _BLOCKS_SCHEMA, _ROWS_PER_BLOCK, TEXT_BYTES_PER_SHARD // 2
        ),
        "blocks",
    )
    count_tables = model.word_counts.selectExpr(
        f"{_NO_SHARD}L", "shard", "0L", "0D", "words", "counts"
    )
    lookup_input = blocks.filter(F.col("shard") != _NO_SHARD).union(count_tables)
    responses = tasks.stream_groups(
        lookup_input, ["shard"], _lookup_word_counts, _BLOCKS_SCHEMA, order=["block"]
    )
    blocks_with_counts = blocks.filter(F.col("shard") == _NO_SHARD).union(responses)
    return map_groups(
        blocks_with_counts,
        ["block"],
        partial(_add_base_scores, mass=mass),
        _SCORES_SCHEMA,
    )
