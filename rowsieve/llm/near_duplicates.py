"""Near-duplicate detection using b-bit MinHash, a Hamming join and exact Jaccard verification.

1. Compute a signature of 16-bit MinHash symbols per text, and deduplicate identical shingle sets.
2. Use the Hamming join to group all signatures that are within its radius of each other.
3. Fetch only the texts in those groups, once, and store their shingle sets. Within a group, link
   any two texts whose exact Jaccard similarity meets the threshold, regardless of their signatures.

Pages generated from one template can form a huge group without being near-duplicates. Counting the
shingles unique to each page shows that most cannot match each other, so those pairs are pruned.

Two sets with similarity 0.75 differ in 30 of the 120 symbols on average. They exceed the radius of
47 once in 5,000 cases, and at 0.8 less than once in a million. There are no false positives.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_words,
    mix64,
    concat_ranges,
    run_starts,
    split_words,
)
from rowsieve.llm.buckets import find_spanning_links
from rowsieve.llm.components import (
    FINGERPRINT_COLUMNS,
    connected_components,
    with_canonical_ids,
)
from rowsieve.llm.hamming import SYMBOL_DTYPE, HammingIndex, hamming_components
from rowsieve.llm.tables import join_materialized, deduplicate_by_id, select_text_bytes
from rowsieve.llm.tasks import (
    ColumnBatch,
    gather,
    map_chunks,
    map_groups,
    scatter,
    shard_for_hashes,
)
from rowsieve.operators.skew import lookup_join
from rowsieve.storage import Workspace

_SHINGLES_PER_BATCH = 1024
_SHINGLES_PER_SHARD = 1 << 20

_SKETCHES_SCHEMA = "id long, n_shingles long, fingerprint_high long, fingerprint_low long, signature binary"


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted distinct hashes of `width`-word shingles. A shorter text is one shingle."""
    words = hash_words(split_words(text))
    n_shingles = max(len(words) - width + 1, 1)
    hashes = words[:n_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = hashes * GOLDEN_RATIO_64 + words[offset : offset + n_shingles]
    hashes = np.sort(mix64(hashes))
    return hashes[run_starts(hashes)]


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Return the MinHash signature: the low 16 bits of the minimum hash under each permutation."""
    min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        batch = shingles[start : start + _SHINGLES_PER_BATCH].astype(np.uint32)
        np.minimum(
            min_hashes,
            np.multiply.outer(batch, multipliers).min(axis=0),
            out=min_hashes,
        )
    return min_hashes.astype(SYMBOL_DTYPE).tobytes()


def _compute_sketches(rows: ColumnBatch, width: int, n_symbols: int):
    multipliers = (
        mix64(np.arange(1, n_symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sets = [shingle_set(text, width) for text in rows["text"]]
    fingerprints = gather(map(xxh3_128_digest, sets), np.int64)
    yield {
        "id": rows["doc_id"],
        "n_shingles": list(map(len, sets)),
        "fingerprint_high": fingerprints[0::2],
        "fingerprint_low": fingerprints[1::2],
        "signature": [signature(shingles, multipliers) for shingles in sets],
    }


def _verify_candidate_pairs(rows: ColumnBatch, threshold: Fraction):
    sizes = np.array(list(map(len, rows["shingles"]))) // 8
    starts = np.cumsum(sizes) - sizes
    unique_shingles, shingle_idx = np.unique(
        gather(rows["shingles"], np.uint64), return_inverse=True
    )
    n_shared = np.add.reduceat(
        np.bincount(shingle_idx)[shingle_idx] > 1, starts, dtype=np.int64
    )

    def meets_threshold(
        overlap: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[query] + sizes[candidates] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
        matches = meets_threshold(
            np.minimum(n_shared[query], n_shared[candidates]), query, candidates
        )
        to_verify = candidates[matches]
        if len(to_verify):
            in_query = np.zeros(len(unique_shingles), bool)
            in_query[shingle_idx[starts[query] : starts[query] + sizes[query]]] = True
            hits = in_query[
                shingle_idx[concat_ranges(starts[to_verify], sizes[to_verify])]
            ]
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[to_verify]) - sizes[to_verify], dtype=np.int64
            )
            matches[matches] = meets_threshold(overlap, query, to_verify)
        return matches

    return is_match


def _deduplicate_shingles(
    shingles: np.ndarray, ids: np.ndarray, is_sole: np.ndarray
) -> dict:
    """Return each distinct shingle, one of its `ids`, and whether it occurs in only one set."""
    unique_shingles, idx, counts = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return {
        "shingles": unique_shingles,
        "ids": ids[idx],
        "is_sole": is_sole[idx] & (counts == 1),
    }


def _filter_by_shared_shingles(
    ids: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the `ids` that share enough shingles with the rest to be the smaller set in a match.

    At threshold `t`, the smaller set has at least `2t / (1 + t)` of its shingles in the larger one.
    Shingles are deduplicated per chunk before the shuffle, so template shingles do not cause skew.
    """
    sets = join_materialized(sets, ids, "id", "left_semi")
    sizes = sets.selectExpr("id", "octet_length(shingles) div 8 AS size")
    n_shards = (sizes.agg(F.sum("size")).first()[0] or 0) // _SHINGLES_PER_SHARD + 1

    def deduplicate_chunk(rows: ColumnBatch):
        doc_ids = np.repeat(
            rows["id"], [len(shingles) // 8 for shingles in rows["shingles"]]
        )
        is_sole = np.ones(len(doc_ids), bool)
        deduped = _deduplicate_shingles(
            gather(rows["shingles"], np.uint64), doc_ids, is_sole
        )
        yield scatter(shard_for_hashes(deduped["shingles"], n_shards), **deduped)

    def count_exclusive_shingles(rows: ColumnBatch):
        dtypes = {"shingles": np.uint64, "ids": np.int64, "is_sole": bool}
        deduped = _deduplicate_shingles(
            *(gather(rows[name], dtype) for name, dtype in dtypes.items())
        )
        doc_ids, n_exclusive = np.unique(
            deduped["ids"][deduped["is_sole"]], return_counts=True
        )
        yield {"id": doc_ids, "n_own": n_exclusive}

    sharded = map_chunks(
        sets,
        deduplicate_chunk,
        "shard long, shingles binary, ids binary, is_sole binary",
    )
    counts = map_groups(
        sharded, ["shard"], count_exclusive_shingles, "id long, n_own long"
    ).unionByName(sizes, True)
    max_exclusive_ratio = (1 - threshold) / (1 + threshold)
    return (
        counts.groupBy("id")
        .agg(F.expr("zeroifnull(sum(n_own)) AS n_own"), F.max("size").alias("size"))
        .filter(
            F.col("n_own") * max_exclusive_ratio.denominator
            <= F.col("size") * max_exclusive_ratio.numerator
        )
        .select("id")
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: Fraction = Fraction(3, 4),
    width: int = 5,
    index: HammingIndex | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `kept` is true for the smallest id in each connected component. Documents are linked if their
    sets of `width`-word shingles have a Jaccard similarity of at least `threshold`; a threshold
    below the default requires an `index` with shorter chunks.

    A text with fewer than `width` words is a single shingle. A null or blank text has no shingles
    and is never linked. Rows are deduplicated by id, keeping the maximum text value, and empty
    input gives empty output.
    """
    index = index or HammingIndex()
    workspace = Workspace(docs.sparkSession, "near-duplicates")
    texts = select_text_bytes(deduplicate_by_id(docs))
    sketches = map_chunks(
        texts,
        partial(_compute_sketches, width=width, n_symbols=index.n_symbols),
        _SKETCHES_SCHEMA,
    )
    nullable_fingerprints = {
        name: F.when(F.col("n_shingles") > 0, F.col(name))
        for name in FINGERPRINT_COLUMNS
    }
    sketches = with_canonical_ids(
        workspace.save(sketches.withColumns(nullable_fingerprints), "sketches"),
        workspace,
    )
    canonical_sketches = sketches.filter("id = original AND n_shingles > 0")

    def compute_shingle_sets(batch: ColumnBatch):
        sets = [shingle_set(text, width).tobytes() for text in batch["text"]]
        yield {"id": batch["id"], "shingles": sets}

    groups = hamming_components(canonical_sketches, index).withColumnRenamed(
        "component_id", "bucket"
    )
    candidates = join_materialized(
        canonical_sketches.selectExpr("id", "8 * n_shingles AS n_bytes"), groups, "id"
    )
    candidate_texts = join_materialized(
        texts.toDF("id", "text"), groups.select("id"), "id", "left_semi"
    )
    sets = workspace.save(
        map_chunks(candidate_texts, compute_shingle_sets, "id long, shingles binary"),
        "sets",
    )
    verify_fn = partial(_verify_candidate_pairs, threshold=Fraction(threshold))
    prefilter_fn = partial(
        _filter_by_shared_shingles, sets=sets, threshold=Fraction(threshold)
    )
    components = connected_components(
        find_spanning_links(candidates, sets, verify_fn, prefilter_fn)
    )

    clustered = lookup_join(
        sketches, components.withColumnRenamed("id", "original"), ["original"]
    )
    return clustered.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "nvl(component_id, original) AS component_id",
        "id = nvl(component_id, original) AS kept",
    )
