"""A sparse document-term matrix over a global dictionary, stored as CSR shards.

1. Each block of texts is dictionary-encoded into a list of distinct words and local indices.
2. The word lists are hash-partitioned, and each dictionary partition assigns its words unique ids.
3. Each block maps its local indices to those global term ids and builds its shard of the matrix.

The dictionary grows with the corpus and is never broadcast or collected. A block looks up each word
only once, and a dictionary task holds only distinct words, so frequent words do not cause skew.
Words are compared by their bytes, not by hashes.

Every block sends a lookup request to every dictionary partition (the `lot` column). The partition
count is therefore derived from a sketch of the distinct words: if it scaled with corpus size, as
the block count does, the number of requests would grow quadratically.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.arrays import hash_words, mix64, run_starts
from rowsieve.llm.tables import select_text_bytes
from rowsieve.llm.tasks import (
    ColumnBatch,
    gather,
    map_chunks,
    map_groups,
    shard_for_hashes,
    stream_groups,
)
from rowsieve.llm.words import concat_texts, find_word_bounds, cumulative_word_counts
from rowsieve.storage import Workspace

# The sort key of a block's entries has the term id in this many low bits and the row index above.
_TERM_BITS = 47
_ROWS_PER_BLOCK = 1 << (63 - _TERM_BITS)

# Sentinel `lot` values for the two row types from step 1: a document with its local indices, and a
# block's full word list before it is split across the dictionary partitions.
_DOCUMENT, _WHOLE_LIST = -1, -2

# Memory overhead per dictionary entry, excluding the word's own bytes.
_ENTRY_BYTES = 128

# A sketch of this size estimates the dictionary size to within about 10%.
_SKETCH_WORDS = 128

_ENCODED_SCHEMA = "block long, lot long, doc_id long, payload binary"
_SHARDS_SCHEMA = "doc_ids binary, indptr binary, indices binary, counts binary"


@dataclass(frozen=True)
class TermMatrix:
    """A sharded document-term matrix. `terms` maps each `word` to its `term_id`.

    Each row of `shards` holds a subset of the matrix rows as four serialized little-endian int64
    arrays: `doc_ids`, and the CSR `indptr`, `indices` and `counts`, with term ids in ascending
    order. The dictionary has `n_lots` partitions, and `term_id % n_lots` is a term's partition.
    """

    shards: DataFrame
    terms: DataFrame
    n_lots: int

    def row_totals(self) -> DataFrame:
        """Return the row sum (`n_words`) and nonzero count (`n_distinct`) for each `doc_id`."""

        def sum_rows(doc_ids, indptr, _, counts):
            sums = np.diff(np.append(0, np.cumsum(counts))[indptr])
            return {"doc_id": doc_ids, "n_words": sums, "n_distinct": np.diff(indptr)}

        return self._map_shards(sum_rows, "doc_id long, n_words long, n_distinct long")

    def entries(self) -> DataFrame:
        """Return one row per nonzero entry, with `doc_id`, `term_id` and `count`."""

        def to_coo(doc_ids, indptr, indices, counts):
            rows = np.repeat(doc_ids, np.diff(indptr))
            return {"doc_id": rows, "term_id": indices, "count": counts}

        return self._map_shards(to_coo, "doc_id long, term_id long, count long")

    def _map_shards(self, func, schema: str) -> DataFrame:
        def process_chunk(rows: ColumnBatch):
            for arrays in zip(*rows.values(), strict=True):
                yield func(*(np.frombuffer(array, np.int64) for array in arrays))

        return map_chunks(self.shards, process_chunk, schema)


def _distinct_words(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's index into them, and cumulative word counts."""
    joined = concat_texts(texts)
    starts, ends = find_word_bounds(np.frombuffer(joined, np.uint8))
    bounds = np.append(np.stack([starts, ends], axis=1), len(joined))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(joined)]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    encoded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return words, encoded.indices.to_numpy(), cumulative_word_counts(texts, starts)


def _bottom_k_sketch(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the k smallest word ranks, each exponential with the word's entry size as its rate.

    Ranks are derived from hashes, so a word has the same rank in every block (bottom-k sketches:
    Cohen and Kaplan, 2007).
    """
    rates = np.fromiter(map(len, words), np.int64) + _ENTRY_BYTES
    return np.sort(-np.log1p((mix64(hashes) >> 11) / -(2.0**53)) / rates)[
        :_SKETCH_WORDS
    ]


def _estimate_dictionary_bytes(word_lists: DataFrame) -> float:
    """Estimate the memory used by all distinct words. Return 0 if too few to fill the sketch."""
    ranks = word_lists.select(F.explode("sketch").alias("draw")).distinct()
    bottom_k = ranks.orderBy("draw").take(_SKETCH_WORDS)
    return (
        (_SKETCH_WORDS - 1) / bottom_k[-1].draw if len(bottom_k) == _SKETCH_WORDS else 0
    )


def _encode_block(rows: ColumnBatch):
    words, local_indices, text_ends = _distinct_words(rows["text"])
    hashes = hash_words(words)
    hash_order = np.argsort(hashes, kind="stable")
    local_indices = np.argsort(hash_order).astype(np.uint32)[local_indices]
    encoded_docs = [
        local_indices[a:b].tobytes() for a, b in pairwise([0, *text_ends.tolist()])
    ]
    yield {
        "block": np.repeat(rows["row_no"][0], len(encoded_docs) + 1),
        "lot": [_DOCUMENT] * len(encoded_docs) + [_WHOLE_LIST],
        "doc_id": np.append(rows["doc_id"], 0),
        "payload": [*encoded_docs, b" ".join(words[hash_order])],
        "sketch": [None] * len(encoded_docs) + [_bottom_k_sketch(words, hashes)],
    }


def _partition_word_lists(rows: ColumnBatch, n_lots: int):
    """Split each word list into one lookup request per dictionary partition.

    Lists are sorted by hash, so each partition's words are contiguous.
    """
    for block, word_list in zip(rows["block"], rows["payload"], strict=True):
        words = word_list.split()
        partition_ids = shard_for_hashes(hash_words(words), n_lots)
        starts = run_starts(partition_ids)
        yield {
            "block": np.repeat(block, len(starts)),
            "lot": partition_ids[starts],
            "doc_id": np.zeros_like(starts),
            "payload": [
                b" ".join(words[a:b])
                for a, b in pairwise([*starts.tolist(), len(words)])
            ],
        }


def _assign_term_ids(requests: Iterable[ColumnBatch], n_lots: int):
    """Resolve one partition's requests to term ids, where `term_id % n_lots` is the partition id."""
    word_to_index: dict[bytes, int] = {}
    for rows in requests:
        partition_id = rows["lot"][0]
        responses = []
        new_words = []
        first_ids = []
        for word_list in rows["payload"]:
            n_known = len(word_to_index)
            indices = [
                word_to_index.setdefault(word, len(word_to_index))
                for word in word_list.split(b" ")
            ]
            responses.append(
                (np.array(indices, np.int64) * n_lots + partition_id).tobytes()
            )
            new_words.append(
                b" ".join(
                    list(islice(reversed(word_to_index), len(word_to_index) - n_known))[
                        ::-1
                    ]
                )
            )
            first_ids.append(n_known * n_lots + partition_id)
        yield {
            **rows,
            "payload": responses,
            "new_words": new_words,
            "first_id": first_ids,
        }


def _build_shard(rows: ColumnBatch):
    is_document = rows["lot"] == _DOCUMENT
    responses = rows["payload"][np.argsort(rows["lot"])[is_document.sum() :]]
    encoded_docs = rows["payload"][is_document]
    row_indices = np.repeat(
        np.arange(len(encoded_docs)), [len(doc) // 4 for doc in encoded_docs]
    )
    keys = np.sort(
        row_indices << _TERM_BITS
        | gather(responses, np.int64)[gather(encoded_docs, np.uint32)]
    )
    starts = run_starts(keys)
    entries = keys[starts]
    arrays = {
        "doc_ids": rows["doc_id"][is_document],
        "indptr": np.searchsorted(
            entries >> _TERM_BITS, np.arange(len(encoded_docs) + 1)
        ),
        "indices": entries & (1 << _TERM_BITS) - 1,
        "counts": np.diff(starts, append=len(keys)),
    }
    yield {name: [array.astype("<i8").tobytes()] for name, array in arrays.items()}


def build_term_matrix(
    docs: DataFrame, block_bytes: int = 4 << 20, bytes_per_partition: int = 64 << 20
) -> TermMatrix:
    """Build a matrix of case-sensitive word counts, splitting each full text on ASCII whitespace.

    Null or blank text produces a row of zeros, duplicate rows stay separate, and empty input
    produces an empty matrix. Each shard covers about `block_bytes` of text. Each dictionary
    partition uses at most about `bytes_per_partition` of task memory, and there are enough
    partitions to use all cores.
    """
    workspace = Workspace(docs.sparkSession, "term-matrix")
    rows = select_text_bytes(docs)
    # A block's id is its first `row_no`. That is nondeterministic, so materialize blocks before use.
    numbered = rows.withColumn("row_no", F.monotonically_increasing_id())
    schema = f"{_ENCODED_SCHEMA}, sketch array<double>"
    blocks = map_chunks(numbered, _encode_block, schema, _ROWS_PER_BLOCK, block_bytes)
    saved_blocks = workspace.save(blocks, "blocks", compression="zstd")
    word_lists, encoded_docs = (
        saved_blocks.filter(F.col("lot") == kind) for kind in (_WHOLE_LIST, _DOCUMENT)
    )
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_lots = max(
        4 * n_cores,
        math.ceil(_estimate_dictionary_bytes(word_lists) / bytes_per_partition),
    )
    responses = stream_groups(
        map_chunks(
            word_lists.select("block", "payload"),
            partial(_partition_word_lists, n_lots=n_lots),
            _ENCODED_SCHEMA,
        ),
        ["lot"],
        partial(_assign_term_ids, n_lots=n_lots),
        f"{_ENCODED_SCHEMA}, new_words binary, first_id long",
        order=["block"],
    )
    saved_responses = workspace.save(responses, "dictionary", compression="zstd")
    shard_inputs = encoded_docs.drop("sketch").union(
        saved_responses.drop("new_words", "first_id")
    )
    terms = (
        saved_responses.filter("length(new_words) > 0")
        .selectExpr(
            "first_id",
            "posexplode(split(CAST(new_words AS STRING), ' ')) AS (nth, word)",
        )
        .selectExpr(f"first_id + nth * {n_lots}L AS term_id", "word")
    )
    return TermMatrix(
        map_groups(shard_inputs, ["block"], _build_shard, _SHARDS_SCHEMA), terms, n_lots
    )
