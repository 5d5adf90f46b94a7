"""Exact substring deduplication: remove every byte in a window that also occurs elsewhere.

A suffix array over the whole corpus would be many times the corpus size, and nearly all of its
buckets would be singletons. Suffixes are therefore first bucketed by an anchor: a q-gram in their
window that is shared by about seventy neighbouring windows.

1. Count the anchors. A window with a unique anchor is itself unique and is never sorted.
2. Join the texts with the remaining anchors. The text segments around them are grouped into shards
   of about a megabyte, where bucket-pointer refinement sorts their suffixes up to the window size.
3. Split oversized buckets and sort each part separately. Each part emits one 128-bit digest per
   distinct window, and the digests are matched across parts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowsieve.frames import with_column_evaluated_once
from rowsieve.llm.arrays import concat_ranges
from rowsieve.llm.suffixes import WORD_BYTES, split_runs_by_anchor, bucket_pointers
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

SHARD_BYTES = 1 << 20
PART_BYTES = 1 << 18

_RUN_COLUMNS = ("shard", "anchor", "is_split", "start")
_SPANS_SCHEMA = "doc_id long, start int, end int"
_DIGESTS_SCHEMA = "shard long, names binary, doc_ids binary, starts binary"


def _compute_anchors(rows: ColumnBatch, window: int):
    runs = [
        (np.full(len(run[0]), doc_id), *run)
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True)
        for run in split_runs_by_anchor(text, window)
    ]
    if runs:
        doc_ids, anchors, starts, n_windows, n_anchors = map(
            np.concatenate, zip(*runs, strict=True)
        )
        yield {
            "doc_id": doc_ids,
            "anchor": anchors.view(np.int64),
            "start": starts,
            "n_bytes": n_windows + window - 1,
            "n_anchors": n_anchors,
        }


def _extract_run_bytes(rows: ColumnBatch):
    yield {
        **{name: np.concatenate(rows[name]) for name in _RUN_COLUMNS},
        "doc_id": np.repeat(rows["doc_id"], list(map(len, rows["start"]))),
        "stretch": [
            text[start : start + size]
            for text, starts, sizes in zip(
                rows["text"], rows["start"], rows["n_bytes"], strict=True
            )
            for start, size in zip(starts.tolist(), sizes.tolist(), strict=True)
        ],
    }


def _merge_windows_into_spans(
    doc_ids: np.ndarray, starts: np.ndarray, window: int
) -> dict:
    """Convert the windows at `starts` to spans, merging windows at consecutive offsets."""
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1] + 1)
    return {
        "doc_id": doc_ids[is_span_start],
        "start": starts[is_span_start],
        "end": starts[np.roll(is_span_start, -1)] + window,
    }


def _fill_missing_columns(columns: dict) -> dict:
    """Add null columns so that the batch matches the combined span and digest schema."""
    nulls = [None] * len(next(iter(columns.values())))
    return {
        field.split()[0]: nulls
        for field in f"{_SPANS_SCHEMA}, {_DIGESTS_SCHEMA}".split(", ")
    } | columns


def _find_shard_repeats(rows: ColumnBatch, window: int, n_name_shards: int):
    seen: dict[bytes, int] = {}
    first_occurrence = np.array(
        [seen.setdefault(s, row) for row, s in enumerate(rows["stretch"])]
    )
    n_copies = np.bincount(first_occurrence)[first_occurrence]
    sizes = np.array(list(map(len, rows["stretch"])))
    doc_ids = rows["doc_id"]
    starts = rows["start"]
    is_duplicate = n_copies > 1
    yield _fill_missing_columns(
        {
            "doc_id": doc_ids[is_duplicate],
            "start": starts[is_duplicate],
            "end": (starts + sizes)[is_duplicate],
        }
    )

    # Sort identical segments only once, and skip them if their bucket contains nothing else.
    _, bucket_ids, bucket_sizes = np.unique(
        rows["anchor"], return_inverse=True, return_counts=True
    )
    is_resolved = (
        is_duplicate & (n_copies == bucket_sizes[bucket_ids]) & ~rows["is_split"]
    )
    to_sort = np.flatnonzero((first_occurrence == np.arange(len(sizes))) & ~is_resolved)
    if not len(to_sort):
        return
    data = b"".join(rows["stretch"][to_sort])
    row_idx = np.repeat(to_sort, sizes[to_sort])
    segment_offsets = concat_ranges(np.zeros_like(to_sort), sizes[to_sort])
    suffix_lengths = sizes[row_idx] - segment_offsets
    window_starts = np.flatnonzero(suffix_lengths >= window)
    pointers = bucket_pointers(data, suffix_lengths, window)[window_starts]
    row_idx, doc_offsets = (
        row_idx[window_starts],
        starts[row_idx[window_starts]] + segment_offsets[window_starts],
    )

    is_repeated = (np.bincount(pointers)[pointers] > 1) & ~is_duplicate[row_idx]
    yield _fill_missing_columns(
        _merge_windows_into_spans(
            doc_ids[row_idx[is_repeated]], doc_offsets[is_repeated], window
        )
    )

    split_idx = np.flatnonzero(rows["is_split"][row_idx])
    if len(split_idx):
        distinct_idx = split_idx[np.unique(pointers[split_idx], return_index=True)[1]]
        digests = (
            xxh3_128_digest(data[pos : pos + window])
            for pos in window_starts[distinct_idx].tolist()
        )
        digest_words = gather(digests, np.uint64).reshape(-1, 2)
        shards = shard_for_hashes(digest_words[:, 0], n_name_shards)
        yield _fill_missing_columns(
            scatter(
                shards,
                names=digest_words,
                doc_ids=doc_ids[row_idx[distinct_idx]],
                starts=doc_offsets[distinct_idx],
            )
        )


def _match_digests(rows: ColumnBatch, window: int):
    digests = gather(rows["names"], np.uint64).reshape(-1, 2)
    order = np.lexsort(digests.T)
    equals_next = (digests[order[1:]] == digests[order[:-1]]).all(axis=1)
    repeated = order[np.append(equals_next, False) | np.append(False, equals_next)]
    doc_ids, starts = (
        gather(rows[name], np.int64)[repeated] for name in ("doc_ids", "starts")
    )
    position_order = np.lexsort((starts, doc_ids))
    yield _merge_windows_into_spans(
        doc_ids[position_order], starts[position_order], window
    )


def _find_repeated_spans(rows: DataFrame, window: int) -> DataFrame:
    """Return a materialised table of `doc_id`, `starts` and `ends` for documents with repeats."""
    if not WORD_BYTES <= window <= 1 << 16:
        raise ValueError(f"a window has {WORD_BYTES} to 65536 bytes")
    workspace = Workspace(rows.sparkSession, "repeats")
    schema = "doc_id long, anchor long, start int, n_bytes int, n_anchors int"
    anchors = workspace.save(
        map_chunks(rows, partial(_compute_anchors, window=window), schema), "anchors"
    )
    buckets, byte_totals = workspace.save_measuring(
        anchors.groupBy("anchor")
        .agg(
            F.sum("n_anchors").alias("n_anchors"),
            F.sum("n_bytes").alias("bucket_bytes"),
        )
        .filter("n_anchors > 1")
        .drop("n_anchors"),
        "buckets",
        F.expr("zeroifnull(sum(bucket_bytes)) AS in_all"),
        F.expr(
            f"zeroifnull(sum(if(bucket_bytes > {PART_BYTES}, bucket_bytes, 0))) AS split"
        ),
    )

    n_parts = F.ceil(F.col("bucket_bytes") / PART_BYTES)
    salt = F.pmod(F.xxhash64("doc_id", "start"), n_parts)
    shard = F.pmod(
        F.xxhash64("anchor", salt), F.lit(byte_totals["in_all"] // SHARD_BYTES + 1)
    )
    run = F.struct(
        shard.alias("shard"),
        "anchor",
        (n_parts > 1).alias("is_split"),
        "start",
        "n_bytes",
    )
    candidate_runs = (
        lookup_join(anchors, buckets, ["anchor"], "inner")
        .groupBy("doc_id")
        .agg(F.collect_list(run).alias("runs"))
        .select(
            "doc_id",
            *(F.col("runs")[name].alias(name) for name in (*_RUN_COLUMNS, "n_bytes")),
        )
    )
    segments = map_chunks(
        rows.join(candidate_runs.hint("merge"), "doc_id"),
        _extract_run_bytes,
        "shard long, anchor long, is_split boolean, doc_id long, start int, stretch binary",
    )
    process_shard = partial(
        _find_shard_repeats,
        window=window,
        n_name_shards=byte_totals["split"] // SHARD_BYTES + 1,
    )
    shard_results = workspace.save(
        map_groups(
            segments, ["shard"], process_shard, f"{_SPANS_SCHEMA}, {_DIGESTS_SCHEMA}"
        ),
        "sorted",
    )
    digests = shard_results.filter("shard IS NOT NULL").select(
        "shard", "names", "doc_ids", "starts"
    )
    cross_part_spans = map_groups(
        digests, ["shard"], partial(_match_digests, window=window), _SPANS_SCHEMA
    )

    # Merge overlapping spans: with starts and ends sorted independently, there is a gap wherever
    # a start exceeds the previous end.
    merged = (
        shard_results.filter("shard IS NULL")
        .select(cross_part_spans.columns)
        .union(cross_part_spans)
        .groupBy("doc_id")
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(f"{name}s")
                for name in ("start", "end")
            )
        )
        .selectExpr(
            "doc_id",
            "filter(starts, (at, i) -> i = 0 OR at > ends[i - 1]) AS starts",
            "filter(ends, (at, i) -> i = size(ends) - 1 OR at < starts[i + 1]) AS ends",
        )
    )
    return workspace.save(merged, "spans")


def _remove_spans(
    text: Column, starts: Column, ends: Column, whole_characters: bool
) -> Column:
    def remove_from_text(
        text: bytes | None, starts: np.ndarray | None, ends: np.ndarray | None
    ):
        if starts is None:
            return text
        parts = [
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
        ]
        return b"".join(
            p.decode(errors="ignore").encode() if whole_characters else p for p in parts
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        columns = (
            column.to_numpy(zero_copy_only=False) for column in (text, starts, ends)
        )
        return pa.array(map(remove_from_text, *columns), pa.binary(), size=len(text))

    return remove_spans_udf(text, starts, ends)


def find_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Return each document's `n_bytes`, repeated span `starts` and `ends`, and the bytes `kept`.

    A byte of the UTF-8 text is repeated if it is part of a substring of `window` bytes that also
    occurs at another position, in the same document or another. Every occurrence counts, including
    the first. Spans are maximal, sorted ascending, and never cross documents. A null text is
    treated as empty, and a text shorter than the window has no spans. Rows are deduplicated by id,
    keeping the greatest text. Empty input produces no rows.
    """
    rows = select_text_bytes(deduplicate_by_id(docs))
    text = F.col("text")
    starts = F.col("starts")
    ends = F.col("ends")
    return join_materialized(
        rows, _find_repeated_spans(rows, window), "doc_id", "left"
    ).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce(starts, F.array()).alias("starts"),
        F.coalesce(ends, F.array()).alias("ends"),
        _remove_spans(text, starts, ends, whole_characters=False).alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, leaving other columns unchanged.

    Partial UTF-8 characters at span boundaries are also removed. A document whose text is removed
    entirely is dropped; a null or empty text is left as is.
    """
    docs = deduplicate_by_id(docs)
    nested = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    with_spans = join_materialized(
        nested, _find_repeated_spans(select_text_bytes(docs), window), "doc_id", "left"
    )
    text = F.col("row.text").cast("string").cast("binary")
    cleaned_text = _remove_spans(
        text, F.col("starts"), F.col("ends"), whole_characters=True
    )
    return (
        with_column_evaluated_once(with_spans, "kept", cleaned_text.cast("string"))
        .filter("starts IS NULL OR kept != ''")
        .select(F.col("row").withField("text", F.col("kept")).alias("row"))
        .select("row.*")
    )
