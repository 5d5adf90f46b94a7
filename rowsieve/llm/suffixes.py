"""Fixed-depth suffix sorting by bucket-pointer refinement, and anchor (minimizer) selection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rowsieve.llm.arrays import GOLDEN_RATIO_64, run_starts

# Length in bytes of a q-gram that fits in one machine word.
WORD_BYTES = 8

_WINDOWS_PER_SLICE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


def _uint64_view(data: bytes, byte_order: str) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - WORD_BYTES + 1, f"{byte_order}u8", data, strides=(1,))


def bucket_pointers(data: bytes, remaining_bytes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket start in the suffix array of `data`, sorted to `depth` bytes.

    `remaining_bytes` is the distance from each position to the end of its document. Suffixes with
    at least `depth` bytes remaining have equal pointers if and only if their first `depth` bytes
    are equal.

    Suffixes are initially bucketed by their first q-gram (Schürmann and Stoye, 2007). A bucket
    with a common prefix of `prefix_len` bytes is refined by sorting on the pointers of the suffixes
    `step` bytes ahead. The updated pointers are the next round's sort keys, so `prefix_len` doubles
    each round. Singleton buckets are never sorted again.
    """
    pointers = np.zeros(len(data), np.uint64)
    unsorted = np.flatnonzero(remaining_bytes >= WORD_BYTES)
    keys = _uint64_view(data, ">")[unsorted].astype(np.uint64)
    prefix_len = WORD_BYTES
    while len(unsorted):
        order = np.argsort(keys)
        unsorted, keys = unsorted[order], keys[order]
        starts = run_starts(keys)
        old_pointers = pointers[unsorted]
        sizes = np.diff(starts, append=len(keys))
        old_starts = run_starts(old_pointers)
        parent_starts = np.repeat(old_starts, np.diff(old_starts, append=len(keys)))
        pointers[unsorted] = old_pointers + (
            np.repeat(starts, sizes) - parent_starts
        ).view(np.uint64)
        if prefix_len == depth:
            break
        step = min(prefix_len, depth - prefix_len)
        prefix_len += step
        unsorted = unsorted[
            np.repeat(sizes > 1, sizes) & (remaining_bytes[unsorted] >= prefix_len)
        ]
        keys = pointers[unsorted] << 32 | pointers[unsorted + step]
    return pointers.view(np.int64)


def _qgram_hashes(data: bytes, qgram_size: int) -> np.ndarray:
    hashes = _uint64_view(data, "<") * GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    width, factor = WORD_BYTES, int(GOLDEN_RATIO_64)
    while width < qgram_size:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width = 2 * width
        factor = factor * factor % (1 << 64)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def split_runs_by_anchor(text: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the sliding windows of `text` into runs with the same anchor (minimum-hash q-gram).

    The anchor depends only on a window's content, so identical windows share it regardless of
    position. Yields arrays with each run's anchor hash, first window offset, window count, and
    number of anchor occurrences. The last exceeds one only in periodic text.
    """
    qgram_size = max(WORD_BYTES, 1 << (window // 3).bit_length() - 1)
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_SLICE):
        hashes = _qgram_hashes(
            text[offset : offset + _WINDOWS_PER_SLICE + window - 1], qgram_size
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(packed_keys, window - qgram_size + 1)
        minimizer_starts = run_starts(minimizers)
        anchors = hashes[minimizers[minimizer_starts] & _POSITION_MASK]
        anchor_starts = run_starts(anchors)
        bounds = np.append(minimizer_starts[anchor_starts], len(minimizers))
        n_anchors = np.diff(anchor_starts, append=len(minimizer_starts))
        yield anchors[anchor_starts], offset + bounds[:-1], np.diff(bounds), n_anchors
