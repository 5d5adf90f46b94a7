"""A cache of token ids for short words, with vectorized lookups over a batch of texts.

A large dict stalls on memory access for every word. Array lookups let those accesses overlap, and
only words missing from the cache are materialized as Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from rowsieve.llm.arrays import ID_DTYPE, concat_ranges
from rowsieve.llm.words import (
    KEY_BYTES,
    hash_keys,
    is_between,
    concat_texts,
    find_word_bounds,
    word_keys,
    cumulative_word_counts,
)

# Each slot takes 33 bytes with 16-bit ids, or about 70 MB in total per worker.
SLOTS = 1 << 21
IDS_PER_SLOT = 8

# In UTF-8, every combining mark has a lead byte greater than this.
_MAX_LATIN_LEAD_BYTE = 0xC3


def find_words(data: np.ndarray, punctuation: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in the concatenated texts `data`.

    To avoid separate slots for `Word`, `word` and `word.`, a leading capital is lowercased in place
    unless a combining mark could follow it, and a `punctuation` character after a word's last
    letter is split into its own word. A lowercasing tokenizer that splits on punctuation does
    both anyway.
    """
    starts, ends = find_word_bounds(data)
    capitals = starts[
        is_between(data[starts], "A", "Z") & (data[starts + 1] <= _MAX_LATIN_LEAD_BYTE)
    ]
    data[capitals] += ord("a") - ord("A")

    has_punct = np.isin(data[ends - 1], list(punctuation)) & is_between(
        data[ends - 2], "a", "z"
    )
    n_parts = has_punct + 1
    punct_idx = np.cumsum(n_parts)[has_punct] - 1
    starts = np.repeat(starts, n_parts)
    ends = np.repeat(ends, n_parts)
    starts[punct_idx] = ends[punct_idx - 1] = ends[punct_idx] - 1
    return starts, ends


class WordCache:
    """A direct-mapped cache: each word hashes to one slot and evicts the previous entry.

    Slots store the word itself, so a collision causes a cache miss but never returns wrong ids.
    """

    def __init__(self, max_token_id: int, punctuation: bytes):
        self.marks = punctuation
        self.keys = np.zeros((SLOTS, KEY_BYTES // 8), np.uint64)
        self.ids = np.zeros((SLOTS, IDS_PER_SLOT), np.min_scalar_type(max_token_id))
        self.counts = np.zeros(SLOTS, np.uint8)

    def encode(
        self, texts: Sequence[bytes], encode_word: Callable[[bytes], bytes]
    ) -> list[bytes]:
        """Return the token ids of each text, calling `encode_word` on cache misses."""
        data = np.frombuffer(bytearray(concat_texts(texts)), np.uint8)
        starts, ends = find_words(data, self.marks)
        keys = word_keys(data, starts, ends - starts)
        is_short = ends - starts <= KEY_BYTES
        slots = (hash_keys(keys) % len(self.keys)).view(np.int64)
        key_mismatch = self.keys.take(slots, axis=0) != keys
        misses = np.flatnonzero(key_mismatch[:, 0] | key_mismatch[:, 1] | ~is_short)

        buffer = data.tobytes()
        spans = map(slice, starts[misses].tolist(), ends[misses].tolist())
        encoded = [encode_word(buffer[span]) for span in spans]
        cached = self.ids.take(slots, axis=0).ravel()
        pool = np.concatenate(
            [cached, np.frombuffer(b"".join(encoded), ID_DTYPE).astype(cached.dtype)]
        )
        offsets = np.arange(len(slots)) * IDS_PER_SLOT
        counts = self.counts[slots].astype(np.int64)
        counts[misses] = miss_counts = (
            np.fromiter(map(len, encoded), np.int64) // ID_DTYPE.itemsize
        )
        offsets[misses] = len(cached) + np.cumsum(miss_counts) - miss_counts

        cacheable = misses[is_short[misses] & (miss_counts <= IDS_PER_SLOT)]
        new_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        inserts = cacheable[first_idx]
        self.keys[new_slots], self.counts[new_slots] = keys[inserts], counts[inserts]
        self.ids[new_slots] = pool.take(
            offsets[inserts, None] + np.arange(IDS_PER_SLOT), mode="clip"
        )

        ids = pool[concat_ranges(offsets, counts)].astype(ID_DTYPE)
        splits = np.append(0, np.cumsum(counts))[
            cumulative_word_counts(texts, starts)
        ].tolist()
        return [
            ids[start:end].tobytes()
            for start, end in zip([0, *splits], splits, strict=False)
        ]
