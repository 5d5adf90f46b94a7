"""Vectorized word splitting and hashing for batches of texts, avoiding per-word Python objects."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rowsieve.llm.arrays import extend, hash_words, mix64

# Number of leading bytes in a word's key. Words that fit are uniquely identified by their key.
KEY_BYTES = 16

_SPACES_UINT64 = np.uint64(0x2020202020202020)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def concat_texts(texts: Sequence[bytes]) -> bytes:
    """Concatenate texts with a space before each, padding the end so key reads stay in bounds."""
    return b" ".join([b"", *texts, b" " * KEY_BYTES])


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in concatenated texts, splitting on ASCII whitespace."""
    is_whitespace = (data == ord(" ")) | is_between(data, "\t", "\r")
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    return starts, ends


def cumulative_word_counts(texts: Sequence[bytes], starts: np.ndarray) -> np.ndarray:
    """Return the cumulative word count at the end of each of the concatenated texts."""
    return np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))


def word_keys(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each word's leading bytes into two uint64s, in which only padding bytes are zero."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    halves = [
        (uint64_view[starts + offset] ^ _SPACES_UINT64)
        & _PREFIX_MASKS[(lengths - offset).clip(0, 8)]
        for offset in (0, 8)
    ]
    return np.stack(halves, axis=1)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    return extend(mix64(keys[:, 0]), keys[:, 1])


def hash_lowercase_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each full ASCII-lowercased word, and the word count per text."""
    lowercased = concat_texts(texts).lower()
    data = np.frombuffer(lowercased, np.uint8)
    starts, ends = find_word_bounds(data)
    hashes = hash_keys(word_keys(data, starts, ends - starts))
    long_word_idx = np.flatnonzero(ends - starts > KEY_BYTES)
    spans = map(slice, starts[long_word_idx].tolist(), ends[long_word_idx].tolist())
    hashes[long_word_idx] = hash_words(lowercased[span] for span in spans)
    return hashes, np.diff(cumulative_word_counts(texts, starts), prepend=0)
