"""A log-frequency Bloom filter (Talbot and Osborne, 2007): compact counts without storing keys.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes successive levels until one is absent. The error is one-sided: a
level is never underestimated, and the probability of overestimating by `d` decays geometrically
in `d`.
"""

from __future__ import annotations

import numpy as np

from rowsieve.llm.arrays import extend, mix64, concat_ranges

# Each insertion sets its bits within one 64-bit word, so a probe is a single memory access.
# These values give a false positive rate of about 1 in 250.
BITS_PER_INSERTION, BITS_SET = 16, 6

# Minimum bits per insertion when memory is limited, for a false positive rate of about 1 in 25.
MIN_BITS = 8

GROWTH_FACTOR = 1.25

# The minimum count for each level (from level 1) and the estimated count for each (from level 0).
_LEVEL_MIN_COUNTS = np.unique(
    np.floor(GROWTH_FACTOR ** np.arange(190)).astype(np.int64)
)
LEVEL_ESTIMATES = np.concatenate(
    [[0.0], np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1.0))]
)

# Lookup table from 12 hash bits to a mask of the two bits they select in a word.
_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = np.bitwise_or.outer(_ONE_BIT_MASKS, _ONE_BIT_MASKS).ravel()


def quantise(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_MIN_COUNTS, counts, "right")


def _locate_bits(keys: np.ndarray, levels, n_words) -> tuple[np.ndarray, np.ndarray]:
    hashes = extend(keys, levels)
    positions = mix64(hashes).view(np.int64)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(BITS_SET // 2):
        masks |= _TWO_BIT_MASKS.take(positions & 4095)
        positions >>= 12
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def build_filter(
    keys: np.ndarray, counts: np.ndarray, max_words: int = 1 << 32
) -> np.ndarray:
    """Build a filter sized for these keys and counts, as at most `max_words` 64-bit words."""
    levels = quantise(counts)
    words = np.zeros(
        min(levels.sum() * BITS_PER_INSERTION // 64 + 1, max_words), np.uint64
    )
    insert_levels = concat_ranges(np.ones_like(levels), levels).astype(np.uint64)
    indices, masks = _locate_bits(
        np.repeat(keys, levels), insert_levels, np.uint64(len(words))
    )
    np.bitwise_or.at(words, indices, masks)
    return words


def false_positive_rate(words: np.ndarray) -> float:
    """Estimate the probability that a probe for an absent key finds all its bits set."""
    return float(((np.bitwise_count(words) / 64) ** BITS_SET).mean())


def lookup_levels(
    words: np.ndarray, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each key's level, or 0 if absent. `starts` and `sizes` locate its filter in `words`."""
    levels = np.zeros(len(keys), np.uint8)
    active, sizes = np.arange(len(keys)), sizes.astype(np.uint64)
    for level in range(1, len(LEVEL_ESTIMATES)):
        indices, masks = _locate_bits(keys, np.uint64(level), sizes)
        hits = np.flatnonzero(words.take(starts + indices) & masks == masks)
        if not len(hits):
            break
        active, keys, starts, sizes = (
            array.take(hits) for array in (active, keys, starts, sizes)
        )
        levels[active] = level
    return levels
