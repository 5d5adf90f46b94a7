"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product reaches a threshold. Similar
vectors tend to pass the same filters. There are too many directions to test individually, so they
are structured as a product code: after a random rotation the coordinates are split into blocks,
and a direction consists of one codeword per block. List decoding uses the per-block scores to find
every filter that a vector passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from rowsieve.llm.arrays import concat_ranges

N_BLOCKS = 3

# Shorter vectors are zero-padded, because low-dimensional codewords would be too close together.
MIN_DIMENSIONS = 48

# Filters within a rotation share codewords and are therefore correlated. Using few filters and
# many rotations finds a pair with fewer postings than many filters and few rotations.
FILTERS_PER_CODE = 4

# The hit rate of one rotation is estimated from `_TRIALS` pairs at each of `_TRIAL_COSINES`, in at
# most `_TRIAL_WIDTH` dimensions. Below `MIN_COSINE`, too many rotations are needed to be practical.
_TRIALS, _TRIAL_WIDTH = 3000, 384
MIN_COSINE = 0.55
_TRIAL_COSINES = np.linspace(MIN_COSINE, 1, 10)


@dataclass(frozen=True)
class ProductCode:
    """A product code whose filters have the inner product threshold `level`.

    `codewords` has shape (blocks, coordinates per block, codewords per block).
    """

    codewords: np.ndarray
    level: float

    def decode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter) pairs whose inner product is at least `level`.

        Blocks are added one at a time. A prefix is pruned only when even the best codewords of the
        remaining blocks cannot reach the threshold, so no passing filter is missed.
        """
        blocks = np.split(rotated.astype(np.float32), N_BLOCKS, axis=1)
        score_gaps = [
            block @ words for block, words in zip(blocks, self.codewords, strict=True)
        ]
        slack = np.full(len(rotated), -self.level, np.float32)
        for scores in score_gaps:
            max_scores = scores.max(axis=1)
            slack += max_scores
            np.subtract(max_scores[:, None], scores, out=scores)

        rows, filters, remaining = (
            np.arange(len(rotated)),
            np.zeros(len(rotated), np.int64),
            slack,
        )
        for gaps in score_gaps:
            word_rows, words = np.nonzero(gaps <= slack[:, None])
            counts = np.bincount(word_rows, minlength=len(rotated))
            next_words = words[
                concat_ranges((np.cumsum(counts) - counts)[rows], counts[rows])
            ]
            rows, filters, remaining = (
                np.repeat(x, counts[rows]) for x in (rows, filters, remaining)
            )
            remaining = remaining - gaps[rows, next_words]
            passing = remaining >= 0
            rows, remaining = rows[passing], remaining[passing]
            filters = (filters * gaps.shape[1] + next_words)[passing]
        return rows, filters


def _random_rotation(points: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded, matrix-free orthogonal map: random sign flips, then a Hartley transform."""
    signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), points.shape[1])
    spectrum = np.fft.fft(points * signs, norm="ortho")
    return spectrum.real - spectrum.imag


@dataclass(frozen=True)
class CapFilters:
    """A product code applied under as many random rotations as each vector requires.

    `hit_rates` is the probability that a pair collides in one rotation, at each trial cosine.
    """

    code: ProductCode
    hit_rates: np.ndarray
    miss_rate: float

    @property
    def width(self) -> int:
        return N_BLOCKS * self.code.codewords.shape[1]

    def passed_by(
        self, unit_vectors: np.ndarray, cosines
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, filter) pairs where a row of `unit_vectors` passes the filter.

        Each row uses enough rotations that a neighbour at that row's similarity in `cosines` is
        missed with probability at most `miss_rate`.
        """
        hit_rates = np.exp(np.interp(cosines, _TRIAL_COSINES, np.log(self.hit_rates)))
        n_rotations = np.broadcast_to(
            np.log(self.miss_rate) / np.log1p(-hit_rates), len(unit_vectors)
        )
        padded = np.pad(
            unit_vectors.astype(np.float32),
            ((0, 0), (0, self.width - unit_vectors.shape[1])),
        )
        rotated = _random_rotation(padded, 0)
        rows = []
        filters = []
        for rotation in range(math.ceil(n_rotations.max(initial=1))):
            active = np.flatnonzero(n_rotations > rotation)
            hit_rows, filter_ids = self.code.decode(
                _random_rotation(rotated[active], rotation + 1)
            )
            rows.append(active[hit_rows])
            filters.append(
                filter_ids + rotation * self.code.codewords.shape[2] ** N_BLOCKS
            )
        return np.concatenate(rows), np.concatenate(filters)


def _random_unit_vectors(n: int, width: int, rng: np.random.Generator) -> np.ndarray:
    points = rng.standard_normal((n, width))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _cap_threshold(width: int, fraction: float) -> float:
    """Return the inner product threshold of a cap that covers `fraction` of the unit sphere."""
    thresholds = np.linspace(1, -1, 20_001)
    cumulative = np.cumsum((1 - thresholds**2).clip(0) ** ((width - 3) / 2))
    return float(np.interp(fraction, cumulative / cumulative[-1], thresholds))


def _build_product_code(
    n_vectors: int, width: int, rng: np.random.Generator
) -> ProductCode:
    block_width = math.ceil(max(width, MIN_DIMENSIONS) / N_BLOCKS)
    n_words = max(32, math.ceil((8 * FILTERS_PER_CODE * n_vectors) ** (1 / N_BLOCKS)))
    codewords = np.stack(
        [_random_unit_vectors(n_words, block_width, rng).T for _ in range(N_BLOCKS)]
    )
    threshold = _cap_threshold(
        block_width * N_BLOCKS, FILTERS_PER_CODE / n_words**N_BLOCKS
    )
    return ProductCode((codewords / math.sqrt(N_BLOCKS)).astype(np.float32), threshold)


def design_filters(
    n_vectors: int, width: int, miss_rate: float, seed: int = 0
) -> CapFilters:
    """Build and calibrate filters for vectors that are spread evenly over the unit sphere.

    The result is deterministic for given arguments. The product code grows with `n_vectors`, so
    that unrelated vectors rarely collide.
    """
    rng = np.random.default_rng(seed)
    code = _build_product_code(n_vectors, width, rng)
    trial_code = (
        code
        if width <= _TRIAL_WIDTH
        else _build_product_code(n_vectors, _TRIAL_WIDTH, rng)
    )
    base, orthogonal = (
        _random_unit_vectors(_TRIALS, N_BLOCKS * trial_code.codewords.shape[1], rng)
        for _ in "ab"
    )
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)

    def decode_trials(cosine: float) -> np.ndarray:
        rows, filters = trial_code.decode(
            cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        )
        return filters * _TRIALS + rows

    base_keys = decode_trials(1)
    hits = [
        np.unique(np.intersect1d(base_keys, decode_trials(cosine)) % _TRIALS)
        for cosine in _TRIAL_COSINES
    ]
    return CapFilters(
        code, np.maximum(list(map(len, hits)), 1) / (_TRIALS + 1), miss_rate
    )
