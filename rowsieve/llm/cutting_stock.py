"""Cutting stock by column generation (Gilmore and Gomory, 1961), on a histogram of sizes.

The running time depends on the number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter

import numpy as np

# The item sizes packed into one bin, in descending order.
Pattern = tuple[int, ...]

_EPSILON = 1e-9
_COLUMNS_PER_PRICING = 32


def price_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int, n_patterns: int
) -> list[np.ndarray]:
    """Return the highest-value patterns at `prices`, best first, as item counts per size.

    A single unbounded knapsack table gives the best pattern starting with each of the `sizes`.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        # Skip an item if smaller ones give at least the same value in the same space. Add the
        # others in power-of-two multiples.
        is_undominated = price > best_value[size] + _EPSILON
        while is_undominated and size <= capacity:
            value_with_item = best_value[:-size] + price
            np.putmask(last_item[size:], value_with_item > best_value[size:], item)
            np.maximum(best_value[size:], value_with_item, out=best_value[size:])
            size, price = 2 * size, 2 * price

    patterns = []
    for item in np.argsort(-(prices + best_value[capacity - sizes]), kind="stable")[
        :n_patterns
    ]:
        counts = np.zeros(len(sizes))
        free_space = capacity
        while item >= 0:
            counts[item] += 1
            free_space -= sizes[item]
            item = last_item[free_space]
        patterns.append(counts)
    return patterns


def _greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial basis, its inverse and its bin counts, by fractional first-fit decreasing.

    Each pattern exhausts one size, so the basis is triangular and can be inverted by substitution.
    This avoids LAPACK's general inverse, which can deadlock in a process that has forked, as the
    Spark driver has.
    """
    basis = np.zeros((len(sizes), len(sizes)))
    bin_counts = np.zeros(len(sizes))
    remaining = demands.copy()
    inverse = np.zeros_like(basis)
    available = list(range(len(sizes)))
    for col, pattern in enumerate(basis.T):
        free_space = capacity
        while n_fitting := bisect_right(available, free_space, key=sizes.__getitem__):
            item = available[n_fitting - 1]
            pattern[item], free_space = divmod(free_space, sizes[item])
        items = np.flatnonzero(pattern)
        exhausted = items[np.argmin(remaining[items] / pattern[items])]
        bin_counts[col] = remaining[exhausted] / pattern[exhausted]
        remaining = np.maximum(remaining - bin_counts[col] * pattern, 0)
        available.remove(exhausted)
        inverse[col, exhausted] = 1
        for prev_col in np.flatnonzero(basis[exhausted, :col]):
            inverse[col] -= basis[exhausted, prev_col] * inverse[prev_col]
        inverse[col] /= pattern[exhausted]
    return basis, inverse, bin_counts


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation of meeting `demands` with the fewest bins.

    Return the patterns (as columns) and their fractional bin counts. `sizes` must be ascending.
    The revised simplex method starts from a greedy basis and takes its entering columns from
    `price_patterns`. It stops within the relative `gap`, or half a bin, of a proven lower bound.
    """
    basis, inverse, bin_counts = _greedy_basis(sizes, demands, capacity)
    lower_bound = sizes @ demands / capacity
    # Every basis is feasible, so hitting the iteration limit can only result in extra padding.
    for _ in range(20 * len(sizes)):
        prices = inverse.sum(axis=0)
        patterns = price_patterns(sizes, prices, capacity, _COLUMNS_PER_PRICING)
        lower_bound = max(
            lower_bound, bin_counts.sum() / max(1.0, prices @ patterns[0])
        )
        if bin_counts.sum() - lower_bound <= max(0.5, gap * lower_bound):
            break
        for pattern in patterns:
            items = np.flatnonzero(pattern)
            direction = inverse[:, items] @ pattern[items]
            if direction.sum() <= 1 + _EPSILON:
                continue
            limiting = np.flatnonzero(direction > 1e-7)
            leaving = limiting[
                np.argmin((bin_counts[limiting] + _EPSILON) / direction[limiting])
            ]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            changed = np.flatnonzero(direction)
            inverse[changed] -= np.outer(direction[changed], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            inverse[leaving], bin_counts[leaving], basis[:, leaving] = (
                pivot_row,
                step,
                pattern,
            )
    return basis, bin_counts


def _best_fit_decreasing(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Pack the few items that remain after rounding, using best-fit decreasing."""
    bins: list[tuple[int, int, list[int]]] = []
    for size in sorted(histogram, reverse=True):
        n_remaining = histogram[size]
        while n_remaining:
            pos = bisect_left(bins, (size,))
            free_space, bin_id, contents = (
                bins.pop(pos) if pos < len(bins) else (capacity, len(bins), [])
            )
            n_added = min(n_remaining, free_space // size)
            insort(
                bins, (free_space - n_added * size, bin_id, contents + [size] * n_added)
            )
            n_remaining -= n_added
    return Counter(tuple(contents) for _, _, contents in bins)


def plan_bins(
    histogram: dict[int, int], capacity: int, gap: float = 1e-3
) -> Counter[Pattern]:
    """Return the number of bins per pattern that packs exactly the items in `histogram`.

    The LP solution is rounded down. This leaves less than one bin of items per distinct size, and
    those items are packed by best-fit decreasing.
    """
    if not histogram:
        return Counter()
    sizes = np.array(sorted(histogram))
    remaining = np.array([histogram[size] for size in sizes.tolist()])
    basis, bin_counts = solve_relaxation(sizes, remaining.astype(float), capacity, gap)
    plan: Counter[Pattern] = Counter()
    for counts, fractional_bins in zip(
        basis.T.astype(np.int64), bin_counts, strict=True
    ):
        items = np.flatnonzero(counts)
        n_bins = int(min(fractional_bins + 1e-6, *(remaining[items] // counts[items])))
        if n_bins:
            plan[tuple(np.repeat(sizes, counts)[::-1].tolist())] += n_bins
            remaining -= n_bins * counts
    return plan + _best_fit_decreasing(
        dict(zip(sizes.tolist(), remaining.tolist(), strict=True)), capacity
    )
