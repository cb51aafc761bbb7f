"""Column generation solver for the cutting-stock problem over a histogram of lengths.

A pattern is a way to fill one bin. The LP relaxation uses fractional amounts of patterns to meet
the demand for every length exactly while minimising the number of bins (Gilmore and Gomory 1961).
Its size depends on the number of distinct lengths, not the number of items.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many size classes, one per LP constraint.
MAX_CLASSES = 512
# Stop once the solution is within this relative gap, or half a bin, of the lower bound.
RELATIVE_GAP = 1e-5
# Every basis is feasible, so stopping before convergence only costs extra padding.
MAX_PRICING_ROUNDS = 300

_PIVOTS_PER_ROUND = 16
_SMOOTHING = 0.9
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """A packing pattern used for `copies` bins, with `items[length]` items of each length."""

    items: dict[int, int]
    copies: int

    @property
    def filled(self) -> int:
        return sum(length * count for length, count in self.items.items())


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, max_classes: int = MAX_CLASSES
) -> list[Pattern]:
    """Return patterns that together pack exactly `histogram[length]` items of each length."""
    if not histogram:
        return []
    class_width = -(-capacity // max_classes)
    scaled_capacity = capacity // class_width
    size_classes = defaultdict(dict)
    for length, count in sorted(histogram.items()):
        size_classes[min(-(-length // class_width), scaled_capacity)][length] = count

    sizes = np.array(list(size_classes))
    demand = np.array([sum(counts.values()) for counts in size_classes.values()])
    columns, amounts = solve_relaxation(sizes, demand, scaled_capacity)
    return [
        pattern
        for column, copies in _round_solution(
            columns, amounts, sizes, demand, scaled_capacity
        )
        for pattern in _expand_size_classes(column, copies, list(size_classes.values()))
    ]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return patterns, one per row, and their fractional amounts.

    `sizes` must be in ascending order. The revised simplex method is warm-started with first-fit
    decreasing. Each round generates candidate patterns by solving a knapsack problem over the dual
    prices, and those with negative reduced cost enter the basis.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1.0 / (capacity // sizes))
    # Perturb the demand to break ties in the ratio test, which could otherwise cause cycling.
    amounts = basis_inv @ (
        demand + 1e-5 * np.sqrt(np.arange(1, len(sizes) + 1) / len(sizes))
    )
    for column, _ in _first_fit_decreasing(sizes, demand, capacity):
        basis[_pivot(basis_inv, amounts, column)] = column

    lower_bound = sizes @ demand / capacity
    best_prices = sizes / capacity
    smoothing = _SMOOTHING
    for _ in range(MAX_PRICING_ROUNDS):
        prices = basis_inv.sum(axis=0)
        # Dual prices oscillate; smoothing towards those of the best bound finds better patterns.
        smoothed_prices = smoothing * best_prices + (1 - smoothing) * prices
        candidates = _price_patterns(sizes, smoothed_prices, capacity).astype(float)
        smoothed_prices /= (candidates @ smoothed_prices).max()
        if smoothed_prices @ demand > lower_bound:
            lower_bound = smoothed_prices @ demand
            best_prices = smoothed_prices
        if amounts.sum() <= lower_bound + max(RELATIVE_GAP * lower_bound, 0.5):
            break
        candidates = candidates[candidates @ prices > 1 + _EPSILON]
        smoothing = _SMOOTHING if len(candidates) else smoothing / 2
        edge_norms = np.linalg.norm(basis_inv @ candidates.T, axis=0)
        for _ in range(min(len(candidates), _PIVOTS_PER_ROUND)):
            gains = candidates @ prices - 1
            entering = (gains / edge_norms).argmax()
            if gains[entering] <= _EPSILON:
                break
            leaving = _pivot(basis_inv, amounts, candidates[entering])
            basis[leaving] = candidates[entering]
            prices -= gains[entering] * basis_inv[leaving]
    return basis, amounts


def _price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, using unbounded knapsack DP."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    n_fitting = sizes.searchsorted(np.arange(capacity + 1), side="right")
    for space in range(sizes[0], capacity + 1):
        values = (
            best_value[space - sizes[: n_fitting[space]]] + prices[: n_fitting[space]]
        )
        # Break ties in favour of the largest item to keep patterns short.
        item = len(values) - 1 - values[::-1].argmax()
        if values[item] > 0:
            best_value[space], last_item[space] = values[item], item

    patterns = np.eye(len(sizes), dtype=np.int64)
    rows = np.arange(len(sizes))
    space = capacity - sizes
    while len(rows):
        unfinished = last_item[space] >= 0
        rows, space = rows[unfinished], space[unfinished]
        patterns[rows, last_item[space]] += 1
        space = space - sizes[last_item[space]]
    return patterns


def _pivot(basis_inv: np.ndarray, amounts: np.ndarray, column: np.ndarray) -> int:
    """Pivot a column into the basis in place and return the index of the column it replaces."""
    nonzero = np.flatnonzero(column)
    direction = basis_inv[:, nonzero] @ column[nonzero]
    eligible_rows = np.flatnonzero(direction > _EPSILON)
    leaving = eligible_rows[
        (amounts[eligible_rows] / direction[eligible_rows]).argmin()
    ]

    row = basis_inv[leaving] / direction[leaving]
    step = amounts[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    basis_inv[affected_rows] -= np.outer(direction[affected_rows], row)
    np.maximum(amounts - step * direction, 0, out=amounts)
    basis_inv[leaving], amounts[leaving] = row, step
    return leaving


def _round_solution(
    columns: np.ndarray,
    amounts: np.ndarray,
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Floor amounts, round up the largest fractions and pack the rest by first-fit decreasing."""
    remaining = demand.copy()

    def allocate(column: np.ndarray, requested: int) -> int:
        used = column > 0
        copies = int(min(requested, (remaining[used] // column[used]).min()))
        remaining[used] -= copies * column[used]
        return copies

    floored = [
        allocate(column, int(amount + 1e-3)) for column, amount in zip(columns, amounts)
    ]
    for index in np.argsort(floored - amounts, kind="stable"):
        extra_copies = int(amounts[index] - floored[index] >= 0.5)
        yield columns[index], floored[index] + allocate(columns[index], extra_copies)
    yield from _first_fit_decreasing(sizes, remaining, capacity)


def _first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Pack items using first-fit decreasing and yield (pattern, copies) pairs."""
    remaining = demand.copy()
    while remaining.any():
        column, space = np.zeros_like(remaining), capacity
        while len(fitting := np.flatnonzero((remaining > column) & (sizes <= space))):
            index = fitting[-1]
            column[index] = min(remaining[index], space // sizes[index])
            space -= column[index] * sizes[index]
        copies = int((remaining[column > 0] // column[column > 0]).min())
        remaining -= copies * column
        yield column, copies


def _expand_size_classes(
    column: np.ndarray, copies: int, histograms: list[dict[int, int]]
) -> Iterator[Pattern]:
    """Expand a size-class pattern into patterns of actual lengths.

    Decrements the per-class `histograms` in place and starts a new pattern when a length runs out.
    """
    while copies:
        items, source = Counter(), {}
        for index in np.flatnonzero(column)[::-1]:
            needed = int(column[index])
            for length, available in histograms[index].items():
                if allocated := min(needed, available):
                    items[length], source[length] = allocated, histograms[index]
                    needed -= allocated
        n_bins = min(
            copies,
            *(source[length][length] // count for length, count in items.items()),
        )
        for length, count in items.items():
            source[length][length] -= n_bins * count
        copies -= n_bins
        yield Pattern(dict(items), n_bins)
