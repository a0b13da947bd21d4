"""Cutting-stock solver for a histogram of lengths, using column generation (Gilmore and Gomory, 1961).

The problem size depends only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

# The LP solver stops once the solution is provably within this relative gap, or half a bin, of the optimum.
OPTIMALITY_GAP = 2e-4
_EPSILON = 1e-9


def size_classes(histogram: Mapping[int, int], n_classes: int) -> dict[int, int]:
    """Map each length to its rounded-up size class, greedily merging adjacent classes that add the least padding."""
    lengths = sorted(histogram)
    sizes = np.array(lengths)
    counts = np.array([histogram[length] for length in lengths])
    while len(sizes) > n_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return dict(zip(lengths, sizes[np.searchsorted(sizes, lengths)].tolist()))


def cutting_plan(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Return ``(pattern, n_bins)`` pairs that meet the demand exactly. A pattern maps sizes to item counts.

    The LP relaxation's solution is rounded down, then up where demand allows. The residual demand needs at
    most one bin per size and is packed using best-fit decreasing.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    remaining = np.array([demand[size] for size in sizes])
    patterns, usage = solve_relaxation(sizes, remaining, capacity)
    plan = []
    for rounded in (np.floor(usage), usage % 1 > _EPSILON):
        for index in np.argsort(-(usage % 1), kind="stable"):
            pattern = patterns[index]
            if n_bins := int(
                min(rounded[index], *(remaining[pattern > 0] // pattern[pattern > 0]))
            ):
                plan.append((pattern, n_bins))
                remaining = remaining - pattern * n_bins
    plan += [(pattern, 1) for pattern in _best_fit(sizes, remaining, capacity)]
    return [
        (dict(zip(sizes[pattern > 0].tolist(), pattern[pattern > 0].tolist())), n)
        for pattern, n in plan
    ]


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the basis patterns (one row per size) and their fractional bin counts.

    Uses the revised simplex method to meet the demand with the fewest bins. Candidate columns are generated
    by solving the knapsack pricing problem for the current dual prices.
    """
    basis = _greedy_basis(sizes, demand, capacity)
    while True:
        inverse = _invert_matrix(basis.T)
        usage = np.maximum(inverse @ demand, 0)
        prices = inverse.sum(axis=0)
        candidates = solve_pricing_problem(sizes, prices, capacity).astype(float)
        # Take the tighter of the total-size bound and Farley's bound (prices scaled down to be dual feasible).
        lower_bound = max(
            sizes @ demand / capacity, usage.sum() / (candidates @ prices).max()
        )
        if usage.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 0.5):
            return basis, usage
        for _ in sizes:
            pattern_values = candidates @ inverse.sum(axis=0)
            if pattern_values.max() <= 1 + _EPSILON:
                break
            entering = candidates[pattern_values.argmax()]
            direction = inverse @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            # The epsilon breaks ratio-test ties towards the largest pivot, for numerical stability.
            leaving = eligible_rows[
                np.argmin((usage[eligible_rows] + _EPSILON) / direction[eligible_rows])
            ]
            step = usage[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            usage = np.maximum(usage - step * direction, 0)
            inverse -= np.outer(direction, pivot_row)
            basis[leaving], usage[leaving], inverse[leaving] = entering, step, pivot_row


def solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, using unbounded knapsack dynamic programming."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size]:
            continue
        # Binary decomposition: trying 1, 2, 4, ... copies in turn covers every item count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            last_item[size:][candidate_value > best_value[size:]] = item
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        patterns[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return patterns


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix using Gauss-Jordan elimination with partial pivoting.

    Avoids OpenBLAS's multithreaded inversion, which can deadlock after the process forks, e.g. to launch Spark.
    """
    n_rows = len(matrix)
    augmented = np.hstack([matrix, np.eye(n_rows)])
    for column in range(n_rows):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        pivot_row = augmented[pivot] / augmented[pivot, column]
        augmented[pivot] = augmented[column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, n_rows:].copy()


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build a greedy initial basis, which avoids most simplex pivots.

    Each step uses the fullest pattern containing the largest remaining size until one of its sizes is exhausted.
    """
    remaining = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    basis = []
    # Among equally full patterns, these prices prefer large items and keep the small ones as fillers.
    prices = sizes + (sizes / capacity) ** 2
    for _ in sizes:
        pattern = np.zeros_like(sizes)
        pattern[is_active] = solve_pricing_problem(
            sizes[is_active], prices[is_active], capacity
        )[-1]
        items = np.flatnonzero(pattern)
        limiting_item = items[np.argmin(remaining[items] / pattern[items])]
        remaining -= pattern * remaining[limiting_item] / pattern[limiting_item]
        is_active[limiting_item] = False
        basis.append(pattern)
    return np.array(basis)


def _best_fit(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[np.ndarray]:
    bins: list[np.ndarray] = []
    free_space: list[int] = []
    for item in reversed(range(len(sizes))):
        size, remaining = int(sizes[item]), int(demand[item])
        while remaining:
            if max(free_space, default=0) < size:
                bins.append(np.zeros_like(demand))
                free_space.append(capacity)
            _, best_bin = min(
                (free, index) for index, free in enumerate(free_space) if free >= size
            )
            n_items = min(remaining, free_space[best_bin] // size)
            bins[best_bin][item] += n_items
            free_space[best_bin] -= n_items * size
            remaining -= n_items
    return bins
