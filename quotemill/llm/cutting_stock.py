"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The input is a histogram of lengths, so the problem size depends on the sequence length, not on the corpus size.
"""

import bisect

import numpy as np

from quotemill.errors import ConvergenceError

_EPSILON = 1e-9

# The basis inverse is updated incrementally, and refined at this interval to reduce accumulated rounding error.
_PRICINGS_PER_REFINEMENT = 25


def bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round ascending lengths up to at most ``max_buckets`` sizes, least padding first; return sizes and demands."""
    sizes, demands = lengths.copy(), counts.copy()
    while len(sizes) > max_buckets:
        merge_index = np.argmin(demands[:-1] * np.diff(sizes))
        demands[merge_index + 1] += demands[merge_index]
        sizes = np.delete(sizes, merge_index)
        demands = np.delete(demands, merge_index)
    return sizes, demands


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack pricing problem. Row ``i`` is the highest-value pattern containing size ``i``."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size] + _EPSILON:
            continue
        # Binary decomposition: groups of 1, 2, 4, ... copies can form any item count.
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            improved = np.flatnonzero(candidate_value > best_value[size:] + _EPSILON)
            best_value[improved + size], last_item[improved + size] = (
                candidate_value[improved],
                item,
            )
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes), dtype=np.int64)
    rows = np.arange(len(sizes))
    free_space = capacity - sizes
    while len(rows := rows[last_item[free_space[rows]] >= 0]):
        items = last_item[free_space[rows]]
        patterns[rows, items] += 1
        free_space[rows] -= sizes[items]
    return patterns


def build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis by packing longest first and repeating each pattern until a size's demand is met.

    Row ``i`` is the pattern that exhausted the demand for size ``i``.
    """
    patterns, unmet_demand = np.zeros(
        (len(sizes), len(sizes)), np.int64
    ), demands.astype(np.float64)
    active_items = list(range(len(sizes)))
    while active_items:
        pattern, free_space = np.zeros(len(sizes), np.int64), capacity
        while n_fitting := bisect.bisect_right(
            active_items, free_space, key=sizes.__getitem__
        ):
            pattern[active_items[n_fitting - 1]], free_space = divmod(
                free_space, sizes[active_items[n_fitting - 1]]
            )
        exhausted_item = min(
            np.flatnonzero(pattern), key=lambda item: unmet_demand[item] / pattern[item]
        )
        unmet_demand -= unmet_demand[exhausted_item] / pattern[exhausted_item] * pattern
        patterns[exhausted_item] = pattern
        active_items.remove(exhausted_item)
    return patterns


def solve_relaxation(
    sizes: np.ndarray,
    demands: np.ndarray,
    capacity: int,
    gap: float = 5e-4,
    max_pricings: int = 20_000,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns, one per row, with their fractional usage counts.

    The simplex method starts from a greedy basis. Its dual prices feed the knapsack subproblem, whose patterns enter
    the basis while their value exceeds their cost of one sequence. It stops once the number of sequences is within
    the relative ``gap`` of a lower bound.
    """
    # Perturb the demands slightly to prevent cycling on degenerate pivots.
    demand_shares = (
        demands
        * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
        / demands.sum()
    )
    patterns = build_greedy_basis(sizes, demand_shares, capacity)
    lower_bound = demand_shares @ sizes / capacity
    # Invert the basis by pivoting, since LAPACK's threaded routine can deadlock in a process that has forked a JVM.
    inverse = np.eye(len(sizes))
    for row, pattern in enumerate(patterns):
        _pivot(inverse, inverse @ pattern, row)
    for iteration in range(max_pricings):
        if iteration % _PRICINGS_PER_REFINEMENT == 0:
            inverse = 2 * inverse - inverse @ patterns.T @ inverse
        usage = np.maximum(inverse @ demand_shares, 0)
        prices = inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, prices, capacity).astype(np.float64)
        lower_bound = max(lower_bound, usage.sum() / (candidates @ prices).max())
        if usage.sum() <= (1 + gap) * lower_bound:
            return patterns, np.maximum(inverse @ demands, 0)
        for _ in sizes:
            values = candidates @ inverse.sum(axis=0)
            if values.max() <= 1 + gap / 2:
                break
            entering = candidates[values.argmax()]
            direction = inverse @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(usage[eligible_rows] / direction[eligible_rows])
            ]
            step_size = usage[leaving] / direction[leaving]
            usage = np.maximum(usage - step_size * direction, 0)
            patterns[leaving], usage[leaving] = entering, step_size
            _pivot(inverse, direction, leaving)
    raise ConvergenceError(
        f"column generation did not settle in {max_pricings} pricings"
    )


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and integer usage counts that meet the demands exactly.

    The LP solution is rounded down. The remainder, less than one sequence per pattern, is packed using best-fit
    decreasing.
    """
    if not len(sizes):
        return np.empty((0, 0), np.int64), np.empty(0, np.int64)
    patterns, fractional_usage = solve_relaxation(sizes, demands, capacity)
    usage = np.zeros(len(patterns), np.int64)
    unmet_demand = demands.copy()
    for index, pattern in enumerate(patterns):
        in_pattern = pattern > 0
        usage[index] = min(
            int(fractional_usage[index] + 1e-6),
            (unmet_demand[in_pattern] // pattern[in_pattern]).min(),
        )
        unmet_demand -= usage[index] * pattern

    extra_patterns, by_free_space = [], []
    for item in np.repeat(np.arange(len(sizes)), unmet_demand)[::-1]:
        if (position := bisect.bisect_left(by_free_space, (sizes[item], 0))) < len(
            by_free_space
        ):
            free_space, sequence = by_free_space.pop(position)
        else:
            free_space = capacity
            sequence = len(extra_patterns)
            extra_patterns.append(np.zeros(len(sizes), np.int64))
        extra_patterns[sequence][item] += 1
        bisect.insort(by_free_space, (free_space - sizes[item], sequence))
    return np.vstack([patterns[usage > 0], *extra_patterns]), np.concatenate(
        [usage[usage > 0], np.ones(len(extra_patterns), np.int64)]
    )


def _pivot(inverse: np.ndarray, direction: np.ndarray, row: int) -> None:
    """Update the basis inverse in place. ``direction`` is the old inverse times the entering column."""
    pivot_row = inverse[row] / direction[row]
    inverse -= np.outer(direction, pivot_row)
    inverse[row] = pivot_row
