"""A column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

It works on a histogram of sizes, so its cost doesn't depend on the number of items. A pattern specifies how many
items of each size are packed into one bin.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np

# The LP solver stops within this relative optimality gap, or after this many rounds with a feasible solution.
_TOLERANCE = 2e-4
_MAX_ROUNDS = 80


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that exactly meet the `demand` for each size. `sizes` must be ascending.

    The LP solution is rounded down. The few remaining items are packed greedily into extra bins, largest first.
    """
    plan, remaining = [], demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        in_pattern = pattern > 0
        if num_bins := int(
            min(max_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    if len(sizes):
        for pattern, num_bins in zip(
            *solve_lp_relaxation(sizes, demand, capacity), strict=True
        ):
            allocate_bins(pattern, max(num_bins, 0) + 1e-3)
    while remaining.any():
        allocate_bins(_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns of an optimal basis and their fractional bin counts, using the revised simplex method.

    Each round computes dual prices from the basis, solves the knapsack subproblem for candidate patterns, and pivots
    in those whose value exceeds their cost of one bin.
    """
    # Perturb the demand by small unequal amounts to break ties that could make the simplex method cycle.
    demand = demand + 1e-7 * np.random.default_rng(0).uniform(1, 2, len(sizes))
    patterns = _build_initial_basis(sizes, demand, capacity)
    for _ in range(_MAX_ROUNDS):
        inverse = np.linalg.inv(patterns.T)
        bin_counts = inverse @ demand
        prices = inverse.sum(axis=0)
        best_patterns = _solve_knapsack(sizes, prices, capacity)
        lower_bound = max(
            sizes @ demand / capacity,
            bin_counts.sum() / (best_patterns[capacity] @ prices),
        )
        if bin_counts.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        for candidate in islice(
            _generate_candidate_patterns(sizes, best_patterns, prices), len(sizes)
        ):
            _pivot_in(candidate, patterns, inverse, bin_counts, prices)
    return patterns, np.linalg.solve(patterns.T, demand)


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build one linearly independent greedy pattern per size, using each until one of its sizes is exhausted."""
    patterns, remaining = [], demand.copy()
    for _ in sizes:
        patterns.append(
            pattern := _greedy_pattern(
                sizes, np.where(remaining > 0, capacity, 0), capacity
            )
        )
        items = np.flatnonzero(pattern)
        ratios = remaining[items] / pattern[items]
        remaining[items] = np.maximum(
            remaining[items] - ratios.min() * pattern[items], 1e-12
        )
        remaining[items[ratios.argmin()]] = 0
    return np.array(patterns)


def _generate_candidate_patterns(
    sizes: np.ndarray, best_patterns: np.ndarray, prices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the highest-value pattern, then the best item pair plus knapsack completion while one improves the LP.

    `prices` is updated in place between yields. The pairs give enough variety to reuse one knapsack table for many
    pivots.
    """
    first_items, second_items = np.nonzero(
        np.triu(np.add.outer(sizes, sizes) < len(best_patterns))
    )
    residual_capacities = (
        len(best_patterns) - 1 - sizes[first_items] - sizes[second_items]
    )
    capacities, items = np.nonzero(best_patterns)
    counts = best_patterns[capacities, items]
    yield best_patterns[-1]
    while len(residual_capacities):
        completion_values = np.bincount(
            capacities, counts * prices[items], len(best_patterns)
        )
        values = (
            prices[first_items]
            + prices[second_items]
            + completion_values[residual_capacities]
        )
        if values[best := values.argmax()] <= 1 + _TOLERANCE:
            return
        yield best_patterns[residual_capacities[best]] + np.bincount(
            [first_items[best], second_items[best]], minlength=len(sizes)
        )


def _pivot_in(
    entering: np.ndarray,
    basis: np.ndarray,
    inverse: np.ndarray,
    bin_counts: np.ndarray,
    prices: np.ndarray,
) -> None:
    """Pivot `entering` into the basis using the minimum ratio test. Updates all the other arrays in place."""
    items = np.flatnonzero(entering)
    direction = (inverse[:, items] * entering[items]).sum(axis=1)
    decreasing = np.flatnonzero(direction > 1e-7)
    leaving = decreasing[(bin_counts[decreasing] / direction[decreasing]).argmin()]
    pivot_row = inverse[leaving] / direction[leaving]
    step_size = bin_counts[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    bin_counts -= step_size * direction
    prices -= (entering @ prices - 1) * pivot_row
    basis[leaving], inverse[leaving], bin_counts[leaving] = (
        entering,
        pivot_row,
        step_size,
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack by dynamic programming, returning the best pattern for each limit up to `capacity`."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)), np.int32)
    for limit in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, limit, "right")
        values = best_values[limit - sizes[:num_feasible]] + prices[:num_feasible]
        best_item = values.argmax()
        if values[best_item] > 0:
            best_values[limit], best_patterns[limit] = (
                values[best_item],
                best_patterns[limit - sizes[best_item]],
            )
            best_patterns[limit, best_item] += 1
    return best_patterns


def _greedy_pattern(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    pattern = np.zeros_like(demand)
    for item in np.flatnonzero(demand)[::-1]:
        pattern[item] = min(demand[item], capacity // sizes[item])
        capacity -= pattern[item] * sizes[item]
    return pattern
