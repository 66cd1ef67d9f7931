"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go into one bin. The linear program chooses how often
to use each pattern so that all items are packed into the fewest bins. Its size depends only on the
number of distinct sizes, not on the number of items.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 64


@dataclass(frozen=True)
class CuttingPlan:
    """Patterns (size to item count) with their bin counts, and a proven lower bound on the number of bins."""

    patterns: list[tuple[dict[int, int], int]]
    lower_bound: float

    @property
    def n_bins(self) -> int:
        return sum(bin_count for _, bin_count in self.patterns)


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size. ``sizes`` must be sorted in ascending order.

    Solves the unbounded knapsack problem by dynamic programming, for all capacities in one pass.
    """
    best_values = np.zeros(capacity + 1)
    item_counts = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes[0], capacity + 1):
        feasible_sizes = sizes[sizes <= sub_capacity]
        values = (
            best_values[sub_capacity - feasible_sizes] + prices[: len(feasible_sizes)]
        )
        best = values.argmax()
        if values[best] > 0:
            best_values[sub_capacity], item_counts[sub_capacity] = (
                values[best],
                item_counts[sub_capacity - sizes[best]],
            )
            item_counts[sub_capacity, best] += 1
    return item_counts[capacity - sizes] + np.eye(len(sizes))


def _greedy_pattern(
    sizes: np.ndarray, max_counts: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly taking the largest size that fits, up to ``max_counts`` items per size."""
    pattern = np.zeros_like(sizes)
    while len(
        feasible_indices := np.flatnonzero(
            (sizes <= remaining_capacity) & (pattern < max_counts)
        )
    ):
        index = feasible_indices[-1]
        pattern[index] = min(max_counts[index], remaining_capacity // sizes[index])
        remaining_capacity -= pattern[index] * sizes[index]
    return pattern


def _initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return a greedy basis, its bin counts and its inverse. It is triangular, as each pattern exhausts one size."""
    remaining_demand = demand.copy()
    is_active = np.ones(len(sizes), dtype=bool)
    patterns = np.zeros((len(sizes), len(sizes)))
    bin_counts = np.zeros(len(sizes))
    pivots = []
    for row in range(len(sizes)):
        pattern = patterns[row] = _greedy_pattern(sizes, is_active * capacity, capacity)
        nonzero_cols = np.flatnonzero(pattern)
        pivot_col = nonzero_cols[
            (remaining_demand[nonzero_cols] / pattern[nonzero_cols]).argmin()
        ]
        bin_counts[row], is_active[pivot_col] = (
            remaining_demand[pivot_col] / pattern[pivot_col],
            False,
        )
        remaining_demand -= bin_counts[row] * pattern
        pivots.append((row, pivot_col))
    inverse = np.zeros_like(patterns)
    identity = np.eye(len(sizes))
    for row, col in reversed(pivots):
        nonzero_cols = np.flatnonzero(patterns[row])
        inverse[col] = (
            identity[row] - patterns[row, nonzero_cols] @ inverse[nonzero_cols]
        ) / patterns[row, col]
    return patterns, bin_counts, inverse


def _pivot_into_basis(
    patterns: np.ndarray,
    bin_counts: np.ndarray,
    columns: np.ndarray,
    tableau: np.ndarray,
) -> None:
    """Pivot ``columns`` into the basis in place by the steepest-edge rule. ``tableau`` expresses them in that basis."""
    for _ in range(_PIVOTS_PER_PRICING):
        gains = tableau.sum(axis=1) - 1
        entering = (
            gains / np.sqrt(1 + np.einsum("ij,ij->i", tableau, tableau))
        ).argmax()
        if gains[entering] <= _EPSILON:
            return
        direction = tableau[entering].copy()
        leaving_candidates = np.flatnonzero(direction > _EPSILON)
        leaving = leaving_candidates[
            (bin_counts[leaving_candidates] / direction[leaving_candidates]).argmin()
        ]
        step = bin_counts[leaving] / direction[leaving]
        multipliers = tableau[:, leaving] / direction[leaving]
        tableau -= np.outer(multipliers, direction)
        np.maximum(bin_counts - step * direction, 0, out=bin_counts)
        tableau[:, leaving], bin_counts[leaving], patterns[leaving] = (
            multipliers,
            step,
            columns[entering],
        )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Solve the LP relaxation and return the patterns, their fractional bin counts and a lower bound.

    Uses the revised simplex method with column generation: the dual prices feed a knapsack subproblem,
    and patterns whose value exceeds their cost of one bin enter the basis. Stops when the optimality
    gap is within the relative ``tolerance`` plus 0.1 bins.
    """
    # Perturb the demand to break ties that could make the simplex method cycle.
    perturbed_demand = demand + np.random.default_rng(0).uniform(0, 1e-4, len(sizes))
    patterns, bin_counts, inverse = _initial_basis(sizes, perturbed_demand, capacity)
    lower_bound = demand @ sizes / capacity
    identity = np.eye(len(sizes))
    while True:
        # Correct rounding errors with a Newton step, since threaded LAPACK inversion can deadlock after a fork.
        inverse = inverse + inverse @ (identity - patterns @ inverse)
        prices = inverse.sum(axis=1)
        columns = best_patterns(sizes, prices, capacity)
        column_values = columns @ prices
        # Scaling the prices so that no pattern's value exceeds one bin makes them dual feasible.
        lower_bound = max(lower_bound, prices @ demand / column_values.max())
        if prices @ demand <= lower_bound * (1 + tolerance) + 0.1:
            return patterns.astype(np.int64), demand @ inverse, lower_bound
        candidate_columns = np.vstack([identity, columns[column_values > 1 + _EPSILON]])
        tableau = candidate_columns @ inverse
        _pivot_into_basis(patterns, bin_counts, candidate_columns, tableau)
        inverse = tableau[: len(sizes)]


def _round_solution(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    patterns: np.ndarray,
    bin_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, int]]:
    """Round bin counts down, round up fractions of at least 0.5 where demand remains, and pack the rest greedily."""
    remaining_demand = demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> tuple[np.ndarray, int]:
        bin_count = int(
            max(
                0,
                min(
                    max_bins,
                    (remaining_demand[pattern > 0] // pattern[pattern > 0]).min(),
                ),
            )
        )
        remaining_demand[:] -= bin_count * pattern
        return pattern, bin_count

    floored_counts = np.floor(bin_counts + 1e-6)
    yield from map(allocate_bins, patterns, floored_counts)
    for index in np.argsort(floored_counts - bin_counts, kind="stable"):
        if bin_counts[index] - floored_counts[index] >= 0.5:
            yield allocate_bins(patterns[index], 1)
    while remaining_demand.any():
        yield allocate_bins(_greedy_pattern(sizes, remaining_demand, capacity), np.inf)


def plan_cuts(
    histogram: Mapping[int, int], capacity: int, tolerance: float = 1e-6
) -> CuttingPlan:
    """Build a plan with exactly one slot for each item in ``histogram``, which maps sizes to counts."""
    if not histogram:
        return CuttingPlan([], 0.0)
    sizes, demand = np.array(sorted(histogram.items()), dtype=np.int64).T
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    patterns, bin_counts, lower_bound = solve_relaxation(
        sizes, demand, capacity, tolerance
    )
    selected_patterns = [
        (
            {
                int(sizes[index]): int(pattern[index])
                for index in np.flatnonzero(pattern)
            },
            bin_count,
        )
        for pattern, bin_count in _round_solution(
            sizes, demand, capacity, patterns, bin_counts
        )
        if bin_count
    ]
    return CuttingPlan(selected_patterns, float(lower_bound))
