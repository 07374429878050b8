"""Solve the cutting-stock problem on a length histogram using column generation.

A *pattern* specifies how many items of each length class are packed into a sequence. The linear
program chooses how often to use each pattern, and a knapsack over its dual prices finds improving
patterns (Gilmore and Gomory, 1961). Problem size depends only on capacity, not on the item count.
"""

from collections.abc import Iterable
from itertools import repeat

import numpy as np

_MIN_GAIN = 1e-6
_OPTIMALITY_RATIO = 1.0005
_MAX_PRICING_ROUNDS = 100


def compute_length_classes(histogram: np.ndarray, max_classes: int) -> np.ndarray:
    """Choose padded lengths by greedily merging the adjacent classes that add the least padding."""
    sizes = np.flatnonzero(histogram)
    counts = histogram[sizes]
    while len(sizes) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return sizes


def find_max_value_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each of the ascending ``sizes``, one per row."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    num_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for budget in range(sizes[0], capacity + 1):
        values = (
            best_values[budget - sizes[: num_feasible[budget]]]
            + prices[: num_feasible[budget]]
        )
        item = values.argmax()
        if values[item] > 0:
            best_values[budget], last_item[budget] = values[item], item
    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active_rows]]
        patterns[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return patterns


def _greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis by packing longest first; each pattern exhausts one size's demand."""
    basis = np.zeros((len(sizes), len(sizes)))
    remaining = demand.copy()
    has_demand = np.ones(len(sizes), bool)
    for pattern in basis:
        free_space = capacity
        while len(feasible := np.flatnonzero(has_demand & (sizes <= free_space))):
            pattern[feasible[-1]], free_space = divmod(free_space, sizes[feasible[-1]])
        used_classes = np.flatnonzero(pattern)
        limiting_class = used_classes[
            np.argmin(remaining[used_classes] / pattern[used_classes])
        ]
        remaining -= remaining[limiting_class] / pattern[limiting_class] * pattern
        has_demand[limiting_class] = False
    return basis


def _column_costs(columns: np.ndarray) -> np.ndarray:
    """Return each column's cost in sequences: 1 for a pattern, 0 for a slot substitution."""
    return (columns.sum(axis=1) > 0).astype(float)


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector on one thread; threading overhead dominates on a busy host."""
    return np.einsum("ij,j->i", matrix, vector)


class _SimplexBasis:
    """Basic columns, one per row, with their primal values (``uses``) and dual ``prices``."""

    def __init__(self, columns: np.ndarray, demand: np.ndarray) -> None:
        self.columns = columns
        self._inverse = np.linalg.inv(columns.T)
        self.uses, self.prices = (
            self.uses_for(demand),
            _column_costs(columns) @ self._inverse,
        )

    def uses_for(self, demand: np.ndarray) -> np.ndarray:
        return np.maximum(self._inverse @ demand, 0)

    def improve(self, candidates: np.ndarray) -> None:
        """Run revised simplex pivots while a column in ``candidates`` improves the objective."""
        costs = _column_costs(candidates)
        for _ in range(len(self.columns)):
            gains = _matvec(candidates, self.prices) - costs
            entering = candidates[gains.argmax()]
            direction = _matvec(self._inverse, entering)
            positive_rows = np.flatnonzero(direction > _MIN_GAIN)
            nonzero_rows = np.flatnonzero(direction)
            if gains.max() <= _MIN_GAIN or not len(positive_rows):
                return
            leaving = positive_rows[
                np.argmin(self.uses[positive_rows] / direction[positive_rows])
            ]
            pivot_row = self._inverse[leaving] / direction[leaving]
            step = self.uses[leaving] / direction[leaving]
            self._inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            self.uses -= step * direction
            self.prices -= gains.max() * pivot_row
            self.columns[leaving], self._inverse[leaving] = entering, pivot_row
            self.uses[leaving] = step


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pattern rows and fractional counts that meet demand with near-minimal sequences.

    An item may use a longer item's slot, which keeps dual prices monotonic and speeds convergence.
    Each pricing round generates one pattern per size, until the solution is provably near-optimal.
    """
    # Perturb the demand to avoid degenerate ties that could make the simplex method cycle.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-4, 2e-4, len(sizes))
    basis = _SimplexBasis(
        _greedy_patterns(sizes, perturbed_demand, capacity), perturbed_demand
    )
    substitution_columns = (np.eye(len(sizes)) - np.eye(len(sizes), k=1))[:-1]
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = find_max_value_patterns(sizes, basis.prices, capacity)
        objective = basis.prices @ perturbed_demand
        dual_bound = objective / _matvec(candidates, basis.prices).max()
        if objective <= _OPTIMALITY_RATIO * max(dual_bound, sizes @ demand / capacity):
            break
        basis.improve(np.vstack([candidates, substitution_columns]))
    is_pattern = _column_costs(basis.columns) > 0
    return (
        basis.columns[is_pattern].astype(np.int64),
        basis.uses_for(demand)[is_pattern],
    )


def _fill_slots(
    slots: Iterable[int], sizes: np.ndarray, remaining: np.ndarray, free_space: int
) -> np.ndarray:
    """Build a pattern by filling the descending slots with the longest remaining items that fit."""
    pattern = np.zeros(len(sizes), np.int64)
    for slot in slots:
        feasible = np.flatnonzero(
            (pattern < remaining) & (sizes <= min(slot, free_space))
        )
        if not len(feasible):
            break
        pattern[feasible[-1]] += 1
        free_space -= sizes[feasible[-1]]
    return pattern


def build_integer_plan(
    sizes: np.ndarray,
    mean_lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    min_fill_ratio: float,
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer counts that never exceed ``demand`` but may leave some unmet.

    The LP solution is rounded down, and the remaining items are packed longest first. A pattern is
    used only if the unpadded ``mean_lengths`` of its classes fill ``min_fill_ratio`` of capacity.
    """
    rounded = [
        (np.repeat(sizes, pattern)[::-1], int(count + _MIN_GAIN))
        for pattern, count in zip(*solve_lp_relaxation(sizes, demand, capacity))
    ]
    plan, remaining = [], demand.copy()
    for slots, target_count in [*rounded, (repeat(capacity), demand.sum())]:
        while target_count:
            pattern = _fill_slots(slots, sizes, remaining, capacity)
            if not pattern.any() or pattern @ mean_lengths < min_fill_ratio * capacity:
                break
            count = int(
                min(
                    target_count, (remaining[pattern > 0] // pattern[pattern > 0]).min()
                )
            )
            plan.append((pattern, count))
            remaining = remaining - count * pattern
            target_count = target_count - count
    return plan
