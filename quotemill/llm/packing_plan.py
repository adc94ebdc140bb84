"""Bin packing over a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Large lengths are rounded up within groups of equal cardinality. A linear programme chooses how often to use each
configuration of the rounded sizes. The resulting slots are filled with actual pieces, and the remainder is packed by
best-fit decreasing. Sequences with identical layouts are processed together, so runtime depends only on the capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_OPTIMALITY_GAP = 1e-4
# The solution is feasible at every iteration, so stopping early only costs a little packing efficiency.
_MAX_PRICINGS = 400


class Run(NamedTuple):
    """A group of `sequences` identical sequences with a `layout` of (length, count) pairs and `free` unused tokens."""

    free: int
    layout: tuple[tuple[int, int], ...]
    sequences: int


def _group_lengths_linearly(
    large_counts: Mapping[int, int], n_groups: int
) -> Counter[int]:
    """Round lengths up to their group's maximum and count pieces per rounded size, merging groups of the same size."""
    cardinality = -(-sum(large_counts.values()) // n_groups)
    demands, remaining = Counter(), 0
    for length, count in sorted(large_counts.items(), reverse=True):
        while count:
            if remaining == 0:
                size, remaining = length, cardinality
            n_assigned = min(count, remaining)
            demands[size] += n_assigned
            count = count - n_assigned
            remaining = remaining - n_assigned
    return demands


def _find_best_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack problem to find the highest-value configuration containing each size."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[residuals] + dual_prices, 0
        )
        best_value[capacities] = candidate_values.max(axis=1, initial=0)
        last_added[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes))
    remaining = capacity - sizes
    while (unfilled := np.flatnonzero(last_added[remaining] >= 0)).size:
        size_indices = last_added[remaining[unfilled]]
        configurations[unfilled, size_indices] += 1
        remaining[unfilled] -= sizes[size_indices]
    return configurations


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a matrix-vector product without multithreaded BLAS, which can hang after a fork."""
    return np.einsum("ij,j", matrix, vector)


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Return configurations and their usage counts, rounded down, using the simplex method with column generation."""
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to prevent cycling, since equal demands cause ties at every pivot.
    solution = _matvec(
        inverse, demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    target_objective = (demands * sizes).sum() / capacity * (1 + _OPTIMALITY_GAP) + 0.5
    for _ in range(_MAX_PRICINGS):
        dual_prices = inverse.sum(axis=0)
        candidates = _find_best_configurations(sizes, dual_prices, capacity)
        if (
            solution.sum() <= target_objective
            or _matvec(candidates, dual_prices).max() <= 1 + _OPTIMALITY_GAP
        ):
            break
        for _ in sizes:
            values = _matvec(candidates, inverse.sum(axis=0))
            if values.max() <= 1 + _OPTIMALITY_GAP:
                break
            entering = candidates[values.argmax()]
            direction = _matvec(inverse, entering)
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            )
            leaving = ratios.argmin()
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            pivot_row = inverse[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            basis[leaving], inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    return zip(basis.astype(int), map(int, solution), strict=True)


def _fill_slots(
    slot_sizes: list[int],
    n_sequences: int,
    unplaced: list[tuple[int, int]],
    capacity: int,
) -> list[Run]:
    """Fill the slots of `n_sequences` sequences, consuming the sorted (length, count) entries of `unplaced` in place.

    Each slot gets the longest piece that leaves enough capacity for the rounded sizes of the later slots, so slack
    from rounding carries forward. That piece is at least as long as any that fits the slot's own size, so the plan
    remains feasible.
    """
    runs, reserved = [Run(capacity, (), n_sequences)], sum(slot_sizes)
    for size in slot_sizes:
        next_runs, reserved = [], reserved - size
        for free, layout, n_unfilled in runs:
            while n_unfilled and (
                n_eligible := bisect_left(unplaced, (free - reserved + 1,))
            ):
                length, count = unplaced.pop(n_eligible - 1)
                n_assigned = min(count, n_unfilled)
                if n_assigned < count:
                    insort(unplaced, (length, count - n_assigned))
                next_runs.append(Run(free - length, (*layout, (length, 1)), n_assigned))
                n_unfilled -= n_assigned
            if n_unfilled:
                next_runs.append(Run(free, layout, n_unfilled))
        runs = next_runs
    return [run for run in runs if run.layout]


def _pack_best_fit(
    runs: list[Run], counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack by best-fit decreasing: put each piece, longest first, in the fullest sequence it fits, or in a new one."""
    runs = sorted(runs)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            best_index = bisect_left(runs, (length,))
            fits_existing = best_index < len(runs)
            run = runs.pop(best_index) if fits_existing else Run(capacity, (), count)
            # A sequence remains the best fit after a piece is added, so add as many pieces as fit.
            n_per_sequence = min(run.free // length, count)
            n_sequences = min(run.sequences, count // n_per_sequence)
            insort(
                runs,
                Run(
                    run.free - n_per_sequence * length,
                    (*run.layout, (length, n_per_sequence)),
                    n_sequences,
                ),
            )
            if fits_existing and n_sequences < run.sequences:
                insort(runs, run._replace(sequences=run.sequences - n_sequences))
            count -= n_sequences * n_per_sequence
    return runs


def plan_sequences(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Run]:
    """Return runs of sequences that contain exactly `counts` pieces of each length from 1 to `capacity`.

    Lengths up to `small_fraction` of the capacity are considered small. Large lengths are rounded to at most
    `n_groups` sizes, except those too long to share a sequence with another large piece, which need no optimization.
    """
    max_small = capacity * small_fraction
    large_counts = {
        length: count
        for length, count in counts.items()
        if max_small < length < capacity - max_small
    }
    runs, unplaced = [], sorted(large_counts.items())
    if rounded_counts := _group_lengths_linearly(large_counts, n_groups):
        sizes, demands = np.array(list(rounded_counts.items())).T
        for configuration, n_sequences in _solve_cutting_stock(
            sizes, demands, capacity
        ):
            runs += _fill_slots(
                np.repeat(sizes, configuration).tolist(),
                n_sequences,
                unplaced,
                capacity,
            )
    return _pack_best_fit(
        runs,
        Counter(counts) - Counter(large_counts) + Counter(dict(unplaced)),
        capacity,
    )
