"""Bin packing of pieces into sequences, planned from a histogram of lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker (Combinatorica 1981), with the
configuration LP solved by column generation (Gilmore and Gomory, Operations Research 1961).
A histogram has at most ``capacity`` entries and sequences with the same layout are planned as one
run, so neither the runtime nor the plan size grows with the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops at this relative optimality gap, or after this many pricing iterations.
TOLERANCE = 3e-4
MAX_PRICING_ITERATIONS = 300


class SequenceRun(NamedTuple):
    """``count`` sequences, each with the same (length, copies) pairs and ``free`` unused tokens."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, max_groups: int, small_fraction: float
) -> list[SequenceRun]:
    """Plan runs of sequences with exactly one slot for each piece in the histogram."""
    large_counts = {
        n: count
        for n, count in histogram.items()
        if small_fraction * capacity < n < capacity
    }
    # Find the finest grouping with at most max_groups sizes. A dominant length counts as one size.
    cardinalities = range(1, sum(large_counts.values()) + 2)
    finest_index = bisect_left(
        cardinalities,
        True,
        key=lambda n: len(round_up_lengths(large_counts, n)) <= max_groups,
    )
    rounded = round_up_lengths(large_counts, cardinalities[finest_index])
    sizes = np.fromiter(rounded, np.int64)
    demand = np.fromiter(rounded.values(), float)
    layouts = [
        (sizes.repeat(configuration).tolist(), int(count + 1e-6))
        for configuration, count in zip(*solve_configurations(sizes, demand, capacity))
    ]
    runs = _assign_actual_lengths(layouts, large_counts, capacity)
    # The small pieces remain, plus a few large ones left by rounding down the fractional solution.
    remaining = Counter(histogram)
    for run in runs:
        for length, copies in run.contents:
            remaining[length] -= copies * run.count
    return _pack_best_fit(runs, remaining, capacity)


def round_up_lengths(histogram: Mapping[int, int], cardinality: int) -> dict[int, int]:
    """Split the pieces, longest first, into groups of equal ``cardinality``.

    Returns the piece count for each rounded size, largest size first. The size is a group's
    maximum length, and groups with the same size are merged.
    """
    demand, size, open_slots = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        if open_slots:
            demand[size] += min(count, open_slots)
        if count > open_slots:
            size, demand[length] = length, count - open_slots
        open_slots = (open_slots - count) % cardinality
    return demand


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation: meet the demand for ``sizes`` (descending) with the fewest sequences.

    Returns configurations, as rows of copies per size, and their fractional usage counts. Uses the
    revised simplex method, which maintains a feasible solution at every step.
    """
    basis = _Basis(demand)
    # Greedy initial basis: fill longest first, repeat until a size is exhausted, then drop that size.
    available = dict(enumerate(sizes.tolist()))
    while available:
        configuration = np.zeros(len(sizes), np.int64)
        free = capacity
        for index, size in available.items():
            if size <= free:
                configuration[index], free = divmod(free, size)
        del available[basis.enter(configuration)]

    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        if basis.uses.sum() <= lower_bound * (1 + TOLERANCE) + 0.5:
            break
        prices = basis.prices.clip(0)
        candidates = _find_max_value_configurations(sizes, prices, capacity)
        values = np.einsum("ij,j", candidates, prices)
        lower_bound = max(lower_bound, prices @ demand / values.max())
        for candidate in candidates[np.argsort(-values, kind="stable")]:
            if candidate @ basis.prices > 1 + (values.max() - 1) / 4 + 1e-9:
                basis.enter(candidate)
    return basis.configurations, basis.uses


class _Basis:
    """Simplex basis with as many configurations as sizes, whose ``uses`` meet the demand exactly."""

    def __init__(self, demand: np.ndarray):
        self.configurations = np.eye(len(demand), dtype=np.int64)
        self.uses = demand
        self.prices = np.ones(len(demand))
        self._inverse = np.eye(len(demand))

    def enter(self, configuration: np.ndarray) -> int:
        """Pivot a configuration into the basis and return the index of the leaving one."""
        nonzero = np.flatnonzero(configuration)
        direction = np.einsum("ij,j", self._inverse[:, nonzero], configuration[nonzero])
        decreasing = np.flatnonzero(direction > 1e-6)
        leaving = decreasing[
            ((self.uses[decreasing] + 1e-9) / direction[decreasing]).argmin()
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(abs(direction) > 1e-12)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot)
        self.uses = (self.uses - step * direction).clip(0)
        self.prices = self.prices + (1 - direction.sum()) * pivot
        self.configurations[leaving], self.uses[leaving], self._inverse[leaving] = (
            configuration,
            step,
            pivot,
        )
        return leaving


def _find_max_value_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value configuration containing each size (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    # Capacities less than the smallest size apart are independent, so they can be batched.
    stride = min(sizes[-1], 256)
    for start in range(sizes[-1], capacity + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity + 1))
        remaining = capacities[:, None] - sizes
        values = np.where(
            (remaining >= 0) & (prices > 0), best_value[remaining.clip(0)] + prices, 0
        )
        best_value[capacities] = values.max(axis=1)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )
    configurations = np.eye(len(sizes), dtype=np.int64)
    free = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free] >= 0)):
        added_items = last_item[free[active_rows]]
        configurations[active_rows, added_items] += 1
        free[active_rows] -= sizes[added_items]
    return configurations


def _assign_actual_lengths(
    layouts: list[tuple[list[int], int]], histogram: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Assign actual lengths to the rounded slots of each layout, for its count of sequences.

    Each slot takes the longest remaining piece that leaves enough space for the later slots. Slack
    from rounding up therefore carries forward, so the last slot in the sequence can still use it.
    """
    remaining = dict(histogram)
    lengths = sorted(histogram)
    completed_runs = []
    # Process layouts that end in a short slot last, as their gaps are the easiest to fill.
    for slots, count in sorted(
        layouts, key=lambda layout: layout[0][::-1], reverse=True
    ):
        runs, reserved = [SequenceRun(capacity, count, ())], sum(slots)
        for size in slots:
            next_runs, reserved = [], reserved - size
            for free, needed, contents in runs:
                while needed and (
                    num_fitting := bisect_right(lengths, free - reserved)
                ):
                    length = lengths[num_fitting - 1]
                    assigned = min(remaining[length], needed)
                    next_runs.append(
                        SequenceRun(free - length, assigned, (*contents, (length, 1)))
                    )
                    remaining[length], needed = (
                        remaining[length] - assigned,
                        needed - assigned,
                    )
                    if not remaining[length]:
                        del lengths[num_fitting - 1]
                if needed:
                    next_runs.append(SequenceRun(free, needed, contents))
            runs = next_runs
        completed_runs += [run for run in runs if run.contents]
    return completed_runs


def _pack_best_fit(
    runs: list[SequenceRun], histogram: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Pack the pieces using best-fit decreasing, opening a new sequence when none has space."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(runs, (length,))
            run = (
                runs.pop(index)
                if index < len(runs)
                else SequenceRun(capacity, count, ())
            )
            # The chosen sequence stays the best fit until it has no room left.
            copies = min(run.free // length, count)
            num_sequences = min(run.count, count // copies)
            insort(
                runs,
                SequenceRun(
                    run.free - copies * length,
                    num_sequences,
                    (*run.contents, (length, copies)),
                ),
            )
            if run.contents and run.count > num_sequences:
                insort(runs, run._replace(count=run.count - num_sequences))
            count -= num_sequences * copies
    return runs
