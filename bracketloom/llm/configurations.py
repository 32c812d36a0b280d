"""Bin packing of a length histogram using the configuration linear program, or LP (Gilmore and Gomory, 1961).

A configuration is one way to fill a sequence (a bin). The LP minimizes the total amount of configurations needed
to cover every item. Its size depends only on the capacity, not on the number of items, and large capacities are
discretized into coarser cells to keep it bounded.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bracketloom.llm.ragged import Ragged, lengths_to_offsets

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Maximum number of cells per sequence in the LP. Time and memory are quadratic in the number of cells.
MAX_CELLS = 2048

# Step size per pricing round. Amount updates scale with it and price updates with its inverse, so prices converge first.
_STEP_SIZES = np.geomspace(5, 200, 40)
_UPDATES_PER_PRICING = 60
_DAMPING = 0.8
# Stop once the solution is within this many sequences of its lower bound.
_CONVERGENCE_TOLERANCE = 0.1
# A configuration's initial amount and pruning threshold, as fractions of its maximum possible use.
_ENTERING, _LEAVING = 1e-2, 1e-4


def _rows(configurations: list[Configuration]) -> Ragged:
    """Encode configurations as ragged rows of bundles, each packed as ``length << 32 | copies``."""
    bundles = [
        length << 32 | copies
        for configuration in configurations
        for length, copies in configuration
    ]
    return Ragged(
        np.array(bundles, np.int64), lengths_to_offsets(list(map(len, configurations)))
    )


def _bundles_to_configuration(bundles: np.ndarray) -> Configuration:
    copies: Counter[int] = Counter()
    for bundle in bundles.tolist():
        copies[bundle >> 32] += bundle & 0xFFFFFFFF
    return tuple(sorted(copies.items(), reverse=True))


class Knapsack:
    """Bounded knapsack solver that finds the highest-value configurations within the available item counts.

    Binary splitting groups each length's copies into bundles of 1, 2, 4 and so on, which can sum to any count,
    followed by one single-copy bundle.
    """

    def __init__(self, counts: np.ndarray):
        self._capacity, bundles, single_indices = len(counts) - 1, [], []
        for length in np.flatnonzero(counts).tolist():
            num_extra = min(int(counts[length]), self._capacity // length) - 1
            bundles += [
                (length, min(1 << bit, num_extra + 1 - (1 << bit)))
                for bit in range(num_extra.bit_length())
            ]
            single_indices.append(len(bundles))
            bundles.append((length, 1))
        self._lengths, self._copies = np.array(bundles).T
        self._singles = np.array(single_indices)
        self._companions = [
            bundle for bundle in bundles if 2 * bundle[0] <= self._capacity
        ]

    def best(self, prices: np.ndarray) -> Ragged:
        """Return the highest-value configuration for each choice of longest item, using a single dynamic program."""
        best_values = np.zeros(self._capacity)
        # Row j holds, for each free capacity, the last bundle in the best selection from the first j bundles.
        backpointers = np.full(
            (len(self._companions) + 1, self._capacity),
            -1,
            np.min_scalar_type(-len(self._lengths)),
        )
        for idx, (length, copies) in enumerate(self._companions):
            size = length * copies
            end = self._capacity - length + 1
            candidate_values = best_values[: end - size] + copies * prices[length]
            backpointers[idx + 1] = backpointers[idx]
            np.putmask(
                backpointers[idx + 1, size:end],
                candidate_values > best_values[size:end],
                idx,
            )
            np.maximum(
                best_values[size:end], candidate_values, out=best_values[size:end]
            )

        row_ids, bundles, selected = np.arange(len(self._singles)), self._singles, []
        free_space = np.full(len(row_ids), self._capacity)
        while len(row_ids):
            selected.append(
                [row_ids, self._lengths[bundles] << 32 | self._copies[bundles]]
            )
            free_space = free_space - self._lengths[bundles] * self._copies[bundles]
            bundles = backpointers[
                np.minimum(bundles, len(backpointers) - 1), free_space
            ].astype(np.int64)
            row_ids, free_space, bundles = (
                column[bundles >= 0] for column in (row_ids, free_space, bundles)
            )
        row_ids, encoded_bundles = np.concatenate(selected, axis=1)
        return Ragged(
            encoded_bundles[np.argsort(row_ids, kind="stable")],
            lengths_to_offsets(np.bincount(row_ids)),
        )


class _RestrictedProgram:
    """The restricted master problem: the LP over a subset of the configurations."""

    def __init__(self, configurations: Ragged, counts: np.ndarray):
        self._lengths = configurations.values >> 32
        self._copies = (configurations.values & 0xFFFFFFFF).astype(float)
        self._owners = configurations.row_numbers()
        self._firsts = configurations.offsets[:-1]
        self._counts = counts
        self.most_uses = np.minimum.reduceat(
            counts[self._lengths] / self._copies, self._firsts
        )

    def worth(self, prices: np.ndarray) -> np.ndarray:
        """Return the total value of each configuration's items at the given dual prices."""
        return np.bincount(self._owners, prices[self._lengths] * self._copies)

    def places(self, amounts: np.ndarray) -> np.ndarray:
        """Return the number of items of each length covered by the given configuration amounts."""
        return np.bincount(
            self._lengths, amounts[self._owners] * self._copies, len(self._counts)
        )

    def entering_amounts(self) -> np.ndarray:
        """Return initial amounts that together cover only a small fraction of any length, even a widely shared one."""
        amounts = _ENTERING * self.most_uses
        load_factors = self.places(amounts)[self._lengths] / (
            4 * _ENTERING * self._counts[self._lengths]
        )
        return amounts / np.maximum(np.maximum.reduceat(load_factors, self._firsts), 1)

    def reweigh(
        self, amounts: np.ndarray, prices: np.ndarray, step: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one round of multiplicative updates and return the mean amounts and prices, as the iterates oscillate."""
        lengths = np.flatnonzero(self._counts)
        prices = prices.copy()
        deficit = np.log(self._counts[lengths] / self.places(amounts)[lengths])
        amount_sums = np.zeros_like(amounts)
        price_sums = np.zeros_like(prices)
        for _ in range(_UPDATES_PER_PRICING):
            amounts = amounts * np.exp(np.clip(step * (self.worth(prices) - 1), -1, 1))
            prev_deficit = deficit
            deficit = np.log(self._counts[lengths] / self.places(amounts)[lengths])
            prices[lengths] *= np.exp(
                (_DAMPING * np.clip(deficit, -1, 1) + deficit - prev_deficit) / step
            )
            amount_sums += amounts
            price_sums += prices
        return amount_sums / _UPDATES_PER_PRICING, price_sums / _UPDATES_PER_PRICING


class Relaxation(NamedTuple):
    """Fractional ``amounts`` of configurations, and a lower bound on the number of sequences in any packing."""

    configurations: Ragged
    amounts: np.ndarray
    lower_bound: float


def solve_lp_relaxation(counts: np.ndarray) -> Relaxation:
    """Approximately solve the LP with multiplicative weights, given ``counts[length]`` items of each length.

    Each length has a dual price, measured in sequences, which rises while the length is under-covered and falls
    while it is over-covered. A configuration's amount grows while its value exceeds its cost of one sequence, and
    shrinks otherwise. Between rounds of updates, the knapsack adds the highest-value configurations at the current
    prices (column generation). The prices divided by the maximum value are dual feasible, which gives the lower bound.
    """
    knapsack = Knapsack(counts)
    initial_packing = best_fit_decreasing(counts)
    pool = _rows(list(initial_packing))
    amounts = np.array(list(initial_packing.values()), float)
    prices = np.arange(len(counts)) / (len(counts) - 1)
    lower_bound = 0.0
    for step in _STEP_SIZES:
        candidates = knapsack.best(prices)
        candidate_program = _RestrictedProgram(candidates, counts)
        lower_bound = max(
            lower_bound,
            prices @ counts / candidate_program.worth(prices).max() * (1 - 1e-12),
        )
        pool, inverse = Ragged.stack([pool, candidates], np.int64).distinct()
        amounts = np.append(amounts, candidate_program.entering_amounts())[
            np.unique(inverse, return_index=True)[1]
        ]
        program = _RestrictedProgram(pool, counts)
        amounts, prices = program.reweigh(amounts, prices, step)
        uncovered = np.maximum(counts - program.places(amounts), 0).sum()
        active_indices = np.flatnonzero(amounts > _LEAVING * program.most_uses)
        pool = pool.take(active_indices)
        amounts = amounts[active_indices]
        if amounts.sum() + uncovered < lower_bound + _CONVERGENCE_TOLERANCE:
            break
    return Relaxation(pool, amounts, lower_bound)


def best_fit_decreasing(
    counts: np.ndarray, initial: Counter[Configuration] | None = None
) -> Counter[Configuration]:
    """Add items to a packing, longest first, each into the tightest fit. Identical sequences are updated as a group."""
    capacity = len(counts) - 1
    groups = sorted(
        (capacity - sum(map(math.prod, items)), items, n)
        for items, n in (initial or {}).items()
    )
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(groups, (length,))
            free_space, items, num_sequences = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // copies)
            insort(
                groups,
                (free_space - copies * length, (*items, (length, copies)), num_filled),
            )
            if items and num_filled < num_sequences:
                insort(groups, (free_space, items, num_sequences - num_filled))
            remaining -= num_filled * copies
    packing: Counter[Configuration] = Counter()
    for _, items, num_sequences in groups:
        packing[tuple(sorted(items, reverse=True))] += num_sequences
    return packing


def _round_relaxation(
    relaxation: Relaxation, counts: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Round the LP solution within the available item counts, and return the partial packing and remaining counts.

    Amounts are rounded down. Those below one are rounded up, largest first, until half of the total amount is fixed.
    """
    remaining = counts.copy()
    packing = Counter()
    budget = relaxation.amounts.sum() / 2
    for idx in np.argsort(-relaxation.amounts, kind="stable").tolist():
        amount, configuration = relaxation.amounts[idx], _bundles_to_configuration(
            relaxation.configurations[idx]
        )
        if amount < 1 and budget <= 0:
            break
        if uses := min(
            max(1, int(amount)),
            *(int(remaining[length]) // copies for length, copies in configuration),
        ):
            packing[configuration] += uses
            budget -= uses
            for length, copies in configuration:
                remaining[length] -= uses * copies
    return packing, remaining


class Packing(NamedTuple):
    """The sequence count per configuration, and a lower bound on the number of sequences in any packing."""

    sequences: Counter[Configuration]
    lower_bound: int


def _solve_packing(counts: np.ndarray) -> Packing:
    """Iteratively round the LP solution and re-solve for the remaining items.

    Stops when best-fit decreasing can complete the packing within the LP bound, or no items remain.
    """
    fixed = Counter()
    remaining = counts
    bounds = []
    solutions = []
    while remaining.any() and not (
        solutions and min(map(Counter.total, solutions)) <= bounds[-1]
    ):
        relaxation = solve_lp_relaxation(remaining)
        bounds.append(fixed.total() + math.ceil(relaxation.lower_bound))
        rounded, remaining = _round_relaxation(relaxation, remaining)
        fixed += rounded
        solutions.append(best_fit_decreasing(remaining, fixed))
    return Packing(
        min(solutions, key=Counter.total, default=fixed), bounds[0] if bounds else 0
    )


def _coarsen_histogram(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rebin the histogram by mapping each length to ``sizes[length]``. Sizes below 1 are dropped."""
    coarse_counts = np.zeros(sizes[-1] + 1, np.int64)
    np.add.at(coarse_counts, sizes[sizes > 0], counts[sizes > 0])
    return coarse_counts


def _restore_original_lengths(
    coarse_packing: Counter[Configuration], sizes: np.ndarray, counts: np.ndarray
) -> Counter[Configuration]:
    """Fill the slots of each coarse size with the original lengths that map to it, longest first."""
    remaining = counts.tolist()
    lengths_by_size = defaultdict(list)
    packing = Counter()
    for length in np.flatnonzero(counts).tolist():
        lengths_by_size[sizes[length]].append(length)

    def fill_slots(size: int, num_slots: int) -> Iterator[tuple[int, int]]:
        while num_slots:
            length = lengths_by_size[size][-1]
            if copies := min(num_slots, remaining[length]):
                yield length, copies
            if num_slots := num_slots - copies:
                lengths_by_size[size].pop()

    for slot_groups, num_unfilled in sorted(coarse_packing.items()):
        while num_unfilled:
            configuration = tuple(
                bundle
                for slot_group in slot_groups
                for bundle in fill_slots(*slot_group)
            )
            uses = min(
                num_unfilled,
                *(remaining[length] // copies for length, copies in configuration),
            )
            packing[configuration] += uses
            num_unfilled -= uses
            for length, copies in configuration:
                remaining[length] -= uses * copies
    return packing


def pack_histogram(counts: np.ndarray, max_cells: int = MAX_CELLS) -> Packing:
    """Return a packing with exactly ``counts[length]`` slots per length. The last index of ``counts`` is the capacity.

    A capacity above ``max_cells`` is divided into that many equal cells. The LP then packs whole cells, wasting less
    than one per item, and computes its lower bound from the rounded-down lengths. Falls back to best-fit decreasing
    on the original lengths if that needs fewer sequences, as can happen with very many short items.
    """
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    if capacity <= max_cells:
        return _solve_packing(counts)
    sizes = -(-lengths * max_cells // capacity)
    sequences = _restore_original_lengths(
        _solve_packing(_coarsen_histogram(sizes, counts)).sequences, sizes, counts
    )
    # With lengths rounded strictly down, any feasible configuration leaves a cell free, so one extra cell is safe.
    floored_counts = _coarsen_histogram(
        (lengths * (max_cells + 1) - 1) // capacity, counts
    )
    lp_bound = (
        math.ceil(solve_lp_relaxation(floored_counts).lower_bound)
        if floored_counts.any()
        else 0
    )
    volume_bound = -(-int(lengths @ counts) // capacity)
    return Packing(
        min(sequences, best_fit_decreasing(counts), key=Counter.total),
        max(lp_bound, volume_bound),
    )
