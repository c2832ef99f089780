"""Bin packing by bin completion (Korf, 2002 and 2003) for the items within a single task.

The branch-and-bound search fills one bin at a time, starting with the largest remaining item and branching
over that bin's undominated completions. A branch is pruned when its unavoidable waste means it cannot beat the
incumbent. Incumbents come from best-fit decreasing, run first on all items and then on a branch's remaining items.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence

import numpy as np

BinContents = Sequence[int]

# Rerun best-fit decreasing on the current branch when the remaining item count falls to this fraction of the last run's.
INCUMBENT_SHRINK = 0.7


class SearchState:
    """Counts of unpacked items by size, and the remaining step budget of the search.

    For each available size, the bitset ``present`` has bit ``size`` set and ``mirrored`` has bit ``capacity - size``.
    """

    def __init__(self, sizes: np.ndarray, capacity: int, steps: int = 0):
        self.capacity, self.steps = capacity, steps
        self.counts = array("q", [0] * (capacity + 1))
        self.pieces = self.total = self.present = self.mirrored = 0
        self._rooms = np.arange((capacity + 1) // 2)
        for size in sizes.tolist():
            self.change(size, 1)

    def change(self, size: int, delta: int) -> None:
        """Add (``delta=1``) or remove (``delta=-1``) an item of the given size."""
        if 0 in (self.counts[size], self.counts[size] + delta):
            self.present ^= 1 << size
            self.mirrored ^= 1 << (self.capacity - size)
        self.counts[size] += delta
        self.pieces += delta
        self.total += delta * size

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count, treating unfillable space beside items over half capacity as waste."""
        counts = np.frombuffer(self.counts, np.int64)
        half = len(self._rooms)
        waste = -int(
            (self._rooms * (counts[:half] - counts[::-1][:half])).cumsum().min()
        )
        return -(-(self.total + waste) // self.capacity)


def solve_bin_packing(
    sizes: np.ndarray, capacity: int, steps: int
) -> list[BinContents]:
    """Pack items of size 1 to ``capacity``, minimising the bin count within a budget of ``steps`` search steps.

    All items are always packed, and the result never uses more bins than best-fit decreasing. The packing is
    optimal if the search finishes before the budget is exhausted.
    """
    state = SearchState(sizes, capacity, steps)
    incumbent, lower_bound = best_fit_decreasing(state), state.fewest_bins()
    path: list[BinContents] = []
    refresh_threshold = state.pieces * INCUMBENT_SHRINK

    def expand_node() -> Iterator[BinContents]:
        return generate_completions(
            state, (len(incumbent) - 1 - len(path)) * capacity - state.total
        )

    stack = [expand_node()]
    while stack and len(incumbent) > lower_bound and state.steps > 0:
        del path[len(stack) - 1 :]
        if (completion := next(stack[-1], None)) is None:
            stack.pop()
            continue
        path.append(completion)
        if len(path) + state.fewest_bins() >= len(incumbent):
            continue
        if state.pieces <= refresh_threshold:
            incumbent = min(incumbent, path + best_fit_decreasing(state), key=len)
            refresh_threshold = state.pieces * INCUMBENT_SHRINK
        if state.pieces:
            stack.append(expand_node())
    return incumbent


def best_fit_decreasing(state: SearchState) -> list[BinContents]:
    """Assign each item, largest first, to the fullest bin with enough residual capacity."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = {}
    residual_mask = 0
    for size in _iter_set_bits_descending(state.present):
        for _ in range(state.counts[size]):
            if feasible_mask := residual_mask >> size:
                residual = size + _lowest_set_bit(feasible_mask)
                target_bin = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual, target_bin = state.capacity, []
                bins.append(target_bin)
            target_bin.append(size)
            bins_by_residual.setdefault(residual - size, []).append(target_bin)
            residual_mask |= 1 << (residual - size)
    return bins


def generate_completions(state: SearchState, most_waste: int) -> Iterator[BinContents]:
    """Yield the undominated completions of the bin containing the largest item, ordered by waste, then item count.

    The items in a completion remain removed from ``state`` until the generator is resumed.
    """
    largest = state.present.bit_length() - 1
    residual = state.capacity - largest
    state.change(largest, -1)
    feasible_mask = state.present & ((2 << residual) - 1)
    # A single item that exactly fills the residual capacity dominates every other completion.
    has_exact_fit = feasible_mask >> residual
    waste_values = (
        [residual] if not feasible_mask else [0] if has_exact_fit else range(residual)
    )
    for waste in waste_values:
        if waste > most_waste:
            break
        target_sum = residual - waste
        max_items = (
            0
            if not feasible_mask
            else 1 if has_exact_fit else target_sum // _lowest_set_bit(feasible_mask)
        )
        for count in range(-(-target_sum // largest), max_items + 1):
            for subset in _iter_subsets_with_sum(state, target_sum, count, 1):
                if not _is_dominated(subset, waste, state.present):
                    yield (largest, *subset)
    state.change(largest, 1)


def _iter_subsets_with_sum(
    state: SearchState, target_sum: int, count: int, min_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield each subset of ``count`` items, none smaller than ``min_size``, that sums to ``target_sum``.

    Each subset is temporarily removed from ``state``. Balanced subsets come first, which saves small items
    for the bins that need them.
    """
    state.steps -= 1
    if count == 0:
        yield ()
        return
    min_size = max(
        min_size, target_sum - (count - 1) * (state.present.bit_length() - 1)
    )
    candidate_mask = (
        (state.present & ((2 << target_sum // count) - 1)) >> min_size << min_size
    )
    if count == 2:
        candidate_mask &= state.mirrored >> (state.capacity - target_sum)
    for smallest in _iter_set_bits_descending(candidate_mask):
        if state.steps <= 0:
            return
        state.change(smallest, -1)
        for rest in _iter_subsets_with_sum(
            state, target_sum - smallest, count - 1, smallest
        ):
            yield (*rest, smallest)
        state.change(smallest, 1)


def _is_dominated(subset: BinContents, waste: int, remaining_mask: int) -> bool:
    """Return whether a remaining item could be added, or replace a smaller item or a group of no greater total size."""
    size_mask = sum_mask = 0
    for size in subset:
        sum_mask |= (sum_mask | size_mask) << size
        size_mask |= 1 << size
    gt_mask = (2 << waste) - 2
    ge_mask = (2 << waste) - 1
    return any(remaining_mask >> size & gt_mask for size in (0, *subset)) or any(
        remaining_mask >> total & ge_mask
        for total in _iter_set_bits_descending(sum_mask)
    )


def _iter_set_bits_descending(bits: int) -> Iterator[int]:
    while bits:
        highest = bits.bit_length() - 1
        yield highest
        bits ^= 1 << highest


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
