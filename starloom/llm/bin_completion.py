"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Best-fit decreasing provides the initial incumbent. The search then fills one bin at a time, starting
with the largest remaining item and trying only undominated completions. It backtracks as soon as the
accumulated waste plus a lower bound on the remaining waste rules out using fewer bins.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, in descending size order, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_bitset = 0
    for size in sorted(sizes, reverse=True):
        if feasible_bits := residual_bitset >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            residual_bitset ^= (not bins_by_residual[residual]) << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_bitset |= 1 << (residual - size)
    return list(map(tuple, bins))


def _iter_subsets(size_counts: dict[int, int], target_sums: range) -> Iterator[Bin]:
    """Yield the sub-multisets of ``size_counts`` that sum to each of ``target_sums`` in turn.

    Sizes must be in ascending order and ``target_sums`` in descending order. Bitsets of the subset sums
    reachable with smaller sizes are used to prune infeasible branches.
    """
    sizes = list(size_counts)
    reachable = [1]
    sum_mask = (2 << target_sums.start) - 1
    for size, count in size_counts.items():
        sums = reachable[-1]
        for _ in range(min(count, target_sums.start // size)):
            sums |= sums << size
        reachable.append(sums & sum_mask)

    def iter_completions(target: int, n_sizes: int) -> Iterator[Bin]:
        if not target:
            yield ()
            return
        for index in reversed(range(n_sizes)):
            if not reachable[index + 1] >> target & 1:
                return
            size = sizes[index]
            for count in range(min(size_counts[size], target // size), 0, -1):
                if reachable[index] >> (target - count * size) & 1:
                    yield from (
                        (size,) * count + rest
                        for rest in iter_completions(target - count * size, index)
                    )

    for target in target_sums:
        yield from iter_completions(target, len(sizes))


def _is_dominated(completion: Bin, waste: int, size_counts: dict[int, int]) -> bool:
    """Check whether an unused item could extend the completion, or replace part of it without increasing waste."""
    used_counts = Counter(completion)
    single_sizes, multi_item_sums = set(), set()
    for size in completion:
        multi_item_sums |= {total + size for total in single_sizes | multi_item_sums}
        single_sizes.add(size)
    swap_ranges = [range(total, total + waste + 1) for total in multi_item_sums | {0}]
    swap_ranges += [range(size + 1, size + waste + 1) for size in single_sizes]
    return any(
        size_counts.get(size, 0) > used_counts[size]
        for sizes in swap_ranges
        for size in sizes
    )


class _BinCompletionSearch:
    """Depth-first branch-and-bound search over the remaining items, tracked as counts per size."""

    def __init__(self, sizes: Sequence[int], capacity: int, patience: int) -> None:
        self._capacity = capacity
        self._patience = patience
        self._steps_left = patience
        self._counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
        self._total = sum(sizes)
        self._small = np.arange((capacity + 1) // 2)

    def _move(self, items: Bin, delta: int) -> None:
        for size in items:
            self._counts[size] += delta
        self._total += delta * sum(items)

    def _bins_needed(self) -> int:
        """Return a lower bound on the number of bins needed for the remaining items.

        The residual capacity of bins with a large item counts as waste unless enough small items can fill it.
        """
        net_waste = self._small * (
            self._counts[self._capacity - self._small] - self._counts[self._small]
        )
        return -(-(self._total + int(net_waste.cumsum().max())) // self._capacity)

    def _bins_around_largest(self) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest remaining item, fullest first."""
        largest = int(np.flatnonzero(self._counts)[-1])
        residual = self._capacity - largest
        candidate_counts = self._counts[: residual + 1] - (
            np.arange(residual + 1) == largest
        )
        if candidate_counts[residual]:
            yield largest, residual
            return
        sizes = np.flatnonzero(candidate_counts)
        size_counts = dict(zip(sizes.tolist(), candidate_counts[sizes].tolist()))
        for completion in _iter_subsets(
            size_counts, range(residual, max(size_counts, default=0) - 1, -1)
        ):
            self._steps_left -= 1
            if self._steps_left <= 0:
                return
            if not _is_dominated(completion, residual - sum(completion), size_counts):
                yield largest, *completion

    def improve(self, incumbent: list[Bin]) -> list[Bin]:
        """Return the best packing found once the lower bound is met or the search tree or step budget is exhausted."""
        lower_bound, max_depth = self._bins_needed(), 0
        path: list[tuple[Bin, int]] = []
        branch = 0
        while len(incumbent) > lower_bound and self._steps_left > 0:
            self._steps_left -= 1
            can_improve = len(path) + self._bins_needed() < len(incumbent)
            if can_improve and not self._total:
                incumbent, self._steps_left = [
                    items for items, _ in path
                ], self._patience
            elif can_improve and (
                items := next(islice(self._bins_around_largest(), branch, None), None)
            ):
                self._move(items, -1)
                path.append((items, branch))
                branch = 0
                if len(path) > max_depth:
                    max_depth, self._steps_left = len(path), self._patience
            elif path:
                items, branch = path.pop()
                self._move(items, +1)
                branch += 1
            else:
                break
        return incumbent


def complete_bins(sizes: Sequence[int], capacity: int, patience: int) -> list[Bin]:
    """Pack items with sizes from 1 to ``capacity``, using no more bins than best-fit decreasing.

    The packing is optimal unless the search stops early, after ``patience`` steps that neither improve the
    incumbent nor reach a new maximum depth. The result depends only on the sizes, not on their order.
    """
    return _BinCompletionSearch(sizes, capacity, patience).improve(
        best_fit_decreasing(sizes, capacity)
    )
