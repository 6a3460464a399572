"""Bin packing by bin completion, after Korf, "A New Algorithm for Optimal Bin Packing", AAAI 2002.

Best-fit decreasing provides the initial solution. The search then fills one bin at a time around
the largest remaining item, branches on its undominated completions, and prunes a branch once it
wastes too much space to reduce the bin count. Items of equal length are interchangeable, so the
search tracks only lengths. Sets of lengths and of sums are stored as integer bitsets.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

Bins = list[list[int]]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> Bins:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[index]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        target_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(target_bin)
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    In bins with an item over half the capacity, space that the small items cannot fill counts as waste.
    """
    counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    sizes = np.arange((capacity + 1) // 2)
    cumulative_waste = np.cumsum(sizes * (counts[capacity - sizes] - counts[sizes]))
    return -(-(sum(lengths) + int(cumulative_waste.max())) // capacity)


def _iter_set_bits(bits: int, low: int, high: int) -> Iterator[int]:
    """Yield the positions of the set bits from ``low`` to ``high`` inclusive, in ascending order."""
    bits = (bits & (2 << high) - 1) >> low
    while bits:
        lowest_bit = bits & -bits
        yield low + lowest_bit.bit_length() - 1
        bits ^= lowest_bit


class _BinCompletionSearch:
    """Search state: the unpacked items and the remaining step budget."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps = max_steps
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present ^= 1 << length

    def put_back(self, length: int) -> None:
        self.counts[length] += 1
        self.present |= 1 << length

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins containing the largest item, ordered by waste and then item count.

        The items of a yielded bin stay marked as taken while the generator is suspended.
        """
        largest = self.present.bit_length() - 1
        self.take(largest)
        free_space = self.capacity - largest
        min_length = next(_iter_set_bits(self.present, 1, free_space), free_space + 1)
        # sums[n] is a superset of the sums of n items, because it allows an item to be reused.
        sums = [1, self.present]
        for waste in range(min(max_waste, free_space) + 1):
            target_sum = free_space - waste
            for n_items in range(target_sum // min_length + 1):
                self.steps -= 1
                if self.steps < 0:
                    return
                if n_items > len(sums):
                    sums.append(self._one_more(sums[-1], free_space))
                if n_items == len(sums) or sums[n_items] >> target_sum & 1:
                    for subset in self._subsets(target_sum, n_items, largest, sums):
                        if not self._dominated(subset, waste):
                            yield [largest, *subset]
        self.put_back(largest)

    def _one_more(self, sums: int, max_sum: int) -> int:
        next_sums = 0
        for length in _iter_set_bits(self.present, 1, max_sum):
            self.steps -= 1
            next_sums |= sums << length
        return next_sums & (2 << max_sum) - 1

    def _subsets(
        self, target_sum: int, n_items: int, max_length: int, sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield the subsets of ``n_items`` items that add up to ``target_sum``.

        Subsets of similar lengths come first, which saves the small items for later bins.
        """
        if not n_items:
            yield []
            return
        for length in _iter_set_bits(
            self.present, -(-target_sum // n_items), min(max_length, target_sum)
        ):
            self.steps -= 1
            if self.steps < 0:
                return
            if sums[n_items - 1] >> target_sum - length & 1:
                self.take(length)
                for rest in self._subsets(
                    target_sum - length, n_items - 1, length, sums
                ):
                    yield [length, *rest]
                self.put_back(length)

    def _dominated(self, subset: list[int], waste: int) -> bool:
        """Return whether the bin completion is dominated.

        It is dominated if an unpacked item fits in the unused space, in place of one shorter item,
        or in place of several items whose total length is at most its own.
        """
        single_item_sums = multi_item_sums = 0
        for length in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
        dominating_lengths = multi_item_sums
        for gain in range(1, waste + 1):
            dominating_lengths |= (1 | single_item_sums | multi_item_sums) << gain
        self.steps -= waste
        return bool(dominating_lengths & self.present)


def pack_bins(lengths: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack all lengths, each from 1 to ``capacity``, into the fewest bins found within ``max_steps``.

    The result is optimal if the search finishes within the budget, and never worse than best-fit decreasing.
    """
    best = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total = sum(lengths)
    search = _BinCompletionSearch(lengths, capacity, max_steps)
    branches = []
    path = []
    deepest_path = []
    waste = 0
    while len(best) > lower_bound and search.steps > 0:
        max_waste = (len(best) - 1) * capacity - total
        if waste <= max_waste and not search.present:
            best = list(path)
            continue
        if waste <= max_waste and len(branches) == len(path):
            branches.append(search.fillings(max_waste - waste))
        elif len(branches) == len(path):
            waste -= capacity - sum(path.pop())
        if completion := next(branches[-1], None):
            path.append(completion)
            waste += capacity - sum(completion)
            continue
        branches.pop()
        if not branches:
            break
        if len(path) > len(deepest_path):
            deepest_path = list(path)
        waste -= capacity - sum(path.pop())
    if len(best) == lower_bound:
        return best
    partial_packing = max(deepest_path, path, key=len)
    remaining = Counter(lengths) - Counter(
        length for completion in partial_packing for length in completion
    )
    return min(
        best,
        partial_packing + best_fit_decreasing(remaining.elements(), capacity),
        key=len,
    )
