"""Bin packing by local search: swap items between underfull bins to reduce the bin count.

A swap is accepted only if it increases the sum of squared bin loads. This concentrates free space
in nearly empty bins and guarantees termination.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

Bin = list[int]
Items = tuple[int, ...]


def pack(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack `sizes` into bins using best-fit decreasing followed by local search."""
    return improve_packing(best_fit_decreasing(sizes, capacity), capacity)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins = []
    residuals = []
    bins_by_residual = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        if not 0 < size <= capacity:
            raise ValueError(
                f"an item of size {size} cannot go into bins of size {capacity}"
            )
        idx = bisect_left(residuals, size)
        if idx == len(residuals):
            residual, target_bin = capacity, []
            bins.append(target_bin)
        else:
            residual = residuals[idx]
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Improve a packing with moves and one-for-one or two-for-one swaps, dropping emptied bins.

    Each pass applies the best swaps for every underfull bin, fullest first. The search stops when
    no swap increases the sum of squared loads, or when the bin count reaches its lower bound.
    """
    bins = [list(items) for items in bins if items]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    changed = True
    while changed and len(bins) > min_bins:
        underfull = sorted((items for items in bins if sum(items) < capacity), key=sum)
        swap_index = _SwapIndex(underfull, capacity)
        changed = sum(
            swap_index.fill_up(bin_idx) for bin_idx in reversed(range(len(underfull)))
        )
        bins = [items for items in bins if items]
    return bins


class _SwapIndex:
    """Swap candidates from underfull bins, indexed by total size to avoid pairwise comparisons.

    For a given item count (one or two) and total size, the least loaded bin is the best partner.
    """

    def __init__(self, bins: list[Bin], capacity: int):
        self.bins, self.capacity = bins, capacity
        self.versions = [0] * len(bins)
        self.offers = defaultdict(list)
        self.lowest_fill = np.full((3, capacity + 1), capacity)
        for bin_idx in range(len(bins)):
            self._offer(bin_idx)

    def fill_up(self, bin_idx: int) -> int:
        """Apply a bin's best swap until no improving swap remains, and return the swap count."""
        n_swaps = 0
        self._withdraw(bin_idx)
        while swap := self._best_exchange(self.bins[bin_idx]):
            outgoing, partner_idx, incoming = swap
            self._withdraw(partner_idx)
            _replace(self.bins[bin_idx], outgoing, incoming)
            _replace(self.bins[partner_idx], incoming, outgoing)
            self._offer(partner_idx)
            n_swaps += 1
        self._offer(bin_idx)
        return n_swaps

    def _best_exchange(self, items: Bin) -> tuple[Items, int, Items] | None:
        load = sum(items)
        if load in (0, self.capacity):
            return None
        deltas = np.arange(1, self.capacity - load + 1)
        best_gain, best_swap = 0, None
        for outgoing in [(), *_swap_candidates(items)]:
            min_size = sum(outgoing) + 1
            max_incoming = 2 if len(outgoing) == 1 else 1
            partner_load = self.lowest_fill[
                1 : max_incoming + 1, min_size : min_size + len(deltas)
            ]
            gains = deltas * (load + deltas - partner_load)
            row, column = divmod(int(gains.argmax()), len(deltas))
            if gains[row, column] > best_gain:
                _, partner_idx, _, incoming = self.offers[row + 1, min_size + column][0]
                best_gain = gains[row, column]
                best_swap = (outgoing, partner_idx, incoming)
        return best_swap

    def _offer(self, bin_idx: int) -> None:
        load = sum(self.bins[bin_idx])
        for items in (
            _swap_candidates(self.bins[bin_idx]) if load < self.capacity else ()
        ):
            key = len(items), sum(items)
            heapq.heappush(
                self.offers[key], (load, bin_idx, self.versions[bin_idx], items)
            )
            self.lowest_fill[key] = self.offers[key][0][0]

    def _withdraw(self, bin_idx: int) -> None:
        self.versions[bin_idx] += 1
        for items in _swap_candidates(self.bins[bin_idx]):
            key = len(items), sum(items)
            heap = self.offers[key]
            while heap and heap[0][2] != self.versions[heap[0][1]]:
                heapq.heappop(heap)
            self.lowest_fill[key] = heap[0][0] if heap else self.capacity


def _swap_candidates(items: Bin) -> list[Items]:
    """Return the distinct combinations of one or two items."""
    counts = Counter(items)
    same_size_pairs = [(size, size) for size, count in counts.items() if count > 1]
    return [*combinations(counts, 1), *combinations(counts, 2), *same_size_pairs]


def _replace(items: Bin, old: Items, new: Items) -> None:
    for size in old:
        items.remove(size)
    items.extend(new)
