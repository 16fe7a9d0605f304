"""Bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002) for one shard of items.

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It tries
only undominated completions and prunes branches that waste too much space to beat the incumbent. Best fit
decreasing provides the initial incumbent, so the packing is complete even if the step limit is reached.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

Bin = tuple[int, ...]


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of size 1 to `capacity` into bins. The result is optimal unless `max_steps` is reached."""
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(bins_by_free_space, (size, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = bins_by_free_space.pop(position)
        bins[bin_index].append(size)
        insort(bins_by_free_space, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, including space beside large items that even split items can't fill."""
    sorted_sizes = sorted(sizes)
    waste = small_total = next_small = 0
    for size in reversed(sorted_sizes):
        if 2 * size <= capacity:
            break
        free_space = capacity - size
        while sorted_sizes[next_small] <= free_space:
            small_total = small_total + sorted_sizes[next_small]
            next_small = next_small + 1
        waste = waste + max(free_space - small_total, 0)
        small_total = max(small_total - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """Multiset of unpacked items. Two bitsets, one reversed, support size and pair lookups without a scan."""

    def __init__(self, sizes: Iterable[int], capacity: int):
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.total = self.present = self._mirrored = 0
        self.add(sizes)

    def add(self, sizes: Iterable[int], times: int = 1) -> None:
        for size in sizes:
            was_present = self.counts[size] > 0
            self.counts[size] += times
            self.total += times * size
            if was_present != (self.counts[size] > 0):
                self.present ^= 1 << size
                self._mirrored ^= 1 << self.capacity - size

    def take(self, sizes: Iterable[int]) -> None:
        self.add(sizes, times=-1)

    def largest(self, max_size: int) -> int:
        """Return the largest remaining size up to `max_size`, or 0 if there is none."""
        return max((self.present & (2 << max_size) - 1).bit_length() - 1, 0)

    def pairs(self, total: int, max_size: int) -> Iterator[Bin]:
        """Yield pairs of items up to `max_size` that sum to `total`, most balanced first to conserve small items."""
        half = (total + 1) // 2
        candidate_bits = (
            self.present & self._mirrored >> self.capacity - total & (2 << max_size) - 1
        ) >> half
        while candidate_bits:
            size = half + (candidate_bits & -candidate_bits).bit_length() - 1
            if 2 * size != total or self.counts[size] > 1:
                yield size, total - size
            candidate_bits &= candidate_bits - 1


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.sizes = sizes
        self.capacity = capacity
        self.steps_left = max_steps
        self.stock = _RemainingItems(sizes, capacity)
        self.incumbent = best_fit_decreasing(sizes, capacity)

    def run(self) -> list[Bin]:
        """Search depth first. At the step limit, finish the current branch with best fit decreasing."""
        lower_bound = bin_count_lower_bound(self.sizes, self.capacity)
        stack, bins = [self._completions(0)], []
        while stack and len(self.incumbent) > lower_bound:
            if self.steps_left <= 0:
                remaining = Counter(self.sizes) - Counter(chain.from_iterable(bins))
                return min(
                    self.incumbent,
                    bins + best_fit_decreasing(remaining.elements(), self.capacity),
                    key=len,
                )
            del bins[len(stack) - 1 :]
            next_bin = next(stack[-1], None)
            if next_bin is None:
                stack.pop()
                continue
            bins.append(next_bin)
            if self.stock.total:
                stack.append(self._completions(len(bins)))
            else:
                self.incumbent = list(bins)
        return self.incumbent

    def _completions(self, bins_used: int) -> Iterator[Bin]:
        """Yield candidate bins containing the largest remaining item, least waste first.

        A yielded bin's items stay removed from `self.stock` until the generator resumes.
        """
        largest = self.stock.largest(self.capacity)
        self.stock.take([largest])
        free_space = self.capacity - largest
        remaining = self.stock.total

        def can_improve(fill: int) -> bool:
            return (
                self.steps_left > 0
                and remaining - fill
                <= (len(self.incumbent) - bins_used - 2) * self.capacity
            )

        fill = min(free_space, remaining) if self.stock.largest(free_space) else 0
        while fill >= 0 and can_improve(fill):
            for completion in self._fillings(fill, largest):
                if not can_improve(fill):
                    break
                self.stock.take(completion)
                if not self._is_dominated(completion, free_space - fill):
                    yield largest, *completion
                self.stock.add(completion)
            fill -= 1
        self.stock.add([largest])

    def _fillings(self, total: int, max_size: int) -> Iterator[Bin]:
        """Yield each distinct multiset of items up to `max_size` that sums to `total`, single items and pairs first."""
        self.steps_left -= 1
        if total == 0:
            yield ()
            return
        if total <= max_size and self.stock.counts[total]:
            yield (total,)
        yield from self.stock.pairs(total, max_size)
        size = self.stock.largest(min(max_size, total))
        while size and self.steps_left > 0:
            for copies in range(min(self.stock.counts[size], total // size), 0, -1):
                for smaller_items in self._fillings(total - copies * size, size - 1):
                    if copies + len(smaller_items) > 2:
                        yield (size,) * copies + smaller_items
            size = self.stock.largest(size - 1)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether a remaining item could extend the completion or replace a subset no larger than itself."""
        self.steps_left -= 1
        single_sizes = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (multi_item_sums | single_sizes) << size
            single_sizes |= 1 << size
        replacements = (
            _dilate_bits(multi_item_sums, waste + 1)
            | _dilate_bits(single_sizes | 1, waste) << 1
        )
        return bool(replacements & self.stock.present)


def _dilate_bits(bits: int, width: int) -> int:
    """Expand each set bit into a run of `width` bits starting at its position."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        bits = bits | bits << step
        covered = covered + step
    return bits if width else 0
