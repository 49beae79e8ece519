"""Bin packing by bin completion (Korf, 2002), applied to the pieces of a single pool.

The branch-and-bound search fills one bin at a time, starting from the largest remaining item and
trying only undominated completions. Improving on the incumbent limits the total wasted capacity,
so branches that exceed that limit are pruned. Best-fit decreasing provides the initial incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

Bins = list[list[int]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: Bins = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(residuals, (size, 0))
        if idx == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_idx = residuals.pop(idx)
        bins[bin_idx].append(size)
        insort(residuals, (residual - size, bin_idx))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste."""
    sorted_sizes = sorted(sizes)
    n_small = bisect_right(sorted_sizes, capacity // 2)
    prefix_sums = [0, *accumulate(sorted_sizes)]
    total_residual = waste = 0
    for size in reversed(sorted_sizes[n_small:]):
        total_residual += capacity - size
        waste = max(
            waste,
            total_residual - prefix_sums[bisect_right(sorted_sizes, capacity - size)],
        )
    return -(-(prefix_sums[-1] + waste) // capacity)


def pack_by_bin_completion(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack items sized from 1 to `capacity`. The result is optimal unless `max_steps` is reached.

    At the step limit, best-fit decreasing completes the current branch, and the better of that
    packing and the incumbent is returned. Every item is always packed, and the result never uses
    more bins than best-fit decreasing alone.
    """
    best = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    state = _SearchState(sizes, max_steps)
    total_size = sum(sizes)
    path: Bins = []
    branches: list[Iterator[list[int]]] = []
    total_waste = 0
    while len(best) > lower_bound:
        if not state.items:
            best = list(path)
        waste_budget = (len(best) - 1) * capacity - total_size - total_waste
        if len(branches) == len(path):
            branches.append(state.fillings(capacity, waste_budget))
        completion = next(branches[-1], None) if waste_budget >= 0 else None
        if state.steps_left <= 0:
            return min(best, path + best_fit_decreasing(state.items, capacity), key=len)
        if completion is None:
            branches.pop()
            if not path:
                break
            total_waste -= capacity - sum(path[-1])
            state.put_back(path.pop())
        elif capacity - sum(completion) <= waste_budget:
            total_waste += capacity - sum(completion)
            state.take(completion)
            path.append(completion)
    return best


class _SearchState:
    """The unpacked item sizes, in ascending order, and the remaining step budget."""

    def __init__(self, sizes: Sequence[int], max_steps: int):
        self.items = sorted(sizes)
        self.steps_left = max_steps

    def take(self, completion: list[int]) -> None:
        for size in completion:
            del self.items[bisect_left(self.items, size)]

    def put_back(self, completion: list[int]) -> None:
        for size in completion:
            insort(self.items, size)

    def fillings(self, capacity: int, max_waste: int) -> Iterator[list[int]]:
        """Yield undominated completions for the largest item, in widening ranges of waste."""
        largest = self.items[-1]
        residual = capacity - largest
        low = high = 0
        while low <= min(max_waste, residual):
            for subset, waste in self._subsets(residual, low, min(high, max_waste)):
                if not self._is_dominated(subset, waste):
                    yield [largest, *subset]
            low, high = high + 1, 4 * high + 3

    def _subsets(
        self, residual: int, min_waste: int, max_waste: int
    ) -> Iterator[tuple[list[int], int]]:
        """Yield each multiset, excluding the largest item, whose waste is within the bounds."""
        items = self.items
        selected: list[int] = []
        end, is_new = len(items) - 1, True
        while self.steps_left > 0:
            self.steps_left -= 1
            if is_new and min_waste <= residual <= max_waste:
                yield [items[idx] for idx in selected], residual
            end = bisect_right(items, residual - min_waste, 0, end)
            is_new = end > 0 and end * items[end - 1] >= residual - max_waste
            if is_new:
                end -= 1
                selected.append(end)
                residual -= items[end]
            elif selected:
                size = items[selected.pop()]
                residual += size
                end = bisect_left(items, size)
            else:
                return

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check whether an excluded item can be added, or replace items of no greater total size."""
        size_counts = Counter(subset)

        def has_excluded_item(low: int, high: int) -> bool:
            end = len(self.items) - 1
            n_items = bisect_right(self.items, high, 0, end) - bisect_left(
                self.items, low, 0, end
            )
            return n_items > sum(
                count for size, count in size_counts.items() if low <= size <= high
            )

        if any(has_excluded_item(size + 1, size + waste) for size in (0, *size_counts)):
            return True
        subset_sums: set[int] = set()
        for size in subset:
            new_sums = {size + prev_sum for prev_sum in subset_sums}
            self.steps_left -= len(new_sums)
            if any(has_excluded_item(total, total + waste) for total in new_sums):
                return True
            subset_sums |= new_sums | {size}
        return False
