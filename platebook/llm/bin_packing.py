"""Bin packing by dominance reduction, followed by best-fit decreasing on the remaining items.

The reduction follows Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing
Problem" (1990). Among the feasible sets for an item's bin, A dominates B if B can be partitioned
into groups that are each no larger than a distinct item of A. A set that dominates all others is
part of some optimal packing, so its bin can be fixed permanently.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable

Bin = list[int]


def reduce_instance(sizes: Iterable[int], capacity: int) -> tuple[list[Bin], list[int]]:
    """Fix dominant bins of up to three items, and return them with the remaining item sizes.

    Fixing a bin can make another one dominant, so passes repeat until no new bin is fixed.
    """
    free_items = sorted(sizes)
    fixed_bins = []
    prev_fixed_count = -1
    while len(fixed_bins) > prev_fixed_count:
        prev_fixed_count = len(fixed_bins)
        for size in sorted(set(free_items), reverse=True):
            while _take_item(free_items, size):
                partners = _find_dominant_partners(free_items, capacity - size)
                if partners is None:
                    insort(free_items, size)
                    break
                for partner in partners:
                    _take_item(free_items, partner)
                fixed_bins.append([size, *partners])
    return fixed_bins, free_items


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack each item, largest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residuals = []
    for size in sorted(sizes, reverse=True):
        if (idx := bisect_left(residuals, size)) < len(residuals):
            residual = residuals[idx]
            target_bin = bins_by_residual[residuals[idx]].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(target_bin)
    return bins


def _take_item(free_items: list[int], size: int) -> bool:
    idx = bisect_right(free_items, size) - 1
    if found := idx >= 0 and free_items[idx] == size:
        del free_items[idx]
    return found


def _find_dominant_partners(free_items: list[int], residual: int) -> Bin | None:
    """Return a dominant item set for the `residual` capacity, or None if none can be proved."""
    num_fitting = bisect_right(free_items, residual)
    if num_fitting == 0:
        return []
    largest = free_items[num_fitting - 1]
    if (
        largest == residual
        or num_fitting == 1
        or free_items[0] + free_items[1] > residual
    ):
        return [largest]
    if num_fitting > 2 and sum(free_items[:3]) <= residual:
        return None
    # At this point, two more items can fit but three cannot.
    num_pairable = bisect_right(free_items, residual - largest, hi=num_fitting - 1)
    if num_pairable == 0:
        return None if _has_pair_between(free_items, largest, residual) else [largest]
    larger_pair_fits = (
        num_pairable + 1 < num_fitting
        and free_items[num_pairable] + free_items[num_pairable + 1] <= residual
    )
    return None if larger_pair_fits else [largest, free_items[num_pairable - 1]]


def _has_pair_between(
    free_items: list[int], min_exclusive: int, max_inclusive: int
) -> bool:
    left = 0
    while left < len(free_items):
        right = bisect_right(free_items, max_inclusive - free_items[left]) - 1
        if right <= left:
            break
        if free_items[left] + free_items[right] > min_exclusive:
            return True
        left = bisect_right(free_items, free_items[left])
    return False
