"""Balanced partitioning using the multiway differencing method of Karmarkar and Karp (1982)."""

from __future__ import annotations

import heapq
import math
from bisect import insort
from collections.abc import Sequence
from operator import itemgetter

# A part's total load and the indices of its items.
Part = tuple[int, tuple[int, ...]]

_LOAD = itemgetter(0)


def pack_bins(sizes: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack items into bins of at most ``capacity`` and return the item indices of each bin.

    Starts with the lower bound on the number of bins. If any bins overflow, retries with enough
    extra bins (at least one) to hold the total overflow.
    """
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item of size {max(sizes)} fits no window of {capacity}")
    num_bins = max(1, math.ceil(sum(sizes) / capacity))
    while True:
        parts = partition_balanced(sizes, num_bins)
        overflow = sum(load - capacity for load, _ in parts if load > capacity)
        if not overflow:
            return [items for _, items in parts]
        num_bins += math.ceil(overflow / capacity)


def partition_balanced(sizes: Sequence[int], num_parts: int) -> list[Part]:
    """Split items into ``num_parts`` parts of nearly equal load. Empty parts are omitted.

    Each item starts as its own partition. The two partitions with the largest load spread are
    repeatedly merged, pairing the heaviest parts with the lightest, until one partition remains.
    """
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, first = heapq.heappop(heap)
        parts = _merge_partitions(first, heap[0][2], num_parts)
        min_load = parts[0][0] if len(parts) == num_parts else 0
        heapq.heapreplace(heap, (min_load - parts[-1][0], i, parts))
    return heap[0][2] if heap else []


def _merge_partitions(
    first: list[Part], second: list[Part], num_parts: int
) -> list[Part]:
    """Merge two partitions, each given as its non-empty parts sorted by ascending load."""
    shorter, longer = sorted((first, second), key=len)
    # The heaviest parts on each side pair with the other side's empty parts and stay unchanged.
    overlap = max(len(shorter) + len(longer) - num_parts, 0)
    pairs = zip(shorter[:overlap], reversed(longer[:overlap]))
    merged = [(left[0] + right[0], left[1] + right[1]) for left, right in pairs]
    del longer[:overlap]
    for part in merged + shorter[overlap:]:
        insort(longer, part, key=_LOAD)
    return longer
