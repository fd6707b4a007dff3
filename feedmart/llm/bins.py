"""Bin packing for one shard: best-fit decreasing, followed by a local search over item exchanges.

An exchange moves one item, swaps one for one, or swaps two for one in either direction, between two
bins that are not full. It is applied whenever one of them ends up fuller than either was, which increases
the sum of the squared fills. This concentrates free space in the emptiest bins until they can be dropped.

Sets of sizes are stored as integer bitsets, so that two bins can be compared in a few operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import combinations


class SubsetSums:
    """Candidate subsets of a bin's items, keyed by size. Two ``double`` subsets are never swapped for each other."""

    def __init__(
        self, single: dict[int, tuple[int, ...]], double: dict[int, tuple[int, ...]]
    ):
        self.items = double | single
        self.single_sizes = sum(1 << size for size in single)
        self.sizes = sum(1 << size for size in self.items)


class Bin:
    """A bin's items and the subsets of them available for exchange."""

    def __init__(self, items: list[int], lengths: Sequence[int]):
        self.items = items
        self.fill = sum(lengths[item] for item in items)
        self._lengths = lengths

    @cached_property
    def parts(self) -> tuple[SubsetSums, SubsetSums]:
        """Subsets of zero to two items, indexed two ways: by their own size, and by the fill left without them."""
        by_length = defaultdict(list)
        for item in self.items:
            by_length[self._lengths[item]].append(item)
        candidates = [item for group in by_length.values() for item in group[:2]]
        singles = {length: (group[0],) for length, group in by_length.items()} | {0: ()}
        pairs = {
            self._lengths[i] + self._lengths[j]: (i, j)
            for i, j in combinations(candidates, 2)
        }
        by_remainder = (
            {self.fill - size: items for size, items in subsets.items()}
            for subsets in (singles, pairs)
        )
        return SubsetSums(singles, pairs), SubsetSums(*by_remainder)

    def exchanged(self, outgoing: tuple[int, ...], incoming: tuple[int, ...]) -> Bin:
        """Return a new bin with the ``outgoing`` items replaced by the ``incoming`` ones."""
        return Bin(
            [*(item for item in self.items if item not in outgoing), *incoming],
            self._lengths,
        )


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indices into ``lengths``, fullest first. Every length must be from 1 to ``capacity``."""
    if not all(length is not None and 1 <= length <= capacity for length in lengths):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    return improve_packing(best_fit_decreasing(lengths, capacity), lengths, capacity)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins = []
    bins_by_space = defaultdict(list)
    space_mask = 0
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        if fit_mask := space_mask >> lengths[item]:
            free_space = lengths[item] + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(item)
        bins_by_space[free_space - lengths[item]].append(items)
        space_mask |= 1 << (free_space - lengths[item])
    return bins


def improve_packing(
    packing: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Apply exchanges until none improves the packing. Return the non-empty bins, fullest first."""
    bins = [Bin(items, lengths) for items in packing]
    changed = True
    while changed:
        changed = False
        bins = sorted((b for b in bins if b.fill), key=lambda b: -b.fill)
        for idx in range(len(bins)):
            while bins[idx].fill < capacity and _try_exchange(bins, idx, capacity):
                changed = True
    return [b.items for b in bins]


def _try_exchange(bins: list[Bin], idx: int, capacity: int) -> bool:
    """Try one exchange with a later bin that is no fuller, searching from the end. Return whether one was applied.

    Either ``bins[idx]`` receives a larger subset than it gives up, or its subset moves to a larger remainder.
    """
    current = bins[idx]
    free_space = capacity - bins[idx].fill
    for view, own in enumerate(current.parts):
        any_mask = _reachable_sizes(own.single_sizes, free_space)
        single_mask = _reachable_sizes(own.sizes, free_space)
        for other_idx in range(len(bins) - 1, idx, -1):
            other = bins[other_idx]
            candidates = other.parts[view]
            if (
                candidates.sizes & any_mask or candidates.single_sizes & single_mask
            ) and other.fill <= current.fill:
                outgoing, incoming = _find_best_swap(own, candidates, free_space)
                new_bins = current.exchanged(outgoing, incoming), other.exchanged(
                    incoming, outgoing
                )
                bins[other_idx], bins[idx] = sorted(new_bins, key=lambda b: b.fill)
                return True
    return False


def _find_best_swap(
    own: SubsetSums, candidates: SubsetSums, free_space: int
) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return the two subsets whose swap gives the largest gain that fits in ``free_space``."""
    swaps = []
    for size, subset in own.items.items():
        sizes = (
            candidates.sizes
            if own.single_sizes >> size & 1
            else candidates.single_sizes
        )
        if (
            largest := (sizes & ((2 << (size + free_space)) - 1)).bit_length() - 1
        ) > size:
            swaps.append((largest - size, subset, candidates.items[largest]))
    return max(swaps)[1:]


def _reachable_sizes(sizes: int, free_space: int) -> int:
    """Return the bitset of sizes that exceed one of ``sizes`` by 1 to ``free_space``."""
    result, covered = sizes << 1, 1
    while covered < free_space:
        step = min(covered, free_space - covered)
        result |= result << step
        covered += step
    return result
