"""Align two tokenizations of the same bytes by galloping along alignment diagonals.

While tokens correspond one to one, A's token ``i`` and B's token ``i + shift`` end at the same byte. Such a
run is skipped by comparing the two arrays of end offsets in windows that double in size. At a mismatch, the
lagging side advances until the offsets match again, which gives one irregular group and the new shift.

A batch of texts is split into lanes at shared token boundaries, and each step is vectorised across all lanes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from feedmart.llm.token_bytes import Tokens

LANE_TOKENS = 128

# A lane ends at the first shared boundary among this many tokens. If there is none, it merges with the next lane.
_END_CANDIDATES = 8


@dataclass(frozen=True)
class Alignment:
    """The token groups and links for a batch of texts. Tokens are identified by their indices in ``a`` and ``b``.

    Attributes:
        a: Tokenizer A's tokens.
        b: Tokenizer B's tokens.
        last_a: The last A token of each group, in order.
        last_b: The last B token of each group. The last tokens of a group are always linked.
        inner_a: The A token of each remaining link, unordered.
        inner_b: The B token paired with each entry of ``inner_a``.
    """

    a: Tokens
    b: Tokens
    last_a: np.ndarray
    last_b: np.ndarray
    inner_a: np.ndarray
    inner_b: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens, lane_tokens: int = LANE_TOKENS) -> Alignment:
        """Align tokens that cover the same bytes. ``lane_tokens`` affects only performance."""
        inner_a, inner_b = _find_inner_links(a.ends, b.ends, lane_tokens)
        a_is_behind = a.ends[inner_a] < b.ends[inner_b]
        last_a = np.delete(np.arange(len(a.ends)), inner_a[a_is_behind])
        last_b = np.delete(np.arange(len(b.ends)), inner_b[~a_is_behind])
        return cls(a, b, last_a, last_b, inner_a, inner_b)

    @cached_property
    def group_bounds(self) -> np.ndarray:
        """Group offsets: text ``i`` has the groups from ``group_bounds[i]`` up to ``group_bounds[i + 1]``."""
        return np.searchsorted(self.last_a, self.a.bounds)

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The A and B tokens of every link, in text order. Links never cross, so each side is sorted independently."""
        sides = ((self.last_a, self.inner_a), (self.last_b, self.inner_b))
        return tuple(np.sort(np.concatenate(side)) for side in sides)

    @cached_property
    def link_bounds(self) -> np.ndarray:
        """Link offsets: text ``i`` has the links from ``link_bounds[i]`` up to ``link_bounds[i + 1]``."""
        return np.searchsorted(self.links[0], self.a.bounds)


def run_lengths(
    a: np.ndarray,
    b: np.ndarray,
    starts: np.ndarray,
    shifts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Count each lane's consecutive matching end offsets at its shift, from its start up to its stop.

    Every offset in a window is compared: two irregular groups can cancel out, so checking only the last is not enough.
    """
    positions = starts.copy()
    active = np.arange(len(starts))
    width = 2
    while len(active):
        window = positions[active] + np.arange(width)[:, None]
        matches = a.take(window, mode="clip") == b.take(
            window + shifts[active], mode="clip"
        )
        next_positions = np.minimum(
            window[0] + np.logical_and.accumulate(matches).sum(axis=0), stops[active]
        )
        positions[active] = next_positions
        active = active[next_positions > window[-1]]
        width = 2 * width
    return positions - starts


def _find_inner_links(
    a: np.ndarray, b: np.ndarray, lane_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of tokens that overlap but have different end offsets."""
    positions, shifts, stops = _split_into_lanes(a, b, lane_tokens)
    links = [(positions[:0], positions[:0])]
    while (positions < stops).any():
        positions = positions + run_lengths(a, b, positions, shifts, stops)
        unfinished = positions < stops
        positions = positions[unfinished]
        shifts = shifts[unfinished]
        stops = stops[unfinished]

        lanes = np.arange(len(positions))
        idx_a = positions.copy()
        idx_b = positions + shifts
        while len(lanes):
            links.append((idx_a, idx_b))
            a_is_behind = a[idx_a] < b[idx_b]
            idx_a = idx_a + a_is_behind
            idx_b = idx_b + ~a_is_behind
            positions[lanes], shifts[lanes] = idx_a + 1, idx_b - idx_a
            misaligned = a[idx_a] != b[idx_b]
            lanes = lanes[misaligned]
            idx_a = idx_a[misaligned]
            idx_b = idx_b[misaligned]
    return tuple(map(np.concatenate, zip(*links, strict=True)))


def _split_into_lanes(
    a: np.ndarray, b: np.ndarray, lane_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lane's start index in A, its initial shift, and its exclusive stop index in A."""
    candidates = np.arange(lane_tokens, len(a) - _END_CANDIDATES, lane_tokens)[
        :, None
    ] + np.arange(_END_CANDIDATES)
    is_shared = b[np.searchsorted(b, a[candidates])] == a[candidates]
    last_indices = np.unique(
        (candidates[:, 0] + is_shared.argmax(axis=1))[is_shared.any(axis=1)]
    )
    shifts = np.searchsorted(b, a[last_indices]) - last_indices
    return (
        np.append(0, last_indices + 1),
        np.append(0, shifts),
        np.append(last_indices + 1, len(a)),
    )
