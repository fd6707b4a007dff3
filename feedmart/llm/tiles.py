"""Exact integer scoring with floating-point matrix multiplication, and top-k selection per item.

Items are processed in tiles of a few dozen. A tile has few distinct terms, so its weights and the document
impacts for those terms both fit in small dense matrices, which BLAS multiplies at peak CPU throughput.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedmart.llm.words import lengths_to_offsets

# A float64 represents every integer of up to this many bits exactly.
EXACT_BITS = 53


@dataclass(frozen=True)
class Tiling:
    """Maximum items, terms and documents per matrix multiplication. These sizes do not affect the results."""

    items: int = 64
    terms: int = 512
    documents: int = 512


@dataclass(frozen=True)
class CsrMatrix:
    """A sparse CSR matrix of non-negative integers. Row ``i`` holds the entries in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def transposed(self) -> CsrMatrix:
        """Return the transpose of this matrix."""
        order = np.argsort(self.columns)
        bounds = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(
            bounds, self.rows[order], self.values[order], len(self.bounds) - 1
        )

    def take(self, rows: np.ndarray) -> CsrMatrix:
        """Return the submatrix containing the given rows."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        bounds = lengths_to_offsets(lengths)
        entry_indices = np.arange(bounds[-1]) + np.repeat(
            self.bounds[rows] - bounds[:-1], lengths
        )
        return CsrMatrix(
            bounds, self.columns[entry_indices], self.values[entry_indices], self.width
        )

    def dense(self, values: np.ndarray | None = None) -> np.ndarray:
        """Convert to a dense float64 array, optionally using ``values`` in place of the stored values."""
        matrix = np.zeros((len(self.bounds) - 1, self.width))
        matrix[self.rows, self.columns] = self.values if values is None else values
        return matrix


@dataclass(frozen=True)
class ItemTile:
    """Consecutive items starting at index ``first``. Each strip is a block of terms with one weight row per term."""

    first: int
    size: int
    strips: list[tuple[np.ndarray, CsrMatrix]]

    def scores(self, impacts: CsrMatrix) -> np.ndarray:
        """Compute exact item-by-document scores from a term-by-document impact matrix."""
        total = np.zeros((self.size, impacts.width), np.int64)
        for terms, weights in self.strips:
            total += exact_matmul(weights, impacts.take(terms))
        return total


def build_item_tiles(weights: CsrMatrix, tiling: Tiling) -> list[ItemTile]:
    """Split an item-by-term weight matrix into tiles, each restricted to the terms its items use."""
    tiles, n_items = [], len(weights.bounds) - 1
    for start in range(0, n_items, tiling.items):
        tile_weights = weights.take(
            np.arange(start, min(start + tiling.items, n_items))
        )
        terms, columns = np.unique(tile_weights.columns, return_inverse=True)
        by_term = CsrMatrix(
            tile_weights.bounds, columns, tile_weights.values, len(terms)
        ).transposed()
        strips = np.split(
            np.arange(len(terms)), range(tiling.terms, len(terms), tiling.terms)
        )
        tiles.append(
            ItemTile(
                start,
                by_term.width,
                [(terms[strip], by_term.take(strip)) for strip in strips],
            )
        )
    return tiles


def exact_matmul(left: CsrMatrix, right: CsrMatrix) -> np.ndarray:
    """Compute ``left.T @ right`` exactly, as 64-bit integers.

    The left values are split into digits in a base small enough that no dot product reaches 2^53. This avoids
    rounding regardless of the BLAS summation order. Typical weights fit in a single digit.
    """
    column_sum_bound = (len(left.bounds) - 1) * int(right.values.max(initial=0))
    digit_bits = EXACT_BITS - column_sum_bound.bit_length()
    if digit_bits < 1:
        raise OverflowError(
            "The values are too large to be multiplied exactly in tiles of this size"
        )
    right_dense = right.dense()
    product = np.zeros((left.width, right.width), np.int64)
    for shift in range(0, int(left.values.max(initial=0)).bit_length(), digit_bits):
        digits = left.dense((left.values >> shift) & ((1 << digit_bits) - 1))
        product += (digits.T @ right_dense).astype(np.int64) << shift
    return product


class TopKDocuments:
    """Tracks the top ``depth`` documents per item, ordered by descending score, then ascending id with nulls last."""

    def __init__(self, items: int, depth: int):
        self._depth = depth
        self._floors = np.ones(items, np.int64)
        self._entries: list[pa.Table] = []
        self._count = 0

    def offer(self, first_item: int, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Add candidates from a tile's positive scores. Ties at the cutoff are kept until they are broken by id."""
        thresholds = self._floors[first_item : first_item + len(scores)]
        overfull_rows = np.flatnonzero(
            (scores >= thresholds[:, None]).sum(axis=1) > self._depth
        )
        if len(overfull_rows):
            thresholds[overfull_rows] = np.partition(
                scores[overfull_rows], -self._depth, axis=1
            )[:, -self._depth]
        items, docs = np.nonzero(scores >= thresholds[:, None])
        if len(items):
            candidates = {
                "item": first_item + items,
                "doc_id": doc_ids.take(docs),
                "score": scores[items, docs],
            }
            self._entries.append(pa.table(candidates))
            self._count += len(items)
        if self._count > 2 * self._depth * len(self._floors):
            self.settle()

    def settle(self) -> list[pa.RecordBatch]:
        """Prune the candidates to the top k per item and return them as rows of ``item``, ``doc_id`` and ``score``."""
        if not self._entries:
            return []
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables(self._entries).combine_chunks().sort_by(sort_keys)
        items = ranked["item"].to_numpy()
        scores = ranked["score"].to_numpy()
        ranks = np.arange(len(items)) - np.searchsorted(items, items) + 1
        self._floors[items[ranks == self._depth]] = scores[ranks == self._depth]
        top_k = ranked.filter(ranks <= self._depth)
        self._entries, self._count = [top_k], len(top_k)
        return top_k.to_batches()
