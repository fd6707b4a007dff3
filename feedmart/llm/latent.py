"""Latent semantic analysis (LSA) of passages, and an index for finding target passages in a corpus.

Texts are split into passages with 50% overlap, each represented as a TF-IDF vector over hashed terms. The latent
space is spanned by the leading right singular vectors of the passage matrix, computed with the randomized subspace
iteration of Halko, Martinsson and Tropp (SIAM Rev., 2011). The matrix includes every passage and is never collected:
each task computes a partial Gram matrix, and these are summed. Feature hashing fixes the size of the Gram matrix
and the latent space, so one space supports any number of targets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmart.llm.tasks import sum_arrays
from feedmart.llm.words import Words, plain, lengths_to_offsets

# A term's hash determines its slot in the passage frequency table, and its dimension and sign in the feature vector.
SLOT_BITS = 20
HASH_DIMENSIONS = 1 << 11

OVERSAMPLING = 10

# The projection preserves common terms fully but rare terms only partly. A steeper IDF weighting compensates.
IDF_POWER = 1.5

# Bucket width for ranking terms by frequency, so that leaked text does not make its own terms look common.
_COUNT_STEP = 32

# Scripts without spaces between words. Each character is treated as a term.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

# Rows are multiplied in batches of about this many elements, to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 18
_HITS_PER_BATCH = 1 << 20

# Row offsets into the packed upper triangle. The Gram matrix is symmetric, so only that triangle is transferred.
_TRIANGLE_ROW_OFFSETS = lengths_to_offsets(np.arange(HASH_DIMENSIONS, 0, -1))

# Each task outputs a full 17 MB triangle, so its input should be larger than that.
_PASSAGES_PER_TASK = 400_000


@dataclass(frozen=True)
class RetrievalConfig:
    """Retrieval settings. With ``index_terms=None`` and ``min_cosine=-2``, every pair sharing a term is a candidate.

    Attributes:
        half_words: The stride between passages, in words. Each passage consists of two halves of this length.
        rank: The number of latent dimensions.
        power_iterations: Extra Gram matrix multiplications to refine the space, beyond the two always performed.
        index_terms: The number of rarest terms to index per target passage, capped at about half of its terms.
        shared_terms: A passage is compared by cosine if it has this many of the indexed terms, or more than half.
        min_cosine: The minimum cosine similarity in the latent space for a passage to be a candidate.
    """

    half_words: int = 16
    rank: int = 192
    power_iterations: int = 0
    index_terms: int | None = 10
    shared_terms: int = 3
    min_cosine: float = 0.3


@dataclass(frozen=True)
class Passages:
    """Overlapping passages from a batch of texts.

    Attributes:
        terms: The 64-bit hash of each distinct word, plus a trailing 0 used to pad a text's last half.
        halves: One row of indices into ``terms`` per half-passage.
        firsts: The row index of each passage's first half. The next row is its second half.
        owners: The index of the text that each passage belongs to.
        bounds: Offsets into ``halves``. Text ``i`` spans rows ``bounds[i]:bounds[i + 1]``, always at least two.
    """

    terms: np.ndarray
    halves: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, half_words: int) -> Passages:
        """Split tokenized texts into passages that cover all their words."""
        n_halves = np.maximum(2, -(-words.counts // half_words))
        offsets = lengths_to_offsets(n_halves)
        padded_ids = np.full(offsets[-1] * half_words, len(words.distinct), np.int32)
        shifts = np.repeat(offsets[:-1] * half_words - words.bounds[:-1], words.counts)
        padded_ids[np.arange(len(shifts)) + shifts] = words.ids
        first_halves = np.delete(np.arange(offsets[-1]), offsets[1:] - 1)
        text_ids = np.repeat(np.arange(len(n_halves)), n_halves - 1)
        term_hashes = np.append(words.distinct_hashes, np.uint64(0))
        return cls(
            term_hashes,
            padded_ids.reshape(-1, half_words),
            first_halves,
            text_ids,
            offsets,
        )

    @cached_property
    def tallies(self) -> tuple[np.ndarray, np.ndarray]:
        """Each passage's sorted indices into ``terms``, and each entry's number of earlier occurrences in its row."""
        term_ids = np.sort(
            np.hstack([self.halves[self.firsts], self.halves[self.firsts + 1]]), axis=1
        )
        positions = np.arange(term_ids.shape[1], dtype=np.int16)
        is_first = np.diff(term_ids, axis=1, prepend=np.int32(-1)) > 0
        return term_ids, positions - np.maximum.accumulate(is_first * positions, axis=1)

    def slot_counts(self) -> np.ndarray:
        """Return the passage frequency of each hash slot, followed by the total number of passages."""
        term_ids, repeats = self.tallies
        passage_freqs = np.bincount(term_ids[repeats == 0], minlength=len(self.terms))[
            :-1
        ]
        counts = np.bincount(
            _slots(self.terms[:-1]), passage_freqs, (1 << SLOT_BITS) + 1
        )
        counts[-1] = len(term_ids)
        return counts

    def times(
        self,
        weights: np.ndarray,
        matrix: np.ndarray,
        rows: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Multiply the selected TF-IDF vectors, built from signed term weights, by a matrix with a row per dimension."""
        term_ids = self.tallies[0][rows]
        dims = _hash_to_dimensions(self.terms)
        entries = self._entries(weights, rows)
        products = np.empty((len(term_ids), 1, matrix.shape[1]), np.float32)
        batch_size = max(1, _CELLS_PER_BATCH // (term_ids.shape[1] * matrix.shape[1]))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(term_ids), batch_size)
        ):
            np.matmul(
                entries[batch, None], matrix[dims[term_ids[batch]]], out=products[batch]
            )
        return products[:, 0]

    def gram(self, weights: np.ndarray) -> np.ndarray:
        """Return the packed upper triangle of ``X.T @ X``, where the rows of X are L2-normalized TF-IDF vectors."""
        term_ids = self.tallies[0]
        norms = np.sqrt(
            np.maximum(np.square(weights)[term_ids].sum(axis=1, keepdims=True), 1e-12)
        )
        entries = (self._entries(weights, slice(None)) / norms).astype(np.float32)
        # Sort each passage's entries by dimension so that an entry times any later one falls in the upper triangle.
        packed = np.sort(
            _hash_to_dimensions(self.terms)[term_ids] << 32 | entries.view(np.uint32),
            axis=1,
        ).T.copy()
        dims = packed >> 32
        entries = packed.astype(np.uint32).view(np.float32)
        triangle = np.zeros(_TRIANGLE_ROW_OFFSETS[-1], np.float32)
        for i in range(len(dims)):
            row_offsets = _TRIANGLE_ROW_OFFSETS[dims[i]] - dims[i]
            for j in range(i + 1, len(dims)):
                np.add.at(triangle, row_offsets + dims[j], entries[i] * entries[j])
        diagonal = _TRIANGLE_ROW_OFFSETS[:-1]
        triangle[diagonal] = 2 * triangle[diagonal] + np.bincount(
            dims.ravel(), np.square(entries).ravel(), HASH_DIMENSIONS
        )
        return triangle

    def _entries(self, weights: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        """Return each word's contribution to its passage vector, using square-root term frequency."""
        term_ids, repeats = (array[rows] for array in self.tallies)
        return (
            weights[term_ids]
            * np.diff(np.sqrt(np.arange(term_ids.shape[1] + 1, dtype=np.float32)))[
                repeats
            ]
        )


@dataclass(frozen=True)
class TermCounts:
    """The passage frequency of each hash slot (``holders``) and the total number of ``passages``."""

    holders: np.ndarray
    passages: float

    def of(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return each term's passage frequency, with a minimum of 1."""
        return np.maximum(self.holders[_slots(term_hashes)], 1)

    def surprise(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return each term's smoothed IDF over passages, ``ln(1 + passages / frequency)``."""
        return np.log1p(self.passages / self.of(term_hashes))

    def weights(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return each term's IDF weight, with a sign taken from its hash. Padding has zero weight."""
        signs = np.where(term_hashes & np.uint64(HASH_DIMENSIONS), -1, 1) * (
            term_hashes > 0
        )
        return (signs * self.surprise(term_hashes) ** IDF_POWER).astype(np.float32)


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: term counts, and singular vectors as the columns of ``basis`` (6 MB in total)."""

    retrieval: RetrievalConfig
    counts: TermCounts
    basis: np.ndarray

    @classmethod
    def fit(cls, texts_df: DataFrame, config: RetrievalConfig) -> LatentSpace:
        """Compute term counts and a truncated SVD over all passages. The ``text`` column must not contain nulls."""
        totals = sum_arrays(
            texts_df,
            lambda batch: build_passages(batch, config).slot_counts(),
            (1 << SLOT_BITS) + 1,
        )
        counts = TermCounts(totals[:-1].astype(np.float32), float(totals[-1]))
        n_partitions = 1 + int(counts.passages) // _PASSAGES_PER_TASK
        _, basis = truncated_svd(
            build_gram_operator(texts_df.coalesce(n_partitions), counts, config), config
        )
        return cls(config, counts, basis.astype(np.float32))

    def directions(
        self, passages: Passages, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return L2-normalized embeddings of the selected passages. Empty passages get a zero vector."""
        vectors = passages.times(self.counts.weights(passages.terms), self.basis, rows)
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )


@dataclass(frozen=True)
class LatentIndex:
    """An inverted index of target passages, called probes, keyed by their rarest terms.

    Similar passages almost always share rare terms, so the index avoids nearly all cosine computations.

    Attributes:
        directions: The normalized embedding of each probe.
        owners: The index of the target that each probe belongs to.
        needed: The minimum number of each probe's indexed terms that a passage must contain.
        least_cosines: The cosine threshold of each probe. Targets of half a passage or less have no threshold,
            because the other words in a matching passage dominate its embedding.
        terms: The indexed term hashes in ascending order, with one entry per (term, probe) pair.
        probes: The probe for each entry in ``terms``.
    """

    space: LatentSpace
    directions: np.ndarray
    owners: np.ndarray
    needed: np.ndarray
    least_cosines: np.ndarray
    terms: np.ndarray
    probes: np.ndarray

    @classmethod
    def of(cls, targets: Words, space: LatentSpace) -> LatentIndex:
        """Index every passage of the targets. Each probe is indexed independently of the others."""
        config = space.retrieval
        passages = Passages.of(targets, space.retrieval.half_words)
        term_ids, repeats = passages.tallies
        probes, columns = np.nonzero(
            (repeats == 0) & (term_ids < len(passages.terms) - 1)
        )
        term_hashes = passages.terms[term_ids[probes, columns]]
        n_distinct = np.bincount(probes, minlength=len(passages.firsts))
        min_shared = np.ones_like(n_distinct)
        if config.index_terms is not None:
            n_indexed = np.minimum(
                np.minimum(np.maximum(-(-n_distinct // 2), 3), n_distinct),
                config.index_terms,
            )
            term_hashes = term_hashes[
                np.lexsort(
                    (term_hashes, space.counts.of(term_hashes) // _COUNT_STEP, probes)
                )
            ]
            is_indexed = (
                np.arange(len(probes)) - lengths_to_offsets(n_distinct)[probes]
                < n_indexed[probes]
            )
            probes = probes[is_indexed]
            term_hashes = term_hashes[is_indexed]
            min_shared = np.minimum(n_indexed // 2 + 1, config.shared_terms)
        min_cosines = np.where(
            targets.counts[passages.owners] > config.half_words,
            config.min_cosine,
            -np.inf,
        )
        order = np.argsort(term_hashes)
        embeddings = space.directions(passages).astype(np.float16)
        return cls(
            space,
            embeddings,
            passages.owners,
            min_shared,
            min_cosines,
            term_hashes[order],
            probes[order],
        )

    def candidates(self, passages: Passages) -> Iterator[list[np.ndarray]]:
        """Yield bounded batches of passage indices, target indices and cosines for pairs that meet the threshold."""
        for rows, probes in self._neighbours(passages):
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            embeddings = self.space.directions(passages, unique_rows)
            batch_size = _CELLS_PER_BATCH // embeddings.shape[1]
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(rows), batch_size)
            ):
                cosines = (
                    embeddings[inverse[batch]] * self.directions[probes[batch]]
                ).sum(axis=1)
                is_candidate = cosines >= self.least_cosines[probes[batch]]
                yield [
                    values[is_candidate]
                    for values in (rows[batch], self.owners[probes[batch]], cosines)
                ]

    def _neighbours(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (passage, probe) pairs that share enough indexed terms."""
        starts, stops = (
            np.searchsorted(self.terms, passages.terms, side)
            for side in ("left", "right")
        )
        term_ids, repeats = passages.tallies
        hits = (stops - starts)[term_ids] * (repeats == 0)
        batch_ids = np.cumsum(hits.sum(axis=1)) // _HITS_PER_BATCH
        for rows in np.split(
            np.arange(len(hits)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            counts = hits[rows].ravel()
            posting_indices = np.arange(counts.sum()) + np.repeat(
                starts[term_ids[rows]].ravel() - lengths_to_offsets(counts)[:-1], counts
            )
            pairs = (
                np.repeat(rows, hits[rows].sum(axis=1)) << 32
                | self.probes[posting_indices]
            )
            pairs, n_shared = np.unique(pairs, return_counts=True)
            pairs = pairs[n_shared >= self.needed[pairs & 0xFFFFFFFF]]
            yield pairs >> 32, pairs & 0xFFFFFFFF


def tokenize_texts(texts: pa.Array) -> Words:
    """Tokenize texts, ignoring case and punctuation. In scripts without spaces, each character is a token."""
    texts = plain(texts)
    # These scripts all need at least three UTF-8 bytes per character, so skip the regex if there are no such characters.
    if np.frombuffer(texts.buffers()[2] or b"", np.uint8).max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    return Words.of(texts)


def build_passages(texts: pa.Array, config: RetrievalConfig) -> Passages:
    """Tokenize texts and split them into passages."""
    return Passages.of(tokenize_texts(texts), config.half_words)


def build_gram_operator(
    texts_df: DataFrame, counts: TermCounts, config: RetrievalConfig
) -> Callable[[np.ndarray], np.ndarray]:
    """Compute the Gram matrix of all passages in one pass and return a function that multiplies it by a matrix."""
    broadcast_counts = texts_df.sparkSession.sparkContext.broadcast(counts)

    def compute_partial_gram(batch: pa.Array) -> np.ndarray:
        passages = build_passages(batch, config)
        return passages.gram(broadcast_counts.value.weights(passages.terms))

    triangle = sum_arrays(
        texts_df, compute_partial_gram, int(_TRIANGLE_ROW_OFFSETS[-1])
    )
    broadcast_counts.destroy()
    gram = np.empty((HASH_DIMENSIONS, HASH_DIMENSIONS))
    for dim, row in enumerate(np.split(triangle, _TRIANGLE_ROW_OFFSETS[1:-1])):
        gram[dim, dim:] = gram[dim:, dim] = row
    return gram.dot


def truncated_svd(
    gram_operator: Callable[[np.ndarray], np.ndarray], config: RetrievalConfig
) -> tuple[np.ndarray, ...]:
    """Return a matrix's leading squared singular values and right singular vectors, given its Gram operator."""
    basis = np.random.default_rng(0).standard_normal(
        (HASH_DIMENSIONS, config.rank + OVERSAMPLING)
    )
    for _ in range(1 + config.power_iterations):
        product = gram_operator(basis)
        # If there are too few passages to span all dimensions, keep the rest random so that no term is lost.
        basis = np.linalg.qr(
            product
            + basis * 1e-4 * (np.linalg.norm(product) or 1) / np.linalg.norm(basis)
        ).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_operator(basis))
    return (
        eigenvalues[::-1][: config.rank],
        basis @ eigenvectors[:, ::-1][:, : config.rank],
    )


def _slots(term_hashes: np.ndarray) -> np.ndarray:
    return (term_hashes >> np.uint64(64 - SLOT_BITS)).astype(np.intp)


def _hash_to_dimensions(term_hashes: np.ndarray) -> np.ndarray:
    return (term_hashes & np.uint64(HASH_DIMENSIONS - 1)).astype(np.intp)
