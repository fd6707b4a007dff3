"""Tokenize a batch of texts into dictionary-encoded word arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier that mixes hashes well: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order. Words are delimited by ASCII whitespace.

    Attributes:
        distinct: The dictionary of distinct words, so that each is processed only once.
        ids: The index into ``distinct`` of each word occurrence.
        bounds: Word offsets. Text ``i`` spans ``ids[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(pa.array(is_word)).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for out-of-vocabulary words."""
        indices = pc.index_in(
            self.distinct, value_set=vocabulary.cast(self.distinct.type)
        )
        return indices.fill_null(len(vocabulary)).to_numpy()[self.ids]

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct)), np.uint64
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return self.distinct_hashes[self.ids]

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of every word n-gram that lies within a single text."""
        return np.flatnonzero(
            np.arange(len(self.ids)) + ngram_size <= self.bounds[1:][self.owners]
        )

    def gram_hashes(
        self, values: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's text index and a hash of its words' 64-bit ``values``."""
        starts = self.window_starts(ngram_size)
        hashes = np.full(len(starts), ngram_size, np.uint64)
        for offset in range(ngram_size):
            hashes = (
                hashes ^ (hashes >> np.uint64(29)) ^ values[starts + offset]
            ) * _HASH_MULTIPLIER
        return self.owners[starts], hashes


def plain(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replacing each run of anything but letters, marks, digits and whitespace with a space."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " "))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def binary_array_from_buffer(
    data: bytes | np.ndarray | pa.Buffer, byte_offsets: np.ndarray
) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive byte offsets."""
    offsets_buffer = pa.py_buffer(np.ascontiguousarray(byte_offsets, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(byte_offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(data)],
    )


def concat_binary_runs(parts: pa.Array, run_offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of ``large_binary`` values, which are already contiguous in memory."""
    _, offsets_buffer, data = parts.buffers()
    return binary_array_from_buffer(
        data or b"", np.frombuffer(offsets_buffer, np.int64)[parts.offset + run_offsets]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
