"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedmart.llm.tasks import get_worker_resource
from feedmart.llm.words import Words, as_bytes, lengths_to_offsets

# Ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 64 << 20
_SEPARATOR = "~"


@dataclass(frozen=True)
class TokenizerConfig:
    """A serialized tokenizer and its encoding options.

    Attributes:
        definition: The tokenizer's JSON, held in memory so that executors do not need the file.
        end_id: The token id appended to each document.
        by_word: Whether the tokenizer drops whitespace and encodes each word independently. If so, workers
            cache ids per word, which gives the same result several times faster.
        specials_as_text: Whether to treat special token strings in the input as plain text.
    """

    definition: str
    end_id: int
    by_word: bool = False
    specials_as_text: bool = True

    @classmethod
    def load(cls, path: str | Path, end_id: int, **options: bool) -> TokenizerConfig:
        """Load a tokenizer's ``.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, **options)


class WordTokenCache:
    """Caches token ids per word in flat arrays totaling ``limit`` bytes, evicting all entries when full.

    Holds about three times as many words as a dict of the same size and supports vectorized lookups. The hash
    only selects a slot. Keys are still compared, so a collision just causes the word to be re-encoded.
    """

    # Maximum cached word length (longer words rarely recur), and the batch size for encoding cache misses.
    _WORD_BYTES = 256
    _BATCH = 256

    def __init__(self, encode: Callable[[Sequence[bytes]], list[bytes]], limit: int):
        self._encode = encode
        # Offsets in _cuts delimit alternating words and ids. Unused slots point to the first entry, which is empty.
        self._slots = np.zeros(limit // 16, np.int32)
        self._cuts = np.zeros(limit // 20, np.int32)
        self._content = np.empty(
            limit - self._slots.nbytes - self._cuts.nbytes, np.uint8
        )
        self._used = 2

    def ids_of(self, words: Words) -> pa.Array:
        """Return each word's token ids, encoding any cache misses."""
        buffers = [None, pa.py_buffer(self._cuts), pa.py_buffer(self._content)]
        cached = pa.Array.from_buffers(pa.binary(), self._used, buffers)
        keys = words.distinct.cast(pa.binary())
        slots = words.distinct_hashes % len(self._slots)
        entry_indices = self._slots[slots]
        miss_indices = np.flatnonzero(pc.not_equal(cached.take(entry_indices), keys))
        uncached_words = as_bytes(keys.take(miss_indices))
        encoded = list(
            chain.from_iterable(map(self._encode, batched(uncached_words, self._BATCH)))
        )
        values = pa.concat_arrays(
            [cached.take(entry_indices + 1), pa.array(encoded, pa.binary())]
        )
        value_indices = np.arange(len(entry_indices))
        value_indices[miss_indices] = np.arange(len(entry_indices), len(values))
        self._remember(slots[miss_indices], uncached_words, encoded)
        return values.take(value_indices[words.ids])

    def _remember(
        self, slots: np.ndarray, words: list[bytes], ids: list[bytes]
    ) -> None:
        is_cacheable = np.fromiter(map(len, words), np.int64) <= self._WORD_BYTES
        parts = list(
            chain.from_iterable(compress(zip(words, ids, strict=True), is_cacheable))
        )
        offsets = lengths_to_offsets(np.fromiter(map(len, parts), np.int64))
        if not self._has_room(offsets):
            self._slots[:], self._used = 0, 2
        if self._has_room(offsets):
            start_index = self._used
            start_byte = self._cuts[self._used]
            self._used += len(parts)
            self._content[start_byte : start_byte + offsets[-1]] = np.frombuffer(
                b"".join(parts), np.uint8
            )
            self._cuts[start_index : self._used + 1] = start_byte + offsets
            self._slots[slots[is_cacheable]] = np.arange(start_index, self._used, 2)

    def _has_room(self, offsets: np.ndarray) -> bool:
        return self._used + len(offsets) <= len(self._cuts) and self._cuts[
            self._used
        ] + offsets[-1] <= len(self._content)


class Encoder:
    """A tokenizer with a per-word token id cache."""

    def __init__(self, config: TokenizerConfig):
        # Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(config.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = config.specials_as_text
        self._by_word = config.by_word
        self._end = np.array([config.end_id], ID_TYPE).tobytes()
        self._separator = self._ids(_SEPARATOR)
        self._known = WordTokenCache(self._encode_together, _REMEMBERED_BYTES)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text without truncation and append the end-of-document id."""
        if not self._by_word:
            return [self._ids(text).tobytes() + self._end for text in texts.to_pylist()]
        words = Words.of(texts)
        word_ids = self._known.ids_of(words)
        text_ids = pc.binary_join(
            pa.LargeListArray.from_arrays(words.bounds, word_ids), b""
        )
        return [ids + self._end for ids in as_bytes(text_ids)]

    def _encode_together(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode separator-joined words in one call, falling back to one call per word if the separator id is ambiguous."""
        ids = self._ids(b" ".join(words).decode().replace(" ", f" {_SEPARATOR} "))
        separator_indices = (
            np.flatnonzero(ids == self._separator).tolist()
            if len(self._separator) == 1
            else []
        )
        if len(separator_indices) != len(words) - 1:
            return [self._ids(word.decode()).tobytes() for word in words]
        buffer, id_size = ids.tobytes(), ID_TYPE.itemsize
        return [
            buffer[id_size * (start + 1) : id_size * stop]
            for start, stop in pairwise([-1, *separator_indices, len(ids)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def get_encoder(config: TokenizerConfig) -> Encoder:
    """Return the worker's encoder, which is reused across tasks to keep its word cache warm."""
    return get_worker_resource(Encoder, config)
