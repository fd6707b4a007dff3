"""Encode texts with two tokenizers and track each token's byte span."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from feedmart.llm.tasks import BoundedCache, get_worker_resource
from feedmart.llm.words import (
    as_bytes,
    binary_array_from_buffer,
    concat_binary_runs,
    lengths_to_offsets,
)

# SentencePiece's space marker.
_METASPACE = "\u2581"

# Characters that either tokenizer may treat as whitespace, and a lookup table of their final UTF-8 bytes.
_WHITESPACE_CHARS = (
    "".join(filter(str.isspace, map(chr, range(0x3001)))) + "\u180e" + _METASPACE
)
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256), [char.encode()[-1] for char in _WHITESPACE_CHARS]
)

_REMEMBERED_BYTES = 120 << 20


@dataclass(frozen=True)
class TokenizerPair:
    """Two serialized tokenizers, held in memory so that executors do not need the files.

    Attributes:
        byte_level: Tokenizer A, a byte-level tokenizer from the ``tokenizers`` library.
        pieces: Tokenizer B, a ``sentencepiece`` model that prepends a space to the text.
    """

    byte_level: str
    pieces: bytes

    @classmethod
    def load(
        cls, byte_level_path: str | Path, sentencepiece_path: str | Path
    ) -> TokenizerPair:
        """Load tokenizer A from a ``.json`` file and tokenizer B from a ``.model`` file."""
        return cls(
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's output for a batch of texts, stored as flat arrays.

    Attributes:
        ids: Each token's id.
        ends: Each token's end byte offset, cumulative across all texts that have tokens.
        bounds: Token offsets. Text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class PairEncoder:
    """Encodes with both tokenizers, caching per word if neither merges a word with the following space."""

    def __init__(self, pair: TokenizerPair):
        # Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(pair.byte_level)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pair.pieces)

        a_bytes = _byte_level_token_bytes(self._a)
        b_bytes = _sentencepiece_token_bytes(self._b)
        self._first_b = len(a_bytes)
        self._spellings = pa.array(a_bytes + b_bytes, pa.large_binary())
        self._by_word = _splits_before_spaces(self._a) and not any(
            b" " in piece.lstrip(b" ") for piece in b_bytes
        )
        self._known = BoundedCache(self._encode_words, _REMEMBERED_BYTES)

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode each space-prefixed text with A and B. Texts that are empty or fail either round trip get no tokens."""
        prefixed_texts = [b" " + text if text else b"" for text in as_bytes(texts)]
        words, word_offsets = self._cut(prefixed_texts)
        encoded = pa.array(
            self._known.values_of(as_bytes(words.dictionary)), pa.large_binary()
        ).take(words.indices)
        combined_ids = np.frombuffer(
            b"".join(as_bytes(concat_binary_runs(encoded, word_offsets))), np.int32
        )
        text_offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy())[word_offsets]
            // combined_ids.itemsize
        )

        encodings, is_lossless = [], np.ones(len(texts), bool)
        for indices in map(
            np.flatnonzero,
            (combined_ids < self._first_b, combined_ids >= self._first_b),
        ):
            ids, offsets = combined_ids[indices], np.searchsorted(indices, text_offsets)
            token_bytes = self._spellings.take(ids)
            is_lossless &= np.fromiter(
                map(
                    bytes.__eq__,
                    as_bytes(concat_binary_runs(token_bytes, offsets)),
                    prefixed_texts,
                ),
                bool,
            )
            encodings.append(
                (ids, pc.binary_length(token_bytes).to_numpy(), np.diff(offsets))
            )

        def select_lossless_tokens(
            ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray, id_offset: int
        ) -> Tokens:
            selector = (
                slice(None) if is_lossless.all() else np.repeat(is_lossless, counts)
            )
            return Tokens(
                ids[selector] - id_offset,
                np.cumsum(lengths[selector]),
                lengths_to_offsets(counts * is_lossless),
            )

        return select_lossless_tokens(*encodings[0], 0), select_lossless_tokens(
            *encodings[1], self._first_b
        )

    def _cut(
        self, prefixed_texts: list[bytes]
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words, keeping leading whitespace. Return the words and per-text word offsets."""
        buffer = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_starts = lengths_to_offsets(
            np.fromiter(map(len, prefixed_texts), np.int64)
        )
        is_boundary = np.zeros(len(buffer) + 1, bool)
        if self._by_word:
            space_indices = np.flatnonzero(buffer == ord(" "))
            is_boundary[space_indices] = ~_IS_WHITESPACE_LAST_BYTE[
                buffer[space_indices - 1]
            ]
            # B does not prepend a space to empty input, so a trailing space cannot be a separate word.
            is_boundary[text_starts - 1] = False
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array_from_buffer(
            buffer, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, text_starts)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as packed 32-bit integers: A's ids, then B's ids offset by A's vocabulary size."""
        texts = [word.decode() for word in words]
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)
        id_lists = list(chain.from_iterable(zip(a_ids, b_ids, strict=True)))
        lengths = np.fromiter(map(len, id_lists), np.int64)
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        ids += np.repeat(np.tile(np.int32([0, self._first_b]), len(words)), lengths)
        return as_bytes(
            binary_array_from_buffer(
                ids, lengths_to_offsets(lengths)[::2] * ids.itemsize
            )
        )


def get_pair_encoder(pair: TokenizerPair) -> PairEncoder:
    """Return the worker's encoder, which is reused across tasks to keep its word cache warm."""
    return get_worker_resource(PairEncoder, pair)


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_standard = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    return (
        is_standard
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens)
    )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's raw bytes. The vocabulary maps printable bytes to themselves, the rest to U+0100 onwards in order."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    return [
        (
            token.translate(byte_decoder).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
        for token in (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_METASPACE, " ").encode()
        )
        for token_id, piece in enumerate(
            map(model.id_to_piece, range(model.get_piece_size()))
        )
    ]
