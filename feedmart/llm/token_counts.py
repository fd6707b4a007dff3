"""Count greedy WordPiece tokens in linear time without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (EMNLP 2021). On a mismatch in the
vocabulary trie, a failure link gives the node to resume from and the number of pieces that greedy
longest-match tokenization would have emitted. This avoids backtracking over the input.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tasks import Kernel, annotate, sanitize_text
from feedmart.llm.words import as_bytes

_WORD_START, _WORD_REST = 0, 1
_WORD_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class WordPieceVocabulary:
    """A vocabulary split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of(cls, pieces: Iterable[str], prefix: str = "##") -> WordPieceVocabulary:
        """Build a vocabulary from pieces, where ``prefix`` marks continuation pieces."""
        pieces = frozenset(pieces)
        continuing = frozenset(
            piece for piece in pieces if piece.startswith(prefix) and piece != prefix
        )
        return cls(
            pieces - continuing,
            frozenset(piece.removeprefix(prefix) for piece in continuing),
        )

    @classmethod
    def load(cls, path: str | Path) -> WordPieceVocabulary:
        """Load a SentencePiece ``.model``, a WordPiece tokenizer ``.json``, or a text file with one piece per line."""
        path = Path(path)
        if path.suffix == ".model":
            return cls._from_sentencepiece(path)
        if path.suffix != ".json":
            return cls.of(path.read_text(encoding="utf-8").split("\n"))
        model = json.loads(path.read_bytes())["model"]
        if not model.get("continuing_subword_prefix"):
            raise ValueError(f"{path} does not mark the pieces that continue a word")
        return cls.of(model["vocab"], model["continuing_subword_prefix"])

    @classmethod
    def _from_sentencepiece(cls, path: Path) -> WordPieceVocabulary:
        """Load a SentencePiece model. Its word-start marker can stand alone, so any character may begin a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        continuing = frozenset(piece for piece in pieces if not piece.startswith("▁"))
        initial = {piece[1:] for piece in pieces - continuing} | {
            piece for piece in continuing if len(piece) == 1
        }
        return cls(frozenset(initial), continuing)


class LongestMatchAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: WordPieceVocabulary):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.initial if piece
        }
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in vocabulary.continuing if piece
        }
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        # Traverse breadth-first, since a node's failure link depends on those of shallower nodes.
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_WORD_REST, 1)
                    if node in terminal_nodes
                    else self._recover(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of longest-match pieces in a word, or 0 if it cannot be tokenized."""
        node, n_pieces = _WORD_START, 0
        for character in word:
            next_node = self._children[node].get(character)
            if next_node is None:
                next_node, n_popped = self._recover(node, character)
                if next_node is None:
                    return 0
                n_pieces += n_popped
            node = next_node
        while node != _WORD_REST:
            n_pieces += self._popped[node]
            if (node := self._failure[node]) is None:
                return 0
        return n_pieces

    def _recover(self, node: int, character: str) -> tuple[int | None, int]:
        """Follow failure links until ``character`` matches. Return the child node and the number of pieces popped."""
        n_popped = 0
        while True:
            n_popped += self._popped[node]
            node = self._failure[node]
            if node is None:
                return None, 0
            if character in self._children[node]:
                return self._children[node][character], n_popped

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node


def count_tokens(
    docs: DataFrame, vocabulary: WordPieceVocabulary, lower_case: bool = False
) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns. Does not shuffle.

    Text is split on Unicode whitespace, and each punctuation mark or ASCII symbol is a separate word.
    A word that cannot be tokenized counts as one unknown token. There is no limit on word or text
    length. Null or empty texts get zero counts, and duplicate rows are counted independently.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(
        LongestMatchAutomaton(vocabulary)
    )

    def make_kernel() -> Kernel:
        count_pieces = lru_cache(_WORD_CACHE_SIZE)(
            lambda word, count=automaton_bc.value.count: count(word.decode())
        )

        def count_batch_tokens(texts: pa.Array) -> list[tuple]:
            piece_counts = (
                list(map(count_pieces, text.split())) for text in as_bytes(texts)
            )
            rows = [
                (len(counts), sum(counts) + counts.count(0), counts.count(0))
                for counts in piece_counts
            ]
            return list(zip(*rows, strict=True))

        return count_batch_tokens

    text = F.lower(sanitize_text()) if lower_case else sanitize_text()
    pretokenized = F.regexp_replace(
        text, r"([\p{P}\p{Punct}])|[\p{IsWhite_Space}&&[^\s]]", " $1 "
    )
    return annotate(
        docs,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        make_kernel,
        pretokenized,
    )
