"""Test WordPiece token counts against naive longest-match tokenization and the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from feedmart.llm.queries import word_piece_counts
from feedmart.llm.token_counts import (
    LongestMatchAutomaton,
    WordPieceVocabulary,
    count_tokens,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    add_conflicting_columns,
)

VOCABULARIES = st.frozensets(st.text("ab#", min_size=1, max_size=5), max_size=14)


@pytest.fixture(scope="module")
def vocabulary():
    return WordPieceVocabulary.load(
        Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    pieces = [
        "[UNK]",
        *vocabulary.initial,
        *(f"##{piece}" for piece in vocabulary.continuing),
    ]
    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(dict.fromkeys(pieces))
    }
    hf_tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    hf_tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return hf_tokenizer


def count_with_tokenizer(tokenizer, text):
    encoding = tokenizer.encode(text or "")
    return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("ab#", min_size=1, max_size=14), min_size=5, max_size=20),
)
def test_automaton_counts_agree_with_naive_longest_match(initial, continuing, words):
    automaton = LongestMatchAutomaton(WordPieceVocabulary(initial, continuing))
    for word in [*words, *(prefix + "".join(sorted(continuing)) for prefix in initial)]:
        remaining, n_pieces = word, 0
        while matches := [
            piece
            for piece in (continuing if n_pieces else initial)
            if remaining.startswith(piece)
        ]:
            remaining, n_pieces = remaining[max(map(len, matches)) :], n_pieces + 1
        assert automaton.count(word) == (0 if remaining else n_pieces)


def test_long_word_with_repeated_late_mismatches_takes_linear_time():
    automaton = LongestMatchAutomaton(
        WordPieceVocabulary.of(["a", "##a", f"##{'a' * 2000}b"])
    )
    assert automaton.count("a" * 500_000) == 500_000


def test_edge_case_counts_match_tokenizers_library(spark, vocabulary, tokenizer):
    texts = [*EDGE_CASE_TEXTS[:-1], "\U00013000 un\U00013000known", LONG_TEXT, "x"]
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, texts), "n_tokens"), vocabulary
    )
    expected = [
        (doc_id, *count_with_tokenizer(tokenizer, text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown")
        == expected
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_sample_corpus_counts_match_tokenizers_library(spark, sample_dir, tokenizer):
    expected = [
        (doc["doc_id"], *count_with_tokenizer(tokenizer, doc["text"]))
        for doc in read_table_rows(sample_dir, "documents")
    ]
    assert collect_sorted(word_piece_counts(spark, sample_dir)) == sorted(expected)


def test_vocabularies_load_from_text_and_tokenizer_files(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n")
    Tokenizer(models.WordPiece({"un": 0, "##do": 1}, unk_token="un")).save(
        str(tmp_path / "pieces.json")
    )
    for name in ("vocab.txt", "pieces.json"):
        counts_df = count_tokens(
            documents(spark, ["UNDO do"]),
            WordPieceVocabulary.load(tmp_path / name),
            lower_case=True,
        )
        assert collect_sorted(counts_df, "n_tokens", "n_unknown") == [(3, 1)]
    with pytest.raises(ValueError, match="continue a word"):
        WordPieceVocabulary.load(
            Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
        )
