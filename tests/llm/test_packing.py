"""Test bin packing against a brute-force check and verify that token IDs round-trip."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmart.llm import bins, token_ids
from feedmart.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from feedmart.llm.queries import packed_pieces
from feedmart.llm.token_ids import Encoder, WordTokenCache, TokenizerConfig
from feedmart.llm.words import Words
from tests.builders import collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    add_conflicting_columns,
)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def expected_pieces(tokenizer, doc_id, text, capacity):
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    chunks = [
        (start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)
    ]
    return [
        (doc_id, index, start, len(chunk), chunk.tobytes())
        for index, (start, chunk) in enumerate(chunks)
    ]


def assert_tightly_packed(packed_df, capacity):
    """Assert that sequences have no gaps, stay within capacity, and are as few as the token count allows."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *starts, total_length = accumulate((length for _, length in pieces), initial=0)
        assert starts == [offset for offset, _ in pieces] and total_length <= capacity
    assert len(sequences) == -(
        -sum(length for pieces in sequences.values() for _, length in pieces)
        // capacity
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 50), max_size=25))
def test_local_search_stops_only_when_no_swap_increases_sum_of_squared_loads(lengths):
    packing = bins.pack(lengths, 50)
    contents = [[lengths[item] for item in items] for items in packing]
    assert sorted(item for items in packing for item in items) == list(
        range(len(lengths))
    )
    assert all(0 < sum(content) <= 50 for content in contents)
    assert len(packing) <= len(bins.best_fit_decreasing(lengths, 50))
    for target_bin, source_bin in permutations(contents, 2):
        for n_removed, n_added in ((0, 1), (1, 1), (1, 2), (2, 1)):
            swaps = product(
                combinations(target_bin, n_removed), combinations(source_bin, n_added)
            )
            gains = {sum(added) - sum(removed) for removed, added in swaps}
            assert not any(
                gain > 0 and sum(source_bin) < sum(target_bin) + gain <= 50
                for gain in gains
            )


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [([4, 4, 3, 3, 3, 3], 2), ([4, 4, 3, 3, 3, 3] * 30, 60), ([5, 4, 4, 3, 2, 2], 2)],
)
def test_local_search_uses_fewer_bins_than_best_fit_decreasing(lengths, fewest):
    assert (
        len(bins.pack(lengths, 10))
        == fewest
        < len(bins.best_fit_decreasing(lengths, 10))
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        bins.pack([3, length], 10)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_preserve_token_ids_of_edge_case_and_duplicate_rows(
    spark, name, by_word
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    config = TokenizerConfig.load(
        get_tokenizer_path(name), end_id=1, by_word=by_word, specials_as_text=False
    )
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        " a" * 510,
        " a" * 511,
        " a" * 512,
        "twin",
        "twin",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 2), len(texts) - 3, None]
    pieces_df = split_into_pieces(
        add_conflicting_columns(documents(spark, texts, doc_ids), "pieces", "length"),
        config,
        512,
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df, "offset"), 512)

    actual = collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )
    sorted_docs = [
        (doc_ids[-1], texts[-1]),
        *zip(doc_ids[:-1], texts[:-1], strict=True),
    ]
    assert [row[:5] for row in actual] == [
        piece for row in sorted_docs for piece in expected_pieces(tokenizer, *row, 512)
    ]
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert all(
        sequences[sequence_id].startswith(id_bytes, 4 * offset)
        for *_, id_bytes, sequence_id, offset in actual
    )
    assert sum(map(len, sequences.values())) == sum(len(row[4]) for row in actual)
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), config, 512), 512).collect()
        == []
    )


def test_sharded_packing_minimizes_sequences_when_all_rows_share_a_doc_id(spark):
    pieces_df = spark.range(6000).selectExpr(
        "7 AS doc_id", "1 + pmod(hash(id), 40) AS length"
    )
    packed_df = pack_pieces(pieces_df, 128, shard_pieces=150)
    assert collect_sorted(packed_df, "length") == collect_sorted(pieces_df, "length")
    assert_tightly_packed(packed_df, 128)


def test_sample_corpus_packs_into_fewest_sequences(spark, larger_sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for doc in read_table_rows(larger_sample_dir, "documents")
        for piece in expected_pieces(tokenizer, doc["doc_id"], doc["text"], 4096)
    ]
    packed_df = packed_pieces(spark, larger_sample_dir)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert_tightly_packed(packed_df, 4096)


def test_one_megabyte_cache_retains_most_of_12k_words(monkeypatch):
    encoded_words = []
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 1 << 20)
    monkeypatch.setattr(
        Encoder,
        "_encode_together",
        lambda self, words: encoded_words.extend(words) or list(words),
    )
    encoder = Encoder(
        TokenizerConfig.load(
            get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
        )
    )
    texts = pa.array([f"word{i}" for i in range(12_000)])
    assert encoder.encode(texts) == encoder.encode(texts)
    assert 12_000 <= len(encoded_words) < 13_500


@pytest.mark.parametrize("limit", [100, 2_000, 1 << 20])
def test_cache_returns_correct_ids_after_collisions_and_overflows(limit):
    cache = WordTokenCache(lambda words: [word[1:] * 2 for word in words], limit)
    rng = np.random.default_rng(1)
    vocabulary = [*map(str, range(150)), "å😀", "x" * 256, "y" * 5_000]
    for size in [0, *rng.integers(0, 60, 200)]:
        words = [vocabulary[index] for index in rng.integers(0, len(vocabulary), size)]
        actual = cache.ids_of(Words.of(pa.array([" ".join(words)])))
        assert actual.to_pylist() == [word.encode()[1:] * 2 for word in words]
