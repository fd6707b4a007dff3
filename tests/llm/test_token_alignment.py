"""Test cross-tokenizer alignment against the underlying tokenizers and a byte-by-byte reference."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedmart.llm import tasks
from feedmart.llm.diagonals import Alignment, run_lengths
from feedmart.llm.queries import token_alignments
from feedmart.llm.tasks import BoundedCache
from feedmart.llm.token_alignment import (
    SIZES_VIEW,
    SPANS_VIEW,
    align_corpus,
    align_tokens,
)
from feedmart.llm.token_bytes import TokenizerPair, Tokens, get_pair_encoder
from tests.builders import collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER_EDGE_CASES = [
    "a\u2581b",
    " ",
    "  a  b ",
    "a \n b\xa0 c\u3000 d",
    "<s> </s><unk><0x41>",
    "1234567 it's",
    "漢字" * 300,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *TOKENIZER_EDGE_CASES,
    *(generate_text(Random(seed), 60) for seed in (1, 1, 2, 3)),
]


def files():
    return [
        Path(os.environ["TOKENIZER_DIR"]) / name
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


@cache
def tokenizers():
    return TokenizerPair.load(*files())


@cache
def plain_tokenizers():
    a_tokenizer = Tokenizer.from_file(str(files()[0]))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=str(files()[1]))


def plain_alignment(text):
    """Return both tokenizers' IDs for the whole text, the aligned groups, and the links (token pairs sharing a byte)."""
    a_tokenizer, b_tokenizer = plain_tokenizers()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        b_tokenizer.id_to_piece(token_id).replace("\u2581", " ") for token_id in b_ids
    ]
    piece_bytes = [
        bytes([int(p[1:-1], 16)]) if b_tokenizer.is_byte(n) else p.encode()
        for n, p in zip(b_ids, pieces, strict=True)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], [], []
    return (
        a_encoding.ids,
        b_ids,
        *reference_alignment(
            list(map(len, a_encoding.tokens)), list(map(len, piece_bytes))
        ),
    )


def reference_alignment(*token_lengths):
    a_ends, b_ends = (
        {end: count for count, end in enumerate(accumulate(lengths), 1)}
        for lengths in token_lengths
    )
    byte_to_token = (
        [token for token, length in enumerate(lengths) for _ in range(length)]
        for lengths in token_lengths
    )
    groups = [(a_ends[end], b_ends[end], end) for end in a_ends if end in b_ends]
    return groups, sorted(set(zip(*byte_to_token, strict=True)))


def reference_corpus_alignment(texts):
    """Return the expected query row for each text and the document frequency of each token pair."""
    alignments = list(map(plain_alignment, texts))
    pairs_by_doc = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for a_ids, b_ids, _, links in alignments
    ]
    doc_counts = Counter(pair for pairs in pairs_by_doc for pair in set(pairs))
    max_counts = Counter()
    rows = []
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (*ids, groups, _), pairs in zip(alignments, pairs_by_doc, strict=True):
        serialized = ";".join(
            "|".join(
                ",".join(map(str, ids[side][start[side] : stop[side]]))
                for side in (0, 1)
            )
            for start, stop in pairwise([(0, 0), *groups])
        )
        support = sum(doc_counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            map(doc_counts.get, pairs)
        )
        digest = serialized and sha256(serialized.encode()).hexdigest()
        rows.append((*map(len, (*ids, groups, pairs)), *support, digest))
    return rows, [
        (*pair, count, count == max_counts[pair[0]])
        for pair, count in sorted(doc_counts.items())
    ]


@given(
    st.lists(st.sampled_from(["a", "b", "ab", "ab", "ab", ""]), max_size=150),
    st.sampled_from([1, 5, 128]),
)
def test_run_skipping_matches_reference_for_any_two_tokenizations(
    boundaries, lane_tokens
):
    ends = [
        np.array(
            [
                end
                for end, boundary in enumerate([*boundaries, "ab"], 1)
                if side in boundary
            ]
        )
        for side in "ab"
    ]
    alignment = Alignment.of(
        *(Tokens(side, side, np.array([0, len(side)])) for side in ends), lane_tokens
    )
    groups, links = reference_alignment(
        *(np.diff(side, prepend=0).tolist() for side in ends)
    )
    assert list(zip(alignment.last_a + 1, alignment.last_b + 1, strict=True)) == [
        group[:2] for group in groups
    ]
    assert list(zip(*alignment.links, strict=True)) == links


def test_run_stops_at_boundary_mismatch_even_if_offsets_realign():
    a_ends = np.arange(2, 200_000, 2)
    b_ends = np.append(1, a_ends)
    b_ends[70_001] += 1
    assert run_lengths(
        a_ends, b_ends, *map(np.array, ([0, 70_001], [1, 1], [len(a_ends), 80_000]))
    ).tolist() == [70_000, 9_999]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("  \n\r\t\x1c\x85\xa0\u2003\u3000\u2581'sa1.;é漢😀", max_size=14)
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    encodings = get_pair_encoder(tokenizers()).encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        actual = [
            tokens.ids[tokens.bounds[i] : tokens.bounds[i + 1]].tolist()
            for tokens in encodings
        ]
        assert actual == list(plain_alignment(text)[:2])


def test_spans_match_reference_and_other_columns_are_preserved(spark):
    docs_df = add_conflicting_columns(documents(spark, TEXTS), "groups", "n_a", "pair")
    aligned_df = align_tokens(docs_df, tokenizers(), SPANS_VIEW + SIZES_VIEW)
    actual = collect_sorted(
        aligned_df,
        "doc_id",
        "a_ids",
        "b_ids",
        "groups",
        "links",
        "n_a = size(a_ids)",
        "pair",
    )
    assert actual == [
        (doc_id, *plain_alignment(text), True, "theirs")
        for doc_id, text in enumerate(TEXTS)
    ]


def test_query_matches_reference_for_edge_case_long_and_duplicate_rows(spark, tmp_path):
    texts = [*TEXTS, LONG_TEXT, LONG_TEXT[:500], LONG_TEXT[:500]]
    doc_ids = [None, *range(len(TEXTS)), 99, 99]
    add_conflicting_columns(documents(spark, texts, doc_ids), "n_best").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *row)
        for doc_id, row in zip(
            doc_ids, reference_corpus_alignment(texts)[0], strict=True
        )
    ]
    assert collect_sorted(token_alignments(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("broadcast_pairs", [0, 40])
def test_join_fallback_matches_reference_when_pairs_exceed_broadcast_limit(
    spark, broadcast_pairs
):
    corpus = align_corpus(
        documents(spark, TEXTS), tokenizers(), broadcast_pairs=broadcast_pairs
    )
    expected_rows, expected_pairs = reference_corpus_alignment(TEXTS)
    assert collect_sorted(corpus.documents) == [
        (doc_id, *row[:-1]) for doc_id, row in enumerate(expected_rows)
    ]
    assert collect_sorted(corpus.pairs) == expected_pairs


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_has_no_pairs(spark, texts):
    corpus = align_corpus(documents(spark, texts), tokenizers())
    assert collect_sorted(corpus.documents) == [
        (doc_id, *[0] * 6) for doc_id in range(len(texts))
    ]
    assert corpus.pairs.isEmpty()


def test_invalid_bytes_are_aligned_as_replacement_characters(spark):
    # The invalid UTF-8 sequence is synthetic test data.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert collect_sorted(align_tokens(invalid_df, tokenizers()), "a_ids", "b_ids") == [
        plain_alignment("a\ufffdb")[:2]
    ]


def test_bounded_cache_stays_within_byte_limit():
    word_cache = BoundedCache(lambda keys: [key * 2 for key in keys], limit=10_000)
    for length in (1, 200, 50_000):
        keys = [b"%d" % i * length for i in range(10)] * 60
        assert word_cache.values_of(keys) == [key * 2 for key in keys]
        assert word_cache.size <= 10_000


def test_worker_resource_is_evicted_after_a_task_does_not_use_it():
    def get_resource():
        return tasks.get_worker_resource(list, "words")

    resource = tasks._init_task_kernel(get_resource)
    assert tasks._init_task_kernel(get_resource) is resource
    tasks._init_task_kernel(lambda: None)
    assert tasks._init_task_kernel(get_resource) is not resource
