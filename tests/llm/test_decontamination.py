"""Tests for benchmark decontamination, comparing latent search with brute force. All items are synthetic."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmart.llm.decontamination import Target, drop_leaks, find_leaks
from feedmart.llm.latent import (
    HASH_DIMENSIONS,
    SLOT_BITS,
    LatentSpace,
    RetrievalConfig,
    TermCounts,
    build_gram_operator,
    tokenize_texts,
    truncated_svd,
)
from feedmart.llm.queries import benchmark_leaks
from feedmart.operators import key_filters
from tests.builders import configured, collect_sorted
from tests.costs import measured
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)

TOKEN_LISTS = st.lists(st.sampled_from("abcd"), min_size=1, max_size=70)


def perturb_text(rng, text, edit_rate):
    """Apply random word substitutions, deletions and insertions at the given rate."""
    templates = [
        rng.choice(["{1}", "", "{0} {1}"]) if rng.random() < edit_rate else "{0}"
        for _ in text.split()
    ]
    return " ".join(
        template.format(word, generate_text(rng, 1))
        for template, word in zip(templates, text.split(), strict=True)
    )


def make_items_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def lcs_length(item, window):
    row = [0] * (len(window) + 1)
    for word in item:
        prev_row, row = row, [0]
        for i, window_word in enumerate(window):
            row.append(
                max(row[-1], prev_row[i + 1], prev_row[i] + (word == window_word))
            )
    return row[-1]


def reference_is_contaminated(item, answer, words):
    """Check whether any window of twice the item's length contains enough of its words in order.

    The threshold is 85%, or 50% (at least 10 words) if the document also contains the answer.
    """
    min_overlap = max(0.5 * len(item), 10) if answer in words else 0.85 * len(item)
    if sum(map(set(words).__contains__, item)) < min_overlap:
        return False
    return any(
        lcs_length(item, words[start : start + 2 * len(item)]) >= min_overlap
        for start in range(len(words))
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TOKEN_LISTS, TOKEN_LISTS)
def test_coverage_matches_longest_common_subsequence_ratio(item, window):
    target = Target(list(map(ord, item)), [], [], {})
    assert target.coverage(map(ord, window)) == lcs_length(item, window) / len(item)


def test_distributed_svd_finds_leading_singular_values(spark):
    rng = Random(1)
    retrieval = RetrievalConfig(half_words=4, rank=12, power_iterations=2)
    counts = TermCounts(np.linspace(10, 40, 1 << SLOT_BITS), passages=100)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(100)]

    def vectorize(passage):
        terms, term_freqs = np.unique(
            tokenize_texts(pa.array([" ".join(passage)])).hashes(), return_counts=True
        )
        vector = np.bincount(
            (terms % HASH_DIMENSIONS).astype(int),
            counts.weights(terms) * term_freqs**0.5,
            HASH_DIMENSIONS,
        )
        return vector / np.linalg.norm(vector)

    tokenized_texts = map(str.split, texts)
    rows = [
        vectorize(words[start : start + 8])
        for words in tokenized_texts
        for start in range(0, max(1, len(words) - 4), 4)
    ]
    exact = np.linalg.svd(rows, full_matrices=False)
    eigenvalues, basis = truncated_svd(
        build_gram_operator(documents(spark, texts).select("text"), counts, retrieval),
        retrieval,
    )
    assert eigenvalues[:4] == pytest.approx(exact.S[:4] ** 2, rel=0.01)
    assert abs(basis[:, 0] @ exact.Vh[0]) == pytest.approx(1, abs=1e-3)


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    retrieval = RetrievalConfig(half_words=1, rank=4, power_iterations=2)
    copies = {
        "red green": 70_000,
        "green blue": 40_000,
        "blue grey": 9_000,
        "grey pink": 1_000,
    }
    docs = documents(
        spark, [text for text, count in copies.items() for _ in range(count)]
    )
    space = LatentSpace.fit(docs.select("text"), retrieval)

    def vectorize(text):
        terms = tokenize_texts(pa.array([text])).hashes()
        vector = np.bincount(
            (terms % HASH_DIMENSIONS).astype(int),
            space.counts.weights(terms),
            HASH_DIMENSIONS,
        )
        return vector / np.linalg.norm(vector) * copies[text] ** 0.5

    exact = np.linalg.svd(list(map(vectorize, copies)), full_matrices=False)
    assert np.abs(exact.Vh @ space.basis) == pytest.approx(np.eye(4), abs=1e-3)


def test_search_has_high_recall_against_brute_force_regardless_of_block_size(spark):
    rng = Random(2)
    items = [
        (n, generate_text(rng, rng.randint(15, 60)), f"answer{n}") for n in range(2_400)
    ]
    texts = [
        f"{generate_text(rng, 3 + n % 17)} {perturb_text(rng, text, n % 5 / 10)} {answer} {generate_text(rng, 20)}"
        for n, text, answer in items[:200]
    ]
    texts += [generate_text(rng, 100) for _ in range(50)]
    tokenized_items = [(n, text.split(), answer) for n, text, answer in items]
    expected = {
        (doc_id, n)
        for doc_id, words in enumerate(map(str.split, texts))
        for n, item, answer in tokenized_items
        if reference_is_contaminated(item, answer, words)
    }

    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id int, text string, answer string")
    single_block, multi_block = (
        collect_sorted(find_leaks(docs, benchmark, block_bytes=size))
        for size in (10**6, 250_000)
    )
    assert single_block == multi_block
    assert {row[:2] for row in single_block} <= {(n, n) for n in range(200)}
    assert (
        len(expected & {row[:2] for row in single_block}) >= 0.97 * len(expected) >= 185
    )


@pytest.mark.parametrize(
    "retrieval",
    [RetrievalConfig(), RetrievalConfig(index_terms=None, min_cosine=-2)],
    ids=["index", "exact"],
)
def test_detects_copies_excerpts_and_paraphrases_at_any_offset_among_edge_cases(
    spark, retrieval
):
    rng = Random(3)
    items = [
        generate_text(rng, 40),
        generate_text(rng, 12),
        generate_text(rng, 200),
        "Two words",
        None,
        "",
    ]
    leaks = [
        f"{LONG_TEXT} {items[0]}",
        f"{generate_text(rng, 57)} {items[1].upper().replace(' ', '!! ')}. {generate_text(rng, 30)}",
        f"{generate_text(rng, 9)} {' '.join(items[2].split()[45:105])}",
        " ".join(
            word if i % 3 else generate_text(rng, 2)
            for i, word in enumerate(items[0].split())
        ),
    ]
    texts = [
        *leaks,
        *EDGE_CASE_TEXTS,
        " ".join(rng.sample(items[0].split(), 40)),
        LONG_TEXT,
    ]
    docs = add_conflicting_columns(documents(spark, texts), "item_id", "found", "rank")
    actual = find_leaks(
        docs.union(docs.limit(1)), make_items_df(spark, items), retrieval
    )
    expected = [(0, 0, "copy"), (1, 1, "copy"), (2, 2, "copy"), (3, 0, "paraphrase")]
    assert collect_sorted(actual, "doc_id", "item_id", "kind") == [
        *expected,
        (texts.index("Two words"), 3, "copy"),
    ]


def test_detects_short_items_and_unspaced_scripts(spark):
    rng = Random(6)

    def generate_cjk_text(length):
        return "".join(chr(0x4E00 + rng.randrange(2_000)) for _ in range(length))

    items = [
        *(generate_text(rng, 4 + n % 5) for n in range(300)),
        generate_cjk_text(4),
        generate_cjk_text(45),
    ]
    texts = [
        f"{generate_text(rng, 30 + n % 16)} {item} {generate_text(rng, 30)}"
        for n, item in enumerate(items[:300])
    ]
    texts += [
        generate_cjk_text(50) + item + generate_cjk_text(50) for item in items[300:]
    ]
    items.append("which quokka first crossed the nullarbor by unicycle unaided")
    texts.append("A quokka first crossed the whole Nullarbor on its unicycle, unaided.")
    kind_by_pair = dict(
        collect_sorted(
            find_leaks(documents(spark, texts), make_items_df(spark, items)),
            "(doc_id, item_id)",
            "kind",
        )
    )
    assert [kind_by_pair.get((n, n)) for n in range(len(items))] == ["copy"] * 302 + [
        "paraphrase"
    ]


def test_ties_resolve_to_first_match_and_null_item_ids_are_grouped(spark):
    items = [generate_text(Random(seed), 32) for seed in (7, 8)]
    benchmark = spark.createDataFrame(
        [(None, item) for item in items], "item_id bigint, text string"
    )
    docs = documents(spark, [f"{'so ' * 16}{items[0]} {items[1]} {items[0]}"])
    assert collect_sorted(
        find_leaks(docs, benchmark), "item_id", "coverage", "first_word"
    ) == [(None, 1.0, 16)]


def test_shuffles_only_contaminated_rows_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filters, "BROADCAST_BYTES", 0)
    texts = [generate_text(Random(seed), 30) for seed in range(1_000)]
    clean_df = drop_leaks(documents(spark, texts), make_items_df(spark, texts[:10]))
    with configured(spark, autoBroadcastJoinThreshold=-1), measured(
        spark, tmp_path
    ) as metrics:
        assert collect_sorted(clean_df) == list(enumerate(texts))[10:]
    assert metrics.rows_shuffled <= 4 * 10


def test_paraphrase_requires_answer_and_only_contaminated_rows_are_dropped(spark):
    rng = Random(4)
    question = generate_text(rng, 30)
    benchmark = spark.createDataFrame(
        [("q1", question, "Forty-two")] * 2,
        "item_id string, text string, answer string",
    )
    paraphrase = " ".join(
        word if i % 4 else "other" for i, word in enumerate(question.split())
    )
    texts = [
        question,
        f"{paraphrase}? Forty two.",
        f"{paraphrase}? Two forty.",
        None,
        None,
    ]
    docs = add_conflicting_columns(documents(spark, texts, [None, 1, 1, 2, 2]), "found")
    clean_df = drop_leaks(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (1, texts[2]),
        (2, None),
        (2, None),
    ]


def test_finds_no_leaks_when_either_table_is_empty(spark):
    texts = [generate_text(Random(5), 30)]
    assert find_leaks(documents(spark, texts), make_items_df(spark, [])).collect() == []
    assert find_leaks(documents(spark, []), make_items_df(spark, texts)).collect() == []


def test_benchmark_leaks_match_substring_search_on_sample_corpus(
    spark, larger_sample_dir
):
    def read_normalized_texts(table, id_column):
        rows = read_table_rows(larger_sample_dir, table)
        return {
            row[id_column]: re.sub(r"\W+", " ", f" {row['text'].lower()} ")
            for row in rows
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = sorted(
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    )
    assert (
        expected
        and collect_sorted(
            benchmark_leaks(spark, larger_sample_dir), "doc_id", "item_id"
        )
        == expected
    )
