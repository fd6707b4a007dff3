"""Tests for the HMM language model, using path enumeration and unigram counts as references."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from feedmart.llm import language_model
from feedmart.llm.hmm import HiddenMarkovModel, PackedSequences
from feedmart.llm.language_model import LanguageModel, TrainingConfig
from feedmart.llm.queries import language_model_scores
from feedmart.llm.word_blocks import WEIGHT
from tests.builders import collect_sorted
from tests.costs import measured
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)

END = ""
BASE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")
SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0], [0, 0, 1]]


@pytest.fixture
def hmm():
    rng = np.random.default_rng(1)
    return HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )


@pytest.fixture
def batch():
    return PackedSequences.of(
        np.concatenate(SEQUENCES), np.array([len(sequence) for sequence in SEQUENCES])
    )


def tokens_of(text):
    return [*split_words(text, lower=True), END]


def reference_base_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total, scores = counts.total(), []
    for tokens in map(tokens_of, texts):
        score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        scores.append(
            (
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                pytest.approx(score, rel=1e-9),
            )
        )
    return scores


def test_likelihoods_and_expected_counts_equal_sums_over_all_paths(hmm, batch):
    likelihoods, counts = [], 0
    for sequence in SEQUENCES:
        initial = np.zeros(3)
        transitions = np.zeros((3, 3))
        emissions = np.zeros((4, 3))
        for path in product(range(3), repeat=len(sequence)):
            steps = (list(path[:-1]), list(path[1:]))
            path_prob = (
                hmm.initial[path[0]]
                * hmm.transitions[steps].prod()
                * hmm.emissions[sequence, path].prod()
            )
            initial[path[0]] += path_prob
            np.add.at(transitions, steps, path_prob)
            np.add.at(emissions, (sequence, path), path_prob)
        likelihoods.append(math.log10(initial.sum()))
        counts += (
            np.concatenate([initial, transitions.ravel(), emissions.ravel()])
            / initial.sum()
        )
    assert hmm.log10_likelihoods(batch) == pytest.approx(likelihoods)
    assert hmm.expected_counts(batch) == pytest.approx(counts)


def test_each_em_iteration_increases_likelihood(hmm, batch):
    log_likelihoods = []
    for _ in range(6):
        log_likelihoods.append(hmm.log10_likelihoods(batch).sum())
        hmm = hmm.reestimated(1e6 * hmm.expected_counts(batch), np.ones(4))
    assert all(before < after for before, after in pairwise(log_likelihoods))


def get_emission_probs(model):
    """Return per-state emission probabilities for each vocabulary word, END and the pooled rare words (key None)."""
    class_probs = model.states.hmm.emissions
    shards = {
        row.shard: model.states.emissions(
            np.frombuffer(row.vectors, WEIGHT).reshape(-1, class_probs.shape[1])
        )
        for row in model.emitted.collect()
    }
    vocab_rows = model.vocabulary.filter("slot >= 0").toArrow().to_pylist()
    special_token_probs = {
        END: class_probs[language_model.END],
        None: class_probs[language_model.RARE],
    }
    return {
        row["word"]: shards[row["shard"]][row["slot"]] for row in vocab_rows
    } | special_token_probs


def test_scores_match_reference_for_edge_cases_and_rare_words_under_any_partitioning(
    spark,
):
    rng = Random(1)
    train_texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(60))]
    texts = [*EDGE_CASE_TEXTS, "x", "never seen", generate_text(rng, 300), LONG_TEXT]
    model = LanguageModel.fit(
        add_conflicting_columns(documents(spark, train_texts), "counted", "block"),
        TrainingConfig(3, iterations=2),
    )
    actual = collect_sorted(
        model.score(add_conflicting_columns(documents(spark, texts), "shard", "score")),
        "doc_id",
        *BASE_COLUMNS,
        "score",
    )
    assert [row[1:-1] for row in actual] == reference_base_scores(texts, train_texts)

    emissions = get_emission_probs(model)
    hmm = model.states.hmm
    assert sum(emissions.values()) == pytest.approx([1, 1, 1])
    rare_counts = Counter(
        token
        for text in train_texts
        for token in tokens_of(text)
        if token not in emissions
    )
    assert max(rare_counts.values()) == 2
    for text, row in zip(texts[:-1], actual[:-1], strict=True):
        log_probs = np.log(hmm.initial)
        for token in tokens_of(text):
            token_probs = emissions.get(
                token,
                emissions[None]
                * (rare_counts[token] + 1)
                / (rare_counts.total() + len(rare_counts) + 1),
            )
            log_probs = np.logaddexp.reduce(
                (log_probs + np.log(token_probs))[:, None] + np.log(hmm.transitions),
                axis=0,
            )
        assert row[-1] == pytest.approx(np.logaddexp.reduce(log_probs) / math.log(10))
    assert -5 * 200_000 < actual[-1][-1] < -200_000

    resharded_model = LanguageModel.fit(
        documents(spark, train_texts).repartition(7),
        TrainingConfig(3, iterations=2, block_bytes=2_000),
    )
    assert resharded_model.shards > 10 * model.shards
    scores = collect_sorted(
        resharded_model.score(documents(spark, texts), block_bytes=2_000),
        "doc_id",
        *BASE_COLUMNS,
        "score",
    )
    assert np.array(scores) == pytest.approx(np.array(actual))


def test_distributed_em_iteration_matches_in_memory_for_large_vocabulary(spark):
    rng = Random(2)
    words = [f"w{number}" for number in range(70_000)] + ["long" * 50]
    texts = [
        " ".join(words[start::500] + [generate_text(rng, 20)]) for start in range(500)
    ]
    options = {"least_count": 1, "block_bytes": 100_000}
    before, after = (
        LanguageModel.fit(
            documents(spark, texts), TrainingConfig(2, iterations, **options)
        )
        for iterations in (0, 1)
    )
    emissions = get_emission_probs(before)
    updated_emissions = get_emission_probs(after)
    assert updated_emissions.keys() >= set(words)

    token_ids = {token: token_id for token_id, token in enumerate(emissions)}
    sequences = [[token_ids[token] for token in tokens_of(text)] for text in texts]
    initial_hmm = before.states.hmm
    local_hmm = HiddenMarkovModel(
        initial_hmm.initial, initial_hmm.transitions, np.array(list(emissions.values()))
    )
    counts = local_hmm.expected_counts(
        PackedSequences.of(
            np.concatenate(sequences), np.array(list(map(len, sequences)))
        )
    )
    smoothed_counts = (
        np.bincount(np.concatenate(sequences), minlength=len(token_ids)) + 1
    )
    expected = local_hmm.reestimated(
        counts, 0.05 + 100 * smoothed_counts / smoothed_counts.sum()
    )
    np.testing.assert_allclose(
        [updated_emissions[token] for token in token_ids], expected.emissions, rtol=1e-5
    )
    np.testing.assert_allclose(
        after.states.hmm.transitions, expected.transitions, rtol=1e-5
    )


def test_em_iteration_reads_each_text_once_and_shuffles_in_batches(spark, tmp_path):
    docs = documents(spark, [generate_text(Random(seed), 30) for seed in range(600)])
    with measured(spark, tmp_path) as metrics:
        LanguageModel.fit(docs, TrainingConfig(2, iterations=1, block_bytes=8_000))
    filter_nodes = [
        node
        for node in metrics.nodes("Filter")
        if "counted" in node["simpleString"] and "places#" in str(node)
    ]
    texts_read = [metrics.rows([node]) for node in filter_nodes]
    assert sum(texts_read) == 600 and max(texts_read) < 400


def test_model_fitted_on_empty_corpus_scores_rows_with_null_ids(spark):
    model = LanguageModel.fit(documents(spark, []), TrainingConfig(iterations=1))
    scored = model.score(documents(spark, ["a b", "a b"], [None, None]))
    assert (
        collect_sorted(scored, "doc_id", *BASE_COLUMNS, "perplexity")
        == [(None, 3, 0, 0, 0, pytest.approx(2))] * 2
    )
    assert model.score(documents(spark, [])).collect() == []


def test_held_out_rows_are_scored_but_excluded_from_training_counts(spark):
    texts = ["a b " * 40, "a c " * 40, "d " * 80, None]
    docs = add_conflicting_columns(documents(spark, texts, [0, None, 2, 3]), "counted")
    scored = LanguageModel.fit_and_score(
        docs, "doc_id = 0", TrainingConfig(2, iterations=1, block_bytes=200)
    )
    actual = {
        row.doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for row in scored.collect()
    }
    assert [actual[doc_id] for doc_id in (0, None, 2, 3)] == reference_base_scores(
        texts, texts[:1]
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    texts = dict(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_table_rows(larger_sample_dir, "documents")
        )
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    actual = collect_sorted(
        language_model_scores(spark, larger_sample_dir),
        "doc_id",
        "held_out",
        *BASE_COLUMNS,
        "score",
    )
    assert [row[:2] for row in actual] == list(held_out.items())
    assert [row[2:-1] for row in actual] == reference_base_scores(
        texts.values(), [texts[n] for n in texts if not held_out[n]]
    )
    assert sum(row[-1] for row in actual if row[1]) > 0.97 * sum(
        row[-2] for row in actual if row[1]
    )
