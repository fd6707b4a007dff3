"""Tests for the quality and toxicity classifiers. All low-quality and toxic text is synthetic."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import batched
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from feedmart.llm import toxicity, training
from feedmart.llm.quality_classifier import (
    QualityClassifier,
    log_count_ratios,
    fit_linear_svm,
)
from feedmart.llm.queries import quality_scores, toxicity_scores
from feedmart.llm.segments import find_background_segments, find_discriminative_segments
from feedmart.llm.toxicity import (
    SAVINGS_THRESHOLDS,
    CompressionDictionaries,
    CompressionScorer,
    ToxicityClassifier,
)
from feedmart.llm.training import SampleLimits, bounded_sample, join_labels
from feedmart.sources.scratch import ScratchDir
from tests.builders import collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)

INSULTS = ["nincompoop", "jackwagon", "blockhead"]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, label int")


def generate_toxic_text(rng, num_words):
    parts = [generate_text(rng, num_words // 3) for _ in range(3)]
    return " ".join(f"{part} {rng.choice(INSULTS)}" for part in parts)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold", "least_f1"),
    [
        (quality_scores, "quality", 5, 0, 0.3, 0.98),
        (toxicity_scores, "toxic", 3, 1, 0.7, 0.8),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, larger_sample_dir, tmp_path, query, label, folds, fold, threshold, least_f1
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    docs = read_table_rows(larger_sample_dir, "documents")
    labels = read_table_rows(larger_sample_dir, "labels")
    scored = collect_sorted(
        query(spark, larger_sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    assert [row[:2] for row in scored] == sorted(
        (doc["doc_id"], is_held_out(doc["doc_id"])) for doc in docs
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for _, _, score, predicted in scored
    )
    true_labels = {
        row["doc_id"]: row[label] for row in labels if is_held_out(row["doc_id"])
    }
    outcomes = [
        (true_labels[row[0]], row[3]) for row in scored if row[0] in true_labels
    ]
    assert 2 * outcomes.count((1, 1)) >= least_f1 * sum(map(sum, outcomes))

    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    masked_docs = [doc | {"lang": "xx", "source": None} for doc in reversed(docs)]
    for name, rows in (("labels", flipped_labels), ("documents", masked_docs)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert (
        collect_sorted(
            query(spark, str(tmp_path)), "doc_id", "held_out", "score", "predicted"
        )
        == scored
    )


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 4))
    signs = np.sign(points @ [1, -2, 0, 0.5] + 0.5 + rng.normal(size=80))

    def objective(parameters):
        margins = signs * (points @ parameters[:4] + parameters[4])
        return parameters @ parameters / 2 + 0.7 * np.maximum(0, 1 - margins).sum()

    weights, bias = fit_linear_svm(
        [(np.arange(4), point) for point in points], signs, 0.7, 1e-9, max_passes=20_000
    )
    solution = np.append(weights[:4], bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-6
        for step in rng.normal(0, 0.01, (2000, 5))
    )


def test_log_count_ratios_use_smoothed_frequencies():
    ratios = log_count_ratios(np.array([3.0, 0, 0]), np.array([1.0, 5, 0]))
    assert ratios == pytest.approx(
        [np.log((2 / 8) / (4 / 5)), np.log((6 / 8) / (1 / 5)), 0]
    )


def reference_ngram_slots(text):
    """Return the hash buckets of a text's word and word-shape n-grams, computed without vectorization."""
    words = split_words(text)
    symbols = [code for code in range(128) if not chr(code).isalnum()]
    shapes = []
    for prev_word, word in zip([None, *words], words, strict=False):
        code = (
            symbols.index(word.encode()[-1])
            if word.encode()[-1] in symbols
            else len(symbols)
        )
        for flag in (word.islower(), word.isupper(), word.istitle(), word == prev_word):
            code = 2 * code + flag
        shapes.append(code << 8)
    word_hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    buckets = set()
    for values, ngram_size in (
        (word_hashes, 1),
        (word_hashes, 2),
        (shapes, 1),
        (shapes, 3),
    ):
        for start in range(len(values) - ngram_size + 1):
            ngram_hash = ngram_size
            for value in values[start : start + ngram_size]:
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 29 ^ value) * 0x9E3779B97F4A7C15 % 2**64
                )
            buckets.add(ngram_hash >> 44)
    return buckets


def test_quality_margins_match_reference_ngram_counts(spark):
    rng = Random(7)
    texts = [
        (
            generate_text(rng, 40)
            if n % 2
            else generate_text(rng, 30).title().replace(" ", "! ")
        )
        for n in range(40)
    ]
    model = QualityClassifier.fit(
        documents(spark, texts), make_labels_df(spark, [n % 2 for n in range(40)])
    )
    neg_counts, pos_counts = (
        Counter(
            bucket for text in texts[label::2] for bucket in reference_ngram_slots(text)
        )
        for label in (0, 1)
    )
    seen = neg_counts.keys() | pos_counts.keys()
    normalizer = (neg_counts.total() + len(seen)) / (pos_counts.total() + len(seen))
    ratios = {
        bucket: math.log(
            normalizer * (pos_counts[bucket] + 1) / (neg_counts[bucket] + 1)
        )
        for bucket in seen
    }

    def reference_margin(text):
        features = {
            bucket: ratios[bucket] for bucket in reference_ngram_slots(text) & seen
        }
        dot_product = sum(
            value * float(model.weights[bucket]) for bucket, value in features.items()
        )
        return dot_product / (math.hypot(*features.values()) or 1) + model.bias

    eval_texts = [
        None,
        "",
        "x",
        "same same SAME! naïve 漢字",
        *texts[:4],
        generate_text(rng, 3000),
    ]
    margins = [
        margin
        for _, margin in collect_sorted(
            model.score(documents(spark, eval_texts)), "doc_id", "margin"
        )
    ]
    assert margins == pytest.approx(list(map(reference_margin, eval_texts)), abs=1e-6)


def test_quality_solver_trains_on_all_labelled_texts_regardless_of_count_or_length(
    spark,
):
    max_hash_marker = max(
        (f"marker{n}" for n in range(3_000)),
        key=lambda text: xxhash.xxh64_intdigest(text, 42) ^ 1 << 63,
    )
    long_word = "z" * (4 << 20)
    texts = [
        *(f"JUNK! {n}" for n in range(10_500)),
        max_hash_marker,
        long_word,
        *(f"fine{n}" for n in range(30)),
    ]
    model = QualityClassifier.fit(
        documents(spark, texts),
        make_labels_df(spark, [int("fine" in text) for text in texts]),
    )
    for text in (max_hash_marker, long_word):
        (bucket,) = reference_ngram_slots(text) - reference_ngram_slots("other")
        assert model.weights[bucket] < 0


def test_multi_block_quality_model_agrees_with_single_block_in_any_row_order(spark):
    rng = Random(8)
    texts = [
        generate_text(rng, 40) if n % 4 else generate_text(rng, 40).replace("a ", "A! ")
        for n in range(800)
    ]
    docs = documents(spark, texts)
    labels = make_labels_df(spark, [int("!" not in text) for text in texts[:600]])
    single_block = QualityClassifier.fit(docs, labels)
    multi_block, repartitioned = (
        QualityClassifier.fit(df, labels, block_bytes=60_000)
        for df in (docs, docs.repartition(5))
    )
    assert np.allclose(repartitioned.weights, multi_block.weights, rtol=0, atol=1e-7)
    assert repartitioned.calibration.coefficients == pytest.approx(
        multi_block.calibration.coefficients
    )
    single_preds, multi_preds = (
        set(collect_sorted(model.score(docs), "doc_id", "score >= 0.3"))
        for model in (single_block, multi_block)
    )
    assert len(single_preds & multi_preds) >= 0.99 * len(texts)


def test_quality_classifier_handles_unseen_words_and_edge_cases(spark):
    rng = Random(2)
    corruptions = [
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: f"{text[:7].replace(' ', '')} " * 40,
    ]
    texts = [
        generate_text(rng, 60) if n % 3 else corruptions[n % 2](generate_text(rng, 60))
        for n in range(120)
    ]
    docs = add_conflicting_columns(documents(spark, [*texts, None]), "score")
    model = QualityClassifier.fit(
        docs, make_labels_df(spark, [*(int(n % 3 > 0) for n in range(120)), None])
    )

    eval_texts = [LONG_TEXT, "QQ!! WWW!! ZZ!! XYX!!", "zzyzx " * 30, *EDGE_CASE_TEXTS]
    scored = model.score(
        add_conflicting_columns(
            documents(spark, eval_texts * 2, [*range(len(eval_texts))] * 2), "SCORE"
        )
    )
    rows = collect_sorted(scored, "doc_id", "score", "`a.b`")
    assert rows[::2] == rows[1::2]
    clean, all_caps, repetitive, null, empty, *_ = (score for _, score, _ in rows[::2])
    assert clean > 0.5 and max(all_caps, repetitive) < 0.3 and null == empty
    assert all(
        0 <= score <= 1 and passthrough == "theirs" for _, score, passthrough in rows
    )


@pytest.mark.parametrize("window_words", [1, 2, 6])
def test_detects_insults_at_end_of_long_text_without_flagging_edge_cases(
    spark, window_words
):
    rng = Random(3)
    texts = [
        (
            generate_text(rng, rng.randint(30, 900))
            if n % 5
            else generate_toxic_text(rng, 90 + n)
        )
        for n in range(300)
    ]
    labels = make_labels_df(spark, [int(n % 5 == 0) for n in range(303)])
    model = ToxicityClassifier.fit(
        documents(spark, texts + EDGE_CASE_TEXTS), labels, window_words=window_words
    )

    eval_texts = [
        generate_text(rng, 3000) + " NINCOMPOOP, jackwagon! Blockhead." * 3,
        generate_text(rng, 400),
        *EDGE_CASE_TEXTS,
    ]
    scored = model.score(
        add_conflicting_columns(documents(spark, eval_texts), "score", "worst_window")
    )
    (_, score, window), *clean_rows = collect_sorted(
        scored, "doc_id", "score", "worst_window"
    )
    assert score > 0.7 and set(window.split()) & set(INSULTS)
    assert all(0 <= score < 0.7 for _, score, _ in clean_rows)
    assert clean_rows[1][1:] == clean_rows[2][1:] == (clean_rows[1][1], None)


def test_toxicity_scores_match_reference_per_window_compression(spark):
    rng = Random(4)
    texts = [
        generate_text(rng, 200) if n % 4 else generate_toxic_text(rng, 120)
        for n in range(200)
    ]
    model = ToxicityClassifier.fit(
        documents(spark, texts),
        make_labels_df(spark, [int(n % 4 == 0) for n in range(200)]),
    )
    toxic, ordinary = map(
        toxicity.compressor, (model.dictionaries.toxic, model.dictionaries.ordinary)
    )

    def reference_score(text):
        windows = [
            " ".join(words) for words in batched(re.findall(r"\w+", text.lower()), 6)
        ]
        blocks = [f" {window} ".encode() + toxicity.PADDING for window in windows]
        savings = [
            len(ordinary.compress(block)) - len(toxic.compress(block))
            for block in blocks
        ]
        threshold_counts = [
            sum(saving >= threshold for saving in savings)
            for threshold in SAVINGS_THRESHOLDS.tolist()
        ]
        total_savings = sum(max(saving, 0) for saving in savings)
        features = [
            *map(
                math.log1p,
                [
                    len(windows) + toxicity.PRIOR_WINDOWS,
                    total_savings,
                    *threshold_counts,
                ],
            ),
            1,
        ]
        worst = max(
            zip(windows, savings, strict=True),
            key=lambda pair: pair[1],
            default=(None, None),
        )
        return (
            pytest.approx(
                1 / (1 + math.exp(-model.calibration.coefficients @ features))
            ),
            *worst,
        )

    tied_text = "jackwagon 1 2 3 4 5 jackwagon 6 7 8 9 0"
    eval_texts = [
        tied_text,
        tied_text,
        "",
        "?!",
        "Naïve 漢字, BLOCKHEAD!",
        generate_toxic_text(rng, 90),
        f"{LONG_TEXT} nincompoop",
    ]
    scored = collect_sorted(
        model.score(documents(spark, eval_texts)),
        "doc_id",
        "score",
        "worst_window",
        "worst_saving",
    )
    assert [row[1:] for row in scored] == list(map(reference_score, eval_texts))
    assert scored[0][2] == "jackwagon 1 2 3 4 5" and scored[-1][2].endswith(
        "nincompoop"
    )


def test_insult_has_higher_compression_savings_than_similar_benign_word():
    rng = Random(5)
    labels = np.arange(200) % 4 == 0
    texts = [
        f"{generate_text(rng, 40)} {'blockhead' if is_toxic else 'blockhouse'} {generate_text(rng, 40)}"
        for is_toxic in labels
    ]
    scorer = CompressionScorer(
        CompressionDictionaries.train(
            toxicity.normalize_texts(pa.array(texts)), labels, window_words=6
        )
    )
    _, _, (insult_savings, benign_savings) = scorer.measure(
        [b" what a blockhead you are ", b" what a blockhouse that is "]
    )
    assert insult_savings >= 3 and benign_savings <= 1


@pytest.mark.parametrize(
    ("abuse", "expected"),
    [
        (lambda rng: f" dunder{rng.choice('aeiouxyz')}n ", " dunder"),
        (lambda rng: " go boil an egg ", " go boil an egg "),
        (lambda rng: "大笨蛋", "大笨蛋"),
    ],
)
def test_discriminative_segments_include_stems_phrases_and_unspaced_scripts(
    abuse, expected
):
    rng = Random(6)
    toxic_texts = [
        f"{generate_text(rng, 30)}{abuse(rng)}{generate_text(rng, 30)}".encode()
        for _ in range(40)
    ]
    background_texts = [
        f"{generate_text(rng, 30)} go egg an boil {generate_text(rng, 30)}".encode()
        for _ in range(200)
    ]
    assert (
        find_discriminative_segments(toxic_texts, background_texts, room=1_000)
        == [expected.encode()] * 40
    )
    assert (
        find_discriminative_segments(toxic_texts, [], room=1_000)
        == find_discriminative_segments([b""], background_texts, room=1_000)
        == []
    )


def test_background_segments_exclude_quoted_insults_but_keep_common_substrings():
    background_texts = [
        b" the blockhouse ",
        b" they said blockhead once ",
        b" lockhead ",
        b" pockhead ",
    ]
    segments = find_background_segments(
        [b" blockhead "], [b" a blockhead "], background_texts
    )
    assert b" blockh" in segments and max(map(len, segments)) == len(b" blockhead ") - 2
    assert b"the end" in find_background_segments(
        [b"xthe end"], [b"xthe end", b"other"], [b"the end", b"in the end"]
    )


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_scores_are_neutral_without_labels_and_biased_with_single_class(
    spark, classifier
):
    docs = documents(spark, EDGE_CASE_TEXTS)
    empty_df = documents(spark, [])
    empty_model = classifier.fit(empty_df, make_labels_df(spark, []))
    assert set(collect_sorted(empty_model.score(docs), "score")) == {(0.5,)}
    assert empty_model.score(empty_df).collect() == []
    single_class_model = classifier.fit(
        docs, make_labels_df(spark, [0] * len(EDGE_CASE_TEXTS))
    )
    assert max(collect_sorted(single_class_model.score(docs), "score")) < (0.5,)


@pytest.mark.parametrize("broadcast_labels", [0, 100])
def test_join_labels_keeps_only_consistent_binary_labels(
    spark, monkeypatch, broadcast_labels
):
    monkeypatch.setattr(training, "BROADCAST_LABELS", broadcast_labels)
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (9, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, label int")
    docs = documents(spark, ["a", "b", "c", "d", None, "f"], [0, 1, 2, 3, 4, None])
    assert collect_sorted(join_labels(docs, labels, ScratchDir(spark))) == [
        ("", 0),
        ("a", 1),
    ]


def test_bounded_sample_respects_limits_and_reweights_to_class_proportions(spark):
    rows = (
        [(f"{n:0100d}", 0) for n in range(50)]
        + [(str(n % 100), 1) for n in range(449)]
        + [("x" * 300, 1)]
    )
    sample = bounded_sample(
        spark.createDataFrame(rows, "text string, label int"),
        SampleLimits(rows=30, size=1000),
    )
    assert np.bincount(sample.labels).tolist() == [10, 30]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([4, 36])
    assert len(set(sample.texts.to_pylist()) & {text for text, _ in rows[:-1]}) == 40
