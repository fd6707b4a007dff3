"""Test the quality rules against a pure-Python reference. The low-quality texts are synthetic."""

from __future__ import annotations

import base64
import math
from collections import Counter
from itertools import pairwise
from random import Random

import zstandard

from feedmart.llm.quality_rules import QualityRules, apply_quality_rules
from feedmart.llm.queries import quality_rule_verdicts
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

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
VERDICT_COLUMNS = ("repetitive_share", "incompressible_share", "kept")


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def classify_compression_ratio(block):
    """Return -1 if the block's compression ratio is below the band for its length, 1 if above, and 0 otherwise."""
    bands = QualityRules().bands
    _, min_ratio, max_ratio = bands[-1]
    for band, next_band in pairwise(bands):
        if band[0] <= len(block) < next_band[0]:
            weight = math.log(len(block) / band[0], next_band[0] / band[0])
            _, min_ratio, max_ratio = (
                start + weight * (end - start)
                for start, end in zip(band, next_band, strict=True)
            )
    ratio = len(zstandard.compress(block, 3)) / len(block)
    return (ratio > max_ratio) - (ratio < min_ratio)


def reference_compression_verdict(text):
    content = (text or "").encode()
    chunks = [content[start : start + 2_048] for start in range(0, len(content), 2_048)]
    sizes = [
        sum(
            len(chunk) for chunk in chunks if classify_compression_ratio(chunk) == label
        )
        for label in (-1, 1)
    ]
    shares = [size / max(1, len(content)) for size in sizes]
    return (
        *shares,
        not counted(text)[-1]
        and not classify_compression_ratio(content)
        and sum(shares) <= 0.3,
    )


def test_counts_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n"], [9, 9, 2, 1], k=n))
        for n in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, f"{LONG_TEXT} {LONG_TEXT[:999]}"]
    verdicts_df = apply_quality_rules(
        add_conflicting_columns(documents(spark, texts), "kept", "N_WORDS", "ratio")
    )
    assert collect_sorted(verdicts_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *counted(text)) for n, text in enumerate(texts)
    ]
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_each_rule_rejects_matching_low_quality_text(spark):
    rng = Random(2)

    def generate_noise(n_words):
        return " ".join(
            base64.b85encode(rng.randbytes(32)).decode() for _ in range(n_words)
        )

    def generate_boilerplate(n_lines):
        return "\n".join(
            f"please-click-here to-read-much-more about-this-offer {n % 997}"
            for n in range(n_lines)
        )

    phrase = generate_text(rng, 15)
    cases = [
        (generate_text(rng, 20), None),
        (LONG_TEXT, None),
        (
            generate_text(rng, 900).translate(
                {code: code + 975 for code in range(97, 123)}
            ),
            None,
        ),
        (f"{phrase} {generate_text(rng, 70)} {phrase}", None),
        (f"{phrase} {generate_text(rng, 69)} {phrase}", "repeated_words"),
        (generate_text(rng, 19), "too_few_words"),
        (None, "too_few_words"),
        (generate_boilerplate(200), "repetitive"),
        (generate_noise(200), "incompressible"),
        (
            f"{generate_text(rng, 3000)} {generate_boilerplate(250)}",
            "repetitive_chunks",
        ),
        (f"{generate_text(rng, 3000)} {generate_noise(280)}", "incompressible_chunks"),
    ]
    verdicts_df = apply_quality_rules(documents(spark, [text for text, _ in cases]))
    expected = [(doc_id, rule, not rule) for doc_id, (_, rule) in enumerate(cases)]
    assert collect_sorted(verdicts_df, "doc_id", "failed_rule", "kept") == expected
    assert collect_sorted(verdicts_df, "doc_id", *VERDICT_COLUMNS) == [
        (n, *reference_compression_verdict(text)) for n, (text, _) in enumerate(cases)
    ]


def test_compression_ratio_limits_decrease_with_length():
    min_ratios, max_ratios = QualityRules().limits([256, 512, 1024, 10**9])
    assert min_ratios.round(3).tolist() == [0.38, 0.33, 0.28, 0.14]
    assert max_ratios.round(3).tolist() == [0.92, 0.83, 0.74, 0.58]


def test_sample_corpus_matches_reference_and_high_quality_docs_pass_compression_rules(
    spark, larger_sample_dir
):
    docs = read_table_rows(larger_sample_dir, "documents")
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(larger_sample_dir, "labels")
        if row["quality"]
    }
    verdicts = {
        row.doc_id: row
        for row in quality_rule_verdicts(spark, larger_sample_dir).collect()
    }
    assert len(verdicts) == len(docs)
    for doc in docs:
        verdict, content = verdicts[doc["doc_id"]], doc["text"].encode()
        assert tuple(verdict[name] for name in COUNT_COLUMNS) == counted(doc["text"])
        assert verdict.ratio == len(zstandard.compress(content, 3)) / len(content)
        assert tuple(
            verdict[name] for name in VERDICT_COLUMNS
        ) == reference_compression_verdict(doc["text"])
        assert not (verdict.kept and verdict.base_failed)
        assert (
            verdict.kept or verdict.base_failed or doc["doc_id"] not in high_quality_ids
        )
