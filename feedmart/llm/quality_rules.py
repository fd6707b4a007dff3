"""Heuristic quality rules based on word counts, repetition and compression ratio.

The compression ratio of natural text falls within a narrow range. Text far below it is repetitive, and text far above
it is noise, such as encoded binary data. Longer texts compress better, so the thresholds depend on length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from feedmart.llm.tasks import annotate
from feedmart.llm.words import Words, as_bytes
from feedmart.operators.frames import with_columns

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    ratio double, lowest_ratio double, highest_ratio double, repetitive_share double, incompressible_share double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Attributes:
        bands: (length in bytes, minimum ratio, maximum ratio) tuples, sorted by ascending length.
            Thresholds between them are interpolated on log length. The defaults allow for natural text
            in one-, two- and three-byte scripts, and for the frame header, which inflates very short texts.
        level: Zstandard compression level that the bands are tuned for.
        chunk_bytes: Chunk size for detecting low-quality sections that the overall ratio would average out.
        max_bad_share: Maximum fraction of a text's bytes in chunks with an out-of-range ratio.
        min_words: Minimum number of words in a text.
        repeat_window: Length of the word n-grams that count as repeats if they occur more than once.
        max_repeat_percent: Maximum percentage of a text's words in repeated n-grams.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (1, 0.0, 10.0),
        (16, 0.0, 2.0),
        (64, 0.45, 1.25),
        (256, 0.38, 0.92),
        (1_024, 0.28, 0.74),
        (4_096, 0.21, 0.66),
        (65_536, 0.14, 0.58),
    )
    level: int = 3
    chunk_bytes: int = 2_048
    max_bad_share: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30

    def limits(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio allowed for each length."""
        band_lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, np.log(band_lengths), min_ratios), np.interp(
            log_lengths, np.log(band_lengths), max_ratios
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the rules on each full text independently, without a shuffle. Add or replace these columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
      (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in any occurrence of a
      repeated n-gram);
    - ``ratio`` (compressed size over original size) with its bounds ``lowest_ratio`` and ``highest_ratio``, and
      ``repetitive_share`` and ``incompressible_share`` (fraction of bytes in chunks below and above their bounds);
    - ``base_failed`` (too few words or too many repeats), the first ``failed_rule``, and ``kept``.

    A value equal to its threshold passes. Null or empty text has zero counts and a null ratio, and fails the
    minimum word count. Duplicate rows get the same result.
    """
    too_short = f"n_words < {rules.min_words}"
    too_many_repeats = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    evaluated = with_columns(
        annotate(docs, _METRICS_SCHEMA, lambda: partial(_compute_metrics, rules)),
        base_failed=f"{too_short} OR {too_many_repeats}",
        failed_rule=f"""CASE
            WHEN {too_short} THEN 'too_few_words'
            WHEN {too_many_repeats} THEN 'repeated_words'
            WHEN ratio < lowest_ratio THEN 'repetitive'
            WHEN ratio > highest_ratio THEN 'incompressible'
            WHEN repetitive_share + incompressible_share <= {rules.max_bad_share} THEN NULL
            WHEN repetitive_share >= incompressible_share THEN 'repetitive_chunks'
            ELSE 'incompressible_chunks' END""",
    )
    return with_columns(evaluated, kept="failed_rule IS NULL")


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> list:
    words, contents = Words.of(texts), as_bytes(texts)
    return [
        words.counts,
        words.totals(pc.utf8_length(words.distinct).to_numpy()[words.ids]).astype(
            np.int64
        ),
        [
            len(content) - len(content.translate(None, b"#*$%&|<>"))
            for content in contents
        ],
        [_count_duplicate_lines(content) for content in contents],
        _count_repeated_words(words, rules.repeat_window),
        *_compute_compression_metrics(contents, rules),
    ]


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count each text's words in repeated n-grams, pruning a candidate as soon as its prefix is unique in the text."""
    starts = words.window_starts(ngram_size)
    group_ids = words.owners[starts]
    for offset in range(ngram_size):
        prefix_keys = group_ids * len(words.distinct) + words.ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_duplicate = group_sizes[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    repeat_mask = np.zeros(len(words.ids), bool)
    for offset in range(ngram_size):
        repeat_mask[starts + offset] = True
    return words.totals(repeat_mask).astype(np.int64)


def _compute_compression_metrics(contents: list[bytes], rules: QualityRules) -> list:
    compressor = zstandard.ZstdCompressor(level=rules.level)

    def compute_sizes_and_ratios(blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(block) for block in blocks], np.int64)
        return sizes, np.array(
            [len(compressor.compress(block)) for block in blocks]
        ) / np.maximum(sizes, 1)

    chunk_bytes = rules.chunk_bytes
    sizes, ratios = compute_sizes_and_ratios(contents)
    chunks = [
        content[start : start + chunk_bytes]
        for content in contents
        for start in range(0, len(content), chunk_bytes)
    ]
    chunk_sizes, chunk_ratios = compute_sizes_and_ratios(chunks)
    text_indices = np.repeat(np.arange(len(contents)), -(-sizes // chunk_bytes))
    min_ratios, max_ratios = rules.limits(chunk_sizes)
    shares = [
        np.bincount(text_indices, chunk_sizes * out_of_range, len(contents))
        / np.maximum(sizes, 1)
        for out_of_range in (chunk_ratios < min_ratios, chunk_ratios > max_ratios)
    ]
    return [pa.array(ratios, mask=sizes == 0), *rules.limits(sizes), *shares]
