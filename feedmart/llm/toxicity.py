"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each document is split into windows
of several words, and each window is compressed with both. Its *saving* is the number of bytes saved by using the
toxic dictionary. A logistic model, calibrated out of fold, converts the number of windows that reach each savings
threshold into a score.

Labels are per document, but most of a toxic document is ordinary prose, so dictionaries trained on whole documents
end up similar. To avoid this, :mod:`feedmart.llm.segments` first selects discriminative segments to train on.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from feedmart.llm.segments import (
    MIN_MATCH_LENGTH,
    find_background_segments,
    find_discriminative_segments,
)
from feedmart.llm.tasks import Kernel, annotate
from feedmart.llm.training import (
    Calibration,
    Sample,
    SampleLimits,
    bounded_sample,
    join_labels,
)
from feedmart.llm.words import Words, as_bytes, plain
from feedmart.sources.scratch import ScratchDir

COMPRESSION_LEVEL = 6
DICTIONARY_BYTES = 1 << 16
CALIBRATION_FOLDS = 3

# For each threshold, count the windows that save at least that many bytes.
SAVINGS_THRESHOLDS = np.arange(1, 9)

# Longer words are split, so that every window stays within match distance of the dictionaries.
WORD_BYTES = 256

# Pseudocount added to each text's window count, so that one chance match does not flag a short text as toxic.
PRIOR_WINDOWS = 16

# Zstandard stores a short block raw unless compression saves a few bytes, which would hide small savings.
# This padding always compresses enough to prevent that, and has the same cost with both dictionaries.
PADDING = bytes(24)

# Segment size for the dictionary trainer. Smaller values would often truncate a training segment.
_SEGMENT_BYTES = 1_000


@dataclass(frozen=True)
class CompressionDictionaries:
    """The two trained dictionaries and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    @classmethod
    def train(
        cls, texts: list[bytes], labels: np.ndarray, window_words: int
    ) -> CompressionDictionaries:
        """Train on discriminative segments from toxic texts and similar background segments from non-toxic texts."""
        ordinary, toxic = (
            [texts[row] for row in np.flatnonzero(labels == label)] for label in (0, 1)
        )
        segments = find_discriminative_segments(
            toxic, ordinary, room=DICTIONARY_BYTES // 4
        )
        return cls(
            _train_dictionary(segments),
            _train_dictionary(find_background_segments(segments, toxic, ordinary)),
            window_words,
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted toxicity model, at most 128 kB in size."""

    dictionaries: CompressionDictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        window_words: int = 6,
    ) -> ToxicityClassifier:
        """Fit on a sample, capped by ``limits``, of the documents labelled 0 or 1 in ``labels`` (doc_id, label).

        Calibration uses out-of-fold savings. Exact and near-duplicate texts count once. With no labels every
        score is 0.5, and with a single class scores are biased towards that class.
        """
        with ScratchDir(docs.sparkSession) as scratch:
            return cls.of(
                bounded_sample(join_labels(docs, labels, scratch), limits), window_words
            )

    @classmethod
    def of(cls, sample: Sample, window_words: int) -> ToxicityClassifier:
        """Fit on an existing sample."""
        sample = _deduplicate_sample(sample)
        texts = normalize_texts(sample.texts)
        folds = np.arange(len(texts)) % CALIBRATION_FOLDS
        features = np.zeros((len(texts), 2 + len(SAVINGS_THRESHOLDS)))
        for fold in range(CALIBRATION_FOLDS):
            dictionaries = CompressionDictionaries.train(
                texts, np.where(folds == fold, -1, sample.labels), window_words
            )
            features[folds == fold] = CompressionScorer(dictionaries).measure(
                texts[fold::CALIBRATION_FOLDS]
            )[0]
        prior = np.append([0.0, 1.0], SAVINGS_THRESHOLDS <= 3) * sample.labels.any()
        calibration = Calibration.fit(
            features, sample.labels, sample.weights, prior, stiffness=0.02
        )
        return cls(
            CompressionDictionaries.train(texts, sample.labels, window_words),
            calibration,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1), ``worst_window`` (the first, on ties) and its ``worst_saving``.

        The score depends only on the text and uses all its windows, ignoring case and punctuation, so duplicate
        rows score the same. Texts that are null or have no words are scored with zero savings and get a null
        window. Does not shuffle. Existing columns are kept unless the output columns overwrite them.
        """

        def make_kernel() -> Kernel:
            scorer = CompressionScorer(self.dictionaries)

            def score_texts(texts: pa.Array) -> tuple:
                features, *worst_columns = scorer.measure(normalize_texts(texts))
                return self.calibration.probabilities(features), *worst_columns

            return score_texts

        return annotate(
            docs, "score double, worst_window string, worst_saving int", make_kernel
        )


class CompressionScorer:
    """Extracts features by compressing text windows with both dictionaries."""

    def __init__(self, dictionaries: CompressionDictionaries):
        self._compressors = compressor(dictionaries.toxic), compressor(
            dictionaries.ordinary
        )
        word_pattern = b"[^ ]{1,%d}+" % WORD_BYTES
        self._window = re.compile(
            b"%b(?: ?%b){0,%d}+"
            % (word_pattern, word_pattern, dictionaries.window_words - 1)
        )

    def measure(self, texts: list[bytes]) -> tuple[np.ndarray, list, list]:
        """Return the features, the most toxic window and that window's saving for each normalized text.

        The features are log1p of the smoothed window count, the bytes saved, and the window count per threshold.
        """
        counts = np.zeros((len(texts), 2 + len(SAVINGS_THRESHOLDS)))
        worst_windows = [None] * len(texts)
        worst_savings = [None] * len(texts)
        for row, text in enumerate(texts):
            if windows := self._window.findall(text):
                blocks = [b" %b %b" % (window, PADDING) for window in windows]
                toxic_sizes, ordinary_sizes = (
                    np.fromiter(map(len, map(codec.compress, blocks)), int)
                    for codec in self._compressors
                )
                savings = ordinary_sizes - toxic_sizes
                counts[row] = (
                    len(windows),
                    savings.clip(0).sum(),
                    *(savings[:, None] >= SAVINGS_THRESHOLDS).sum(axis=0),
                )
                worst_index = int(savings.argmax())
                worst_windows[row], worst_savings[row] = windows[worst_index].decode(
                    errors="ignore"
                ), int(savings[worst_index])
        counts[:, 0] += PRIOR_WINDOWS
        return np.log1p(counts), worst_windows, worst_savings


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize case, strip punctuation, and leave a single space before and after each word."""
    return [
        b" ".join([b"", *words, b""]) if (words := text.split()) else b""
        for text in as_bytes(plain(texts))
    ]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor from raw dictionary content. Entropy tables would bias unmatched text towards one dictionary."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=64,
        dict_size=DICTIONARY_BYTES,
        min_match=MIN_MATCH_LENGTH,
        write_content_size=False,
    )
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=parameters)
    # Pad the dictionary, since no match can start in its last eight bytes.
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary + b"\n" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


def _deduplicate_sample(sample: Sample) -> Sample:
    """Keep one text per label and word 4-gram MinHash, so near-duplicates do not make their shared prose look toxic."""
    words = Words.of(plain(sample.texts))
    min_hashes = np.iinfo(np.uint64).max - np.arange(
        len(sample.labels), dtype=np.uint64
    )
    np.minimum.at(min_hashes, *words.gram_hashes(words.hashes(), 4))
    unique_indices = np.sort(
        np.unique(
            np.column_stack([min_hashes, sample.labels.astype(np.uint64)]),
            axis=0,
            return_index=True,
        )[1]
    )
    return Sample(
        sample.texts.take(unique_indices),
        sample.labels[unique_indices],
        sample.weights[unique_indices],
    )


def _train_dictionary(segments: list[bytes]) -> bytes:
    """Train a dictionary sized to fit the segments, repeating them if the trainer needs more input."""
    if not segments:
        return b""
    samples = [segment + b"\n" for segment in segments]
    dict_size = min(
        max(2 * _SEGMENT_BYTES, 16 * sum(map(len, set(segments)))), DICTIONARY_BYTES
    )
    samples *= 1 + dict_size // sum(map(len, samples))
    trained = zstandard.train_dictionary(
        dict_size,
        samples,
        k=_SEGMENT_BYTES,
        d=MIN_MATCH_LENGTH,
        split_point=1.0,
        level=COMPRESSION_LEVEL,
    )
    return trained.as_bytes()
