"""A text classifier using a linear SVM with Naive Bayes features (NBSVM).

Features follow Wang and Manning, "Baselines and Bigrams" (ACL 2012): binary n-gram indicators,
each scaled by its log-count ratio between the two classes. The hinge loss is minimised
by the dual coordinate descent of Hsieh et al. (ICML 2008).

Training uses every labelled text. Texts are hash-partitioned into blocks, a model is fitted on each block as a proxy
for the full dataset, and the models are averaged, as in Zhang, Duchi and Wainwright (JMLR, 2013).

N-grams are extracted from both raw words and word shapes: case, trailing symbol, and
whether a word repeats the previous one. Shape features let the model detect all-caps text, symbol lists and
repetition even in out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedmart.llm.tasks import (
    STRIP_LENGTH,
    annotate,
    freeing_shuffles,
    iter_slices,
    sum_arrays,
)
from feedmart.llm.training import Calibration, join_labels
from feedmart.llm.word_blocks import (
    PARTIAL_SUMS_SCHEMA,
    WEIGHT,
    build_partial_sums,
    sum_vectors,
)
from feedmart.llm.words import Words
from feedmart.operators.frames import aggregate, with_columns, project
from feedmart.sources.scratch import ScratchDir

# Size of the hashed n-gram feature space, which fixes the model size at 8 MB.
HASH_BITS = 20
NUM_FEATURES = 1 << HASH_BITS

WORD_NGRAM_RANGE = (1, 2)
SHAPE_NGRAM_RANGE = (1, 3)
CALIBRATION_FOLDS = 3

# Approximate text bytes per block; its feature vectors take twice that. The block count scales with the training set.
BLOCK_BYTES = 16 << 20

# Per-row overhead added to each text's size, so that short texts also fill up a block.
_ROW_BYTES = 256

# For calibration, margins are bucketed to this many decimal places, and each bucket is reduced to its mean and count.
_MARGIN_DECIMALS = 4

# Models trained together: one per held-out fold, plus one on the full training set.
_NUM_MODELS = CALIBRATION_FOLDS + 1

# Feature indices and values for one text.
SparseFeatureVector = tuple[np.ndarray, np.ndarray]

_SYMBOLS = pa.array([bytes([code]) for code in range(128) if not chr(code).isalnum()])


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: per-feature log-count ratios and weights, and a calibration curve from margins to scores."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        cost: float = 1.0,
        block_bytes: int = BLOCK_BYTES,
    ) -> QualityClassifier:
        """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, label); other labels are ignored.

        N-gram counts use all labelled rows. The SVM is trained on the distinct texts of each class, with
        ``cost`` as the margin violation penalty (C). Scores are calibrated on those texts' out-of-fold margins.
        With no labels every score is 0.5, and with a single class every score is biased towards that class.
        """
        spark = docs.sparkSession
        with freeing_shuffles(spark), ScratchDir(spark) as scratch:
            with ScratchDir(spark) as join_scratch:
                labelled = join_labels(docs, labels, join_scratch)
                texts_by_class = [
                    labelled.filter(f"label = {label}").select("text")
                    for label in (0, 1)
                ]
                ratios = log_count_ratios(
                    *(
                        sum_arrays(texts, _document_frequencies, NUM_FEATURES)
                        for texts in texts_by_class
                    )
                )
                class_sizes = np.array(
                    labelled.selectExpr(
                        "count_if(label = 0)", "count_if(label = 1)"
                    ).first()
                )
                deduplicated = with_columns(
                    labelled.distinct(),
                    key="xxhash64(text)",
                    size=f"octet_length(text) + {_ROW_BYTES}L",
                )
                examples = scratch.materialize(deduplicated, compression="zstd")
            num_blocks = (
                1
                + examples.selectExpr("coalesce(sum(size), 0)").first()[0]
                // block_bytes
            )
            examples = project(
                examples, "text", "label", "key", block=f"pmod(key, {num_blocks})"
            )
            models = _fit_averaged_models(examples, num_blocks, ratios, cost)
            margins = _out_of_fold_margins(examples, ratios, models[:-1])
        calibration = _fit_calibration(margins, class_sizes)
        return cls(
            ratios,
            models[-1, :NUM_FEATURES].astype(np.float32),
            float(models[-1, NUM_FEATURES]),
            calibration,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` and ``score`` (the probability of label 1) without a shuffle.

        Both depend only on the full text, so duplicate rows score the same. If a text is null, empty or has no known
        n-grams, its margin is the bias. Existing columns are preserved unless they share a name with an output column.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        return annotate(
            docs, "margin double, score double", lambda: model_bc.value._score_texts
        )

    def _score_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_indices, feature_indices, values = _extract_features(texts, self.ratios)
        margins = (
            np.bincount(
                text_indices, values * self.weights[feature_indices], len(texts)
            )
            + self.bias
        )
        return margins, self.calibration.probabilities(margins[:, None])


def log_count_ratios(
    negative_counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Compute each feature's positive-to-negative log-count ratio with add-one smoothing, or 0 if it is unseen."""
    seen = negative_counts + positive_counts > 0
    probabilities = [
        (counts + 1) / max(1, counts.sum() + seen.sum())
        for counts in (negative_counts, positive_counts)
    ]
    return np.where(seen, np.log(probabilities[1] / probabilities[0]), 0).astype(
        np.float32
    )


def fit_linear_svm(
    vectors: Sequence[SparseFeatureVector],
    targets: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Each step sets one example's dual variable to its optimum between 0 and ``cost``. Training stops early
    after a pass in which no projected gradient exceeds the tolerance.
    """
    weights, bias = np.zeros(NUM_FEATURES), 0.0
    duals = [0.0] * len(vectors)
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_violation = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            (feature_indices, values), target = vectors[i], float(targets[i])
            gradient = target * (float(weights[feature_indices] @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if delta := (dual - duals[i]) * target:
                weights[feature_indices] += delta * values
                bias += delta
                duals[i] = dual
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights, bias


def _fit_averaged_models(
    examples: DataFrame, num_blocks: int, ratios: np.ndarray, cost: float
) -> np.ndarray:
    """Fit the models on each block and average them. Return one row per model: its weights followed by its bias."""
    ratios_bc = examples.sparkSession.sparkContext.broadcast(ratios)

    def fit_block(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            table, [("key", "ascending"), ("label", "ascending")]
        ).to_numpy()
        batches = (
            texts for chunk in table["text"].chunks for texts in iter_slices(chunk)
        )
        vectors = [
            vector
            for texts in batches
            for vector in _build_sparse_vectors(texts, ratios_bc.value)
        ]
        targets = 2.0 * table["label"].to_numpy() - 1
        folds = np.arange(len(order)) % CALIBRATION_FOLDS
        coefficients = np.empty((NUM_FEATURES + 1, _NUM_MODELS), WEIGHT)
        for model_index in range(_NUM_MODELS):
            train_indices = order[folds != model_index]
            # Scale the cost by the block count, so that one block's loss has the weight of the full dataset's.
            solution = fit_linear_svm(
                [vectors[i] for i in train_indices],
                targets[train_indices],
                cost * num_blocks,
            )
            (
                coefficients[:NUM_FEATURES, model_index],
                coefficients[NUM_FEATURES, model_index],
            ) = solution
        indices = np.flatnonzero(coefficients.any(axis=1))
        shard_ids, shard_starts = np.unique(indices // STRIP_LENGTH, return_index=True)
        return build_partial_sums(
            shard_ids,
            indices % STRIP_LENGTH,
            coefficients[indices],
            np.append(shard_starts, len(indices)),
        )

    totals = np.zeros((_NUM_MODELS, NUM_FEATURES + 1))
    for row in sum_vectors(
        examples.groupBy("block").applyInArrow(fit_block, PARTIAL_SUMS_SCHEMA),
        _NUM_MODELS,
    ).collect():
        start = row.shard * STRIP_LENGTH
        sums = np.frombuffer(row.vectors, WEIGHT).reshape(-1, _NUM_MODELS)
        totals[:, start : start + len(sums)] = sums.T
    ratios_bc.destroy()
    totals /= num_blocks
    return totals


def _out_of_fold_margins(
    examples: DataFrame, ratios: np.ndarray, models: np.ndarray
) -> pa.Table:
    """Count ``texts`` by ``label`` and ``margin``, scoring each text with the model that held out its fold."""
    models_bc = examples.sparkSession.sparkContext.broadcast((ratios, models))

    def compute_margins(texts: pa.Array) -> list[list[np.ndarray]]:
        log_ratios, weights = models_bc.value
        return [
            [
                weights.take(indices, axis=1) @ values + weights[:, NUM_FEATURES]
                for indices, values in _build_sparse_vectors(texts, log_ratios)
            ]
        ]

    fold_expr = f"(row_number() OVER (PARTITION BY block ORDER BY key, label) - 1) % {CALIBRATION_FOLDS}"
    scored = annotate(examples, "margins array<double>", lambda: compute_margins).drop(
        "text"
    )
    out_of_fold = project(scored, "label", margin=f"margins[{fold_expr}]")
    # Average as decimals so that the result does not depend on row order.
    mean_expr = "double(avg(CAST(margin AS decimal(28, 18))))"
    buckets = aggregate(
        out_of_fold,
        ["label", f"round(margin, {_MARGIN_DECIMALS}) AS step"],
        margin=mean_expr,
        texts="count(*)",
    )
    histogram = buckets.toArrow().sort_by(
        [("label", "ascending"), ("step", "ascending")]
    )
    models_bc.destroy()
    return histogram


def _fit_calibration(histogram: pa.Table, class_sizes: np.ndarray) -> Calibration:
    """Fit the calibration curve on the distinct texts' margins, weighting each class by its share of labelled rows."""
    labels, counts, margins = (
        histogram[name].to_numpy() for name in ("label", "texts", "margin")
    )
    class_priors = class_sizes / max(1, class_sizes.sum())
    weights = (
        counts
        * counts.sum()
        * class_priors[labels]
        / np.bincount(labels, counts, 2)[labels]
    )
    return Calibration.fit(
        margins[:, None], labels, weights, prior=np.array([3.0]), stiffness=0.5
    )


def _build_sparse_vectors(
    texts: pa.Array, ratios: np.ndarray
) -> list[SparseFeatureVector]:
    text_indices, feature_indices, values = _extract_features(texts, ratios)
    split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
    parts = (
        np.split(feature_indices.astype(np.int32), split_points),
        np.split(values.astype(np.float32), split_points),
    )
    return list(zip(*parts, strict=True))


def _extract_features(
    texts: pa.Array, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram indicators scaled by their log-count ratios and L2-normalised per text, in COO format."""
    text_indices, feature_indices = _hash_ngrams(texts)
    values = ratios[feature_indices].astype(float)
    norms = np.sqrt(np.bincount(text_indices, values * values, len(texts)))
    return (
        text_indices,
        feature_indices,
        values / np.maximum(norms, 1e-12)[text_indices],
    )


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    return np.bincount(_hash_ngrams(texts)[1], minlength=NUM_FEATURES)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams and return the distinct (text index, feature index) pairs in ascending order."""
    words = Words.of(texts)
    word_hashes = words.hashes()
    shapes = _encode_word_shapes(words)
    ngrams = [words.gram_hashes(word_hashes, n) for n in WORD_NGRAM_RANGE]
    ngrams += [words.gram_hashes(shapes, n) for n in SHAPE_NGRAM_RANGE]
    pairs = [
        text_indices << HASH_BITS
        | (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        for text_indices, hashes in ngrams
    ]
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> HASH_BITS, pairs & (NUM_FEATURES - 1)


def _encode_word_shapes(words: Words) -> np.ndarray:
    last_bytes = pc.binary_slice(words.distinct.cast(pa.binary()), -1)
    codes = (
        pc.index_in(last_bytes, value_set=_SYMBOLS)
        .fill_null(len(_SYMBOLS))
        .to_numpy()
        .astype(np.int64)
    )
    for has_case in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        codes = 2 * codes + has_case(words.distinct).to_numpy(zero_copy_only=False)
    is_repeat = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    return ((2 * codes[words.ids] + is_repeat) << 8).astype(np.uint64)
