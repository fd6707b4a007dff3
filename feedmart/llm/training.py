"""Shared classifier training utilities: label joins, bounded sampling and calibration."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.tasks import sanitize_text
from feedmart.operators.frames import aggregate, with_columns, union_by_name
from feedmart.sources.scratch import ScratchDir

# Broadcast up to this many labels to avoid shuffling the texts. Larger label sets use a shuffle join.
BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on a training sample: distinct texts (``rows``) and total bytes (``size``)."""

    rows: int = 10_000
    size: int = 12 << 20


@dataclass(frozen=True)
class Sample:
    """Untruncated labelled texts, sorted by hash. ``weights`` restore the original class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def join_labels(docs: DataFrame, labels: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``text`` and ``label`` for the documents labelled 0 or 1 in ``labels`` (doc_id, label).

    Other label values, null ids and ids with conflicting labels are dropped.
    """
    valid_labels = labels.selectExpr(
        "doc_id", "try_cast(label AS int) AS label"
    ).filter("label IN (0, 1)")
    consistent_labels = aggregate(
        valid_labels, ["doc_id"], label="max(label)", lowest="min(label)"
    ).filter("label = lowest")
    if valid_labels.count() <= BROADCAST_LABELS:
        consistent_labels = F.broadcast(consistent_labels)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return scratch.materialize(
        texts.join(consistent_labels, "doc_id").select("text", "label")
    )


def bounded_sample(labelled_docs: DataFrame, limits: SampleLimits) -> Sample:
    """Sample distinct texts from each class in ascending hash order, up to ``limits``.

    Texts larger than a quarter of the per-class byte limit are skipped rather than truncated.
    """
    class_sizes = dict(labelled_docs.groupBy("label").count().collect())
    hashed_docs = with_columns(
        labelled_docs, key="xxhash64(text)", size="octet_length(text)"
    ).filter(f"size <= {limits.size // 4}")
    candidates = hashed_docs.select("label", "key", "size").distinct()
    bottom_k = union_by_name(
        candidates.filter(f"label = {label}").orderBy("key").limit(limits.rows)
        for label in (0, 1)
    ).collect()
    predicates = ["false"]
    for label in (0, 1):
        rows = sorted(row for row in bottom_k if row.label == label)
        n_selected = sum(
            total <= limits.size for total in accumulate(row.size for row in rows)
        )
        if n_selected:
            predicates.append(f"label = {label} AND key <= {rows[n_selected - 1].key}")
    table = (
        hashed_docs.filter(" OR ".join(predicates))
        .dropDuplicates(["label", "key"])
        .toArrow()
    )
    table = table.sort_by([("key", "ascending"), ("label", "ascending")])
    labels = table["label"].to_numpy()
    class_proportions = np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)]) / max(
        1, sum(class_sizes.values())
    )
    weights = (
        len(labels)
        * class_proportions[labels]
        / np.bincount(labels, minlength=2)[labels]
    )
    return Sample(table["text"].combine_chunks(), labels, weights)


@dataclass(frozen=True)
class Calibration:
    """A logistic regression model that maps a text's features to the probability of label 1."""

    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        prior: np.ndarray,
        stiffness: float,
    ) -> Calibration:
        """Fit by Newton's method with step halving. An L2 penalty shrinks slopes towards ``prior``, the intercept towards 0."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        prior_mean = np.append(prior, 0.0)

        def loss(candidate: np.ndarray) -> float:
            log_losses = np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ candidate))
            return (
                weights @ log_losses
                + stiffness * np.square(candidate - prior_mean).sum() / 2
            )

        coefs = prior_mean
        for _ in range(50):
            probs = _sigmoid(design_matrix @ coefs)
            gradient = design_matrix.T @ (weights * (probs - labels)) + stiffness * (
                coefs - prior_mean
            )
            hessian = (
                design_matrix.T * weights * probs * (1 - probs)
            ) @ design_matrix + stiffness * np.eye(len(coefs))
            step = np.linalg.solve(hessian, gradient)
            coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
            if np.abs(step).max() < 1e-8:
                break
        return cls(coefs)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        return _sigmoid(
            (features * self.coefficients[:-1]).sum(axis=1) + self.coefficients[-1]
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
