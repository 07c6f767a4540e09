"""Calibrate toxicity thresholds on the out-of-fold compression savings of labelled examples."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableproof.llm.support.frames import Columns, add_columns
from tableproof.llm.toxicity.compression import (
    MAX_COMPRESSION_SAVING,
    CompressionDictionaries,
)
from tableproof.llm.toxicity.scoring import Calibration

_RIDGE_PENALTY = 0.1


def calibrate(
    examples: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> Calibration:
    """Fit a logistic regression for each minimum-saving threshold and select the lowest loss.

    `examples` must have `text`, `toxic` and `fold` columns. `fold_dictionaries[i]` contains the
    dictionaries trained with fold `i` held out.
    """
    rows = sorted(
        _add_out_of_fold_counts(examples, fold_dictionaries)
        .select("toxic", "counts")
        .collect()
    )
    labels = np.array([toxic for toxic, _ in rows], np.float64)
    if len(set(labels)) < 2:
        return Calibration(
            MAX_COMPRESSION_SAVING, (-np.log(2 + len(rows)), 0.0, 0.0, 0.0)
        )
    counts = np.array([counts for _, counts in rows])
    fits = {
        min_saving: _fit_logistic(Calibration.evidence(counts, min_saving), labels)
        for min_saving in range(1, MAX_COMPRESSION_SAVING + 1)
    }
    best_min_saving = min(fits, key=fits.get)
    return Calibration(best_min_saving, fits[best_min_saving][1])


def _add_out_of_fold_counts(
    examples: DataFrame, fold_dictionaries: Sequence[CompressionDictionaries]
) -> DataFrame:
    dictionaries_bc = examples.sparkSession.sparkContext.broadcast(fold_dictionaries)

    def compute_counts(texts: pa.Array, folds: pa.Array) -> Columns:
        counts = np.zeros((len(texts), MAX_COMPRESSION_SAVING + 1), np.int64)
        for fold in folds.unique().to_pylist():
            held_out = folds.to_numpy() == fold
            counts[held_out] = dictionaries_bc.value[fold].count_savings(
                texts.filter(held_out)
            )
        return [counts.tolist()]

    return add_columns(
        examples, ["text", "fold"], compute_counts, "counts array<bigint>"
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression by Newton's method; return the loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + _RIDGE_PENALTY * weights
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    margins = features @ weights * (2 * labels - 1)
    return np.logaddexp(
        0, -margins
    ).sum() + _RIDGE_PENALTY * weights @ weights / 2, tuple(weights.tolist())
