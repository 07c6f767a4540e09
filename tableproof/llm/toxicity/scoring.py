"""Score documents with a trained toxicity model."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableproof.llm.support.frames import Columns, add_columns, text_bytes
from tableproof.llm.toxicity.compression import CompressionDictionaries


@dataclass(frozen=True)
class Calibration:
    """The savings threshold for toxic windows and the logistic weights for scoring documents."""

    min_saving: int
    weights: tuple[float, ...]

    @staticmethod
    def evidence(counts: np.ndarray, min_saving: int) -> np.ndarray:
        """Build the logistic model's features from `CompressionDictionaries.count_savings` output."""
        n_windows = counts[:, 0]
        n_toxic_windows = counts[:, min_saving]
        bytes_saved = counts[:, min_saving:].sum(axis=1)
        return np.column_stack(
            [np.ones(len(counts)), *np.log1p([n_windows, n_toxic_windows, bytes_saved])]
        )

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Return the probability that each document is toxic."""
        return (
            1 + np.tanh(self.evidence(counts, self.min_saving) @ self.weights / 2)
        ) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A small, picklable model containing everything needed for scoring."""

    dictionaries: CompressionDictionaries
    calibration: Calibration


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, the `predicted` label, and `n_toxic_windows`.

    Scores use every window of the text and no other input, so identical texts get identical
    scores. Null texts and texts without words get the baseline score. No shuffle is required.
    """
    broadcast_dictionaries = documents.sparkSession.sparkContext.broadcast(
        replace(model.dictionaries)
    )
    calibration = model.calibration

    def score_batch(texts: pa.Array) -> Columns:
        counts = broadcast_dictionaries.value.count_savings(texts)
        scores = calibration.scores(counts)
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            counts[:, calibration.min_saving],
        )

    schema = "score double, predicted int, n_toxic_windows bigint"
    return add_columns(documents, [text_bytes(text_col)], score_batch, schema)
