"""Train the two compression dictionaries on labelled documents and calibrate their thresholds.

Labels apply to whole documents, but most of a toxic document is non-toxic text. A dictionary
trained on whole toxic documents would barely differ from the non-toxic one. The toxic dictionary
is therefore trained on the windows that best explain the labels, and the non-toxic dictionary on
windows from non-toxic documents.

Toxic labels are scarce, so each is used for both training and calibration. The final dictionaries
are trained on all examples, and the thresholds are calibrated on out-of-fold compression savings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, broadcast, xxhash64

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.llm.support.arrays import python_values
from tableproof.llm.support.frames import text_bytes
from tableproof.llm.support.storage import CheckpointStore, working_steps
from tableproof.llm.toxicity.calibration import calibrate
from tableproof.llm.toxicity.compression import (
    CompressionDictionaries,
    train_dictionary,
)
from tableproof.llm.toxicity.scoring import ToxicityModel
from tableproof.llm.toxicity.suspects import (
    count_document_frequencies,
    compute_attribution,
    add_candidate_ids,
)

_FOLDS = 4
# A window is a candidate if it occurs in multiple toxic examples and they make up at least this
# fraction of the examples containing it.
_MIN_CANDIDATE_TOXIC_RATIO = 0.7
# Minimum attribution, as a fraction of one label, for a candidate to enter the toxic dictionary.
_MIN_ATTRIBUTION = 0.2


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits, which also bound the amount of data collected to the driver."""

    # Maximum number of labelled documents, sampled by a hash of their id.
    max_examples: int = 20_000
    # Maximum number of distinct windows per class, and of candidate windows per example.
    max_windows: int = 20_000
    max_suspects_per_example: int = 256
    dictionary_bytes: int = 32 << 10
    window_words: int = 1


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the full text of labelled documents (1 for toxic, 0 for non-toxic).

    Null ids and null labels are ignored. An id with conflicting labels is treated as toxic, an id
    with multiple texts uses the lexicographically greatest, and identical texts are deduplicated.
    Without examples of both classes, the model predicts that nothing is toxic.
    """
    valid_labels = labels.select(
        *alias_columns(id=quoted(id_col), toxic=f"int({quoted(label_col)}) > 0")
    ).dropna()
    ordered_labels = (
        valid_labels.groupBy("id")
        .agg(*alias_columns(toxic="max(toxic)"))
        .orderBy(xxhash64("id"))
    )
    texts = documents.select(
        *alias_columns(id=quoted(id_col), text=text_bytes(text_col))
    )
    with working_steps(documents.sparkSession) as checkpoints:
        examples = checkpoints.store(
            texts.join(broadcast(ordered_labels.limit(config.max_examples)), "id")
            .groupBy("id", "toxic")
            .agg(*alias_columns(text="max(text)"))
            .groupBy("text")
            .agg(*alias_columns(toxic="max(toxic)"))
            .select("*", *alias_columns(fold=f"pmod(xxhash64(text), {_FOLDS})"))
        )
        *fold_dictionaries, final_dictionaries = _train_dictionaries(
            examples, config, checkpoints
        )
        return ToxicityModel(final_dictionaries, calibrate(examples, fold_dictionaries))


def _train_dictionaries(
    examples: DataFrame, config: TrainingConfig, checkpoints: CheckpointStore
) -> Iterator[CompressionDictionaries]:
    """Yield a dictionary pair for each held-out fold, then a pair trained on all examples."""
    width = config.window_words
    size = config.dictionary_bytes
    is_candidate = f"t >= greatest(2, {_MIN_CANDIDATE_TOXIC_RATIO} * (t + o))"
    weight_cols = alias_columns(
        support=f"zip_with(toxic, ordinary, (t, o) -> if({is_candidate}, t, 0))",
        frequency=f"zip_with(toxic, ordinary, (t, o) -> if({is_candidate}, 0, o))",
    )
    windows = checkpoints.store(
        count_document_frequencies(examples, width, _FOLDS).select(
            "window", *weight_cols
        )
    )
    common_windows, frequencies = _top_windows_by_weight(
        windows, "frequency", config.max_windows
    )
    candidates, supports = _top_windows_by_weight(
        windows, "support", config.max_windows
    )
    example_candidates = (
        add_candidate_ids(
            examples.filter("toxic"), candidates, width, config.max_suspects_per_example
        )
        .select("fold", "suspects")
        .toArrow()
    )
    for fold, (support, frequency) in enumerate(zip(supports, frequencies)):
        train_candidates = example_candidates.filter(pc.field("fold") != fold)[
            "suspects"
        ].combine_chunks()
        is_toxic = compute_attribution(train_candidates, support) >= _MIN_ATTRIBUTION
        toxic = _build_training_samples(candidates, support * is_toxic)
        ordinary = _build_training_samples(common_windows, frequency)
        yield CompressionDictionaries(
            train_dictionary(toxic, size), train_dictionary(ordinary, size), width
        )


def _top_windows_by_weight(
    windows: DataFrame, weights_col: str, max_windows: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top `max_windows` windows by weight and a weight matrix with a row per dictionary."""
    max_weight = array_max(weights_col)
    weighted = windows.select("window", weights_col).filter(max_weight > 0)
    top = weighted.orderBy(max_weight.desc(), "window").limit(max_windows).toArrow()
    top_windows, weight_lists = (column.combine_chunks() for column in top.columns)
    return top_windows, weight_lists.flatten().to_numpy().reshape(-1, _FOLDS + 1).T


def _build_training_samples(windows: pa.Array, doc_counts: np.ndarray) -> list[bytes]:
    """Build samples of shuffled windows, repeating each according to its log document frequency."""
    repeats = np.ceil(4 * np.log2(1 + doc_counts)).astype(np.int64)
    shuffled_indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(windows)), repeats)
    )
    values = python_values(windows.take(shuffled_indices))
    return [
        b" %b " % b" ".join(values[start : start + 8])
        for start in range(0, len(values), 8)
    ]
