"""Find candidate toxic windows and attribute document labels to them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns
from tableproof.llm.support.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from tableproof.llm.support.frames import (
    Columns,
    add_columns,
    iter_batch_slices,
    map_partitions,
)
from tableproof.llm.toxicity.compression import split_into_windows

_MAX_WINDOW_WORD_LENGTH = 64
_ATTRIBUTION_ITERATIONS = 3


def count_document_frequencies(
    examples: DataFrame, width: int, folds: int
) -> DataFrame:
    """Count the `toxic` and `ordinary` examples that contain each `window`.

    Both columns are arrays: one count excluding each `fold`, then the count over all examples.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, *label_and_fold in iter_batch_slices(batches, 4 << 20):
            windows, offsets = split_into_windows(texts, width)
            encoded = windows.dictionary_encode()
            row_indices, codes = _distinct_pairs(
                offsets_to_row_indices(offsets), encoded.indices.to_numpy()
            )
            shape = (len(encoded.dictionary), 2, folds)
            multi_index = (
                codes,
                *(column.to_numpy()[row_indices] for column in label_and_fold),
            )
            flat_indices, doc_counts = np.unique(
                np.ravel_multi_index(multi_index, shape), return_counts=True
            )
            code, label, fold = np.unravel_index(flat_indices, shape)
            yield encoded.dictionary.take(code), label, fold, doc_counts

    def build_totals_expr(label: int) -> str:
        sums = (
            f"sum(if(label = {label} AND fold != {n}, holders, 0))"
            for n in range(folds + 1)
        )
        return f"array({', '.join(sums)})"

    schema = "window binary, label int, fold int, holders bigint"
    return (
        map_partitions(
            examples.selectExpr("text", "int(toxic)", "fold"), count_partition, schema
        )
        .filter(f"length(window) <= {_MAX_WINDOW_WORD_LENGTH * width}")
        .groupBy("window")
        .agg(*alias_columns(toxic=build_totals_expr(1), ordinary=build_totals_expr(0)))
    )


def add_candidate_ids(
    examples: DataFrame, candidates: pa.Array, width: int, max_candidates: int
) -> DataFrame:
    """Add `suspects`: the indices of the first `max_candidates` candidates each example contains."""

    def find_candidates(texts: pa.Array) -> Columns:
        windows, offsets = split_into_windows(texts, width)
        ids = (
            pc.index_in(windows, candidates.cast(windows.type)).fill_null(-1).to_numpy()
        )
        row_indices, ids = _distinct_pairs(
            offsets_to_row_indices(offsets)[ids >= 0], ids[ids >= 0]
        )
        within_limit = (
            np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices)
            < max_candidates
        )
        return [
            list_array(
                ids[within_limit],
                np.searchsorted(row_indices[within_limit], np.arange(len(offsets))),
            )
        ]

    return add_columns(examples, ["text"], find_candidates, "suspects array<int>")


def compute_attribution(
    candidates_by_example: pa.Array, support: np.ndarray
) -> np.ndarray:
    """Iteratively split each toxic example's unit weight among its candidate windows.

    Shares are proportional to the current attribution, which is initialized from `support`.
    Candidates with zero support are excluded. The many harmless words that occur only in
    near-duplicates of one toxic text end up with almost no attribution.
    """
    candidates = candidates_by_example.flatten().to_numpy()
    examples = offsets_to_row_indices(
        lengths_to_offsets(candidates_by_example.value_lengths().to_numpy())
    )
    has_support = support[candidates] > 0
    candidates = candidates[has_support]
    examples = examples[has_support]
    attribution = support.astype(np.float64)
    for _ in range(_ATTRIBUTION_ITERATIONS):
        shares = (
            attribution[candidates]
            / np.bincount(examples, attribution[candidates])[examples]
        )
        attribution = np.bincount(candidates, shares, minlength=len(support))
    return attribution


def _distinct_pairs(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(row_indices << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
