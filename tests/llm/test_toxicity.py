"""Tests for toxicity scoring, evaluated by accuracy on held-out documents."""

import pickle
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from tableproof.llm.plans.filtering import score_toxic_documents
from tableproof.llm.toxicity.compression import split_into_windows
from tableproof.llm.toxicity.scoring import score_toxicity
from tableproof.llm.toxicity.suspects import count_document_frequencies
from tableproof.llm.toxicity.training import TrainingConfig, train_toxicity_model
from tableproof.sources.values import create_local_dataframe
from tests.llm.corpus import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    create_documents_df,
    make_near_duplicate,
    examples,
    insert_toxic_words,
    generate_text,
    read_stored_rows,
)
from tests.support import compute_roc_auc, collect_by_key

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    base_text = insert_toxic_words(" ".join(f"harmless{n}" for n in range(150)), 0)
    rows = [
        *examples(range(400)),
        *((4 * n, make_near_duplicate(base_text, n, 2)) for n in range(100, 110)),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (4, 0),
        (900, 1),
        (901, 0),
        (12345, 1),
        *labels[:9],
    ]
    documents_df = create_documents_df(
        spark, [*rows, *rows[:9], (None, "x"), (900, None), (901, " ")]
    )
    return train_toxicity_model(
        documents_df,
        create_local_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_windows_cover_every_word():
    windows, offsets = split_into_windows(
        pa.array(["One, two THREE é", None, "four"]), 3
    )
    assert windows.to_pylist() == [b"one two three", "é".encode(), b"four"]
    assert offsets.tolist() == [0, 2, 2, 3]


def test_counts_out_of_fold_and_total_document_frequencies(table):
    rows = [(b"a b b", True, 0), (b"a", True, 1), (b"a c", False, 1), (b"", False, 0)]
    labelled_df = table("text binary, toxic boolean, fold int", *rows)
    frequencies = count_document_frequencies(labelled_df, width=1, folds=2).collect()
    assert {bytes(row.window): (row.toxic, row.ordinary) for row in frequencies} == {
        b"a": ([1, 1, 2], [1, 0, 1]),
        b"b": ([0, 1, 1], [0, 0, 0]),
        b"c": ([0, 0, 0], [1, 0, 1]),
    }


def test_learns_toxic_word_from_two_examples_regardless_of_fold(spark, table):
    # Each synthetic toxic word appears in only two toxic examples.
    rare_words = [
        "".join(random.Random(n).choices("chjpqtvwxyz", k=9)) for n in range(12)
    ]
    rare_word_rows = [
        (4 * n, f"{generate_text(n, 40)} {rare_words[n % 12]}") for n in range(100, 124)
    ]
    rows = [*examples(range(400)), *rare_word_rows]
    labels_df = table(
        LABELS_SCHEMA, *((doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows)
    )
    model = train_toxicity_model(create_documents_df(spark, rows), labels_df)
    scored = score_toxicity(
        create_documents_df(spark, enumerate(rare_words)), model
    ).collect()
    assert [row.n_toxic_windows for row in scored] == [1] * 12


def test_unpickled_model_classifies_held_out_documents(spark, model):
    restored_model = pickle.loads(pickle.dumps(model))
    scored = score_toxicity(
        create_documents_df(spark, examples(range(1000, 1200))), restored_model
    ).collect()
    assert sum(row.predicted != (row.doc_id % 4 == 0) for row in scored) <= 2


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 30_000)} {' '.join(TOXIC_WORDS * 8).upper()}!",
    ]
    scored = collect_and_check_passthrough(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({(row.text, row.score) for row in scored}) == len(set(texts))
    assert [row.doc_id for row in scored if row.predicted] == [len(texts) - 1]
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(40)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, table, labels):
    documents_df = create_documents_df(spark, examples(range(40)))
    model = train_toxicity_model(
        documents_df, table(LABELS_SCHEMA, *labels), TrainingConfig(max_examples=30)
    )
    assert {row.predicted for row in score_toxicity(documents_df, model).collect()} == {
        0
    }


def test_auc_recall_and_precision_on_held_out_sample_documents(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    scored = collect_by_key(score_toxic_documents(spark, folder), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % key) % 5 == 0)
        for key, row in scored.items()
    )
    labels = read_stored_rows(folder, "labels", "doc_id", "toxic")
    non_toxic_scores, toxic_scores = (
        [
            scored[key].score
            for key, label in labels
            if label == target_label and scored[key].held_out
        ]
        for target_label in (0, 1)
    )
    true_positives, false_positives = (
        sum(score >= 0.5 for score in scores)
        for scores in (toxic_scores, non_toxic_scores)
    )
    assert compute_roc_auc(toxic_scores, non_toxic_scores) > 0.95
    assert true_positives >= 0.8 * len(toxic_scores) and true_positives >= 0.9 * (
        true_positives + false_positives
    )
