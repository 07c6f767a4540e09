"""Tests for the corpus pipeline, with documents injected to exercise each stage."""

from pathlib import Path

import pytest

import corpus_pipeline
import tableproof
from tableproof.llm import __main__ as command_line
from tableproof.llm.support.storage import checkpoint_result
from tableproof.sources.values import create_local_dataframe
from tests.llm.corpus import (
    make_near_duplicate,
    examples,
    insert_toxic_words,
    generate_text,
)
from tests.llm.vocabularies import library_encoder, vocabulary
from tests.support import collect_by_key

PASSAGE = generate_text(9001, 60)
ITEM = generate_text(9002, 15)
INJECTED_DOCUMENTS = {
    1000: insert_toxic_words(generate_text(1000, 50), 1),
    1001: generate_text(1001, 200),
    1002: generate_text(1001, 200),
    1003: make_near_duplicate(generate_text(1001, 200), 1, 2),
    1004: f"{generate_text(1004, 80)} [{PASSAGE}]",
    1005: f"({PASSAGE}) {generate_text(1005, 80)}",
    1006: f"{generate_text(1006, 80)} <{ITEM}>",
    1007: f"{ITEM} alone",
    1008: None,
    1009: "",
    1010: generate_text(1010, 20_000),
}


def write_corpus(spark, folder, documents):
    labels = [
        (doc_id, int(doc_id % 4 == 0)) for doc_id, _ in documents if doc_id < 1000
    ]
    tables = {
        "documents": create_local_dataframe(
            spark, documents, "doc_id bigint, text string"
        ).selectExpr(
            "*", "bigint(length(text)) AS n_chars", "'mine' AS score", "'mine' AS kept"
        ),
        "labels": create_local_dataframe(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(1, ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    write_corpus(
        spark,
        tmp_path,
        [
            *examples(range(300)),
            *INJECTED_DOCUMENTS.items(),
            (1001, INJECTED_DOCUMENTS[1001]),
        ],
    )
    documents_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    expected_texts, expected_dtypes = (
        dict([*examples(range(300)), *INJECTED_DOCUMENTS.items()]),
        documents_df.dtypes,
    )
    expected_changes = [
        ({*range(0, 300, 4), 1000}, {}),
        ({1002, 1003}, {}),
        (
            set(),
            {key: INJECTED_DOCUMENTS[key].replace(PASSAGE, "") for key in (1004, 1005)},
        ),
        ({1007}, {1006: INJECTED_DOCUMENTS[1006].replace(ITEM, "")}),
    ]
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), (dropped_ids, updated_texts) in zip(
        filter_stages, expected_changes, strict=True
    ):
        documents_df = checkpoint_result(stage(spark, documents_df, str(tmp_path)))
        expected_texts = {
            key: text
            for key, text in (expected_texts | updated_texts).items()
            if key not in dropped_ids
        }
        assert documents_df.dtypes == expected_dtypes
        assert set(map(tuple, documents_df.collect())) == {
            (key, text, None if text is None else len(text), "mine", "mine")
            for key, text in expected_texts.items()
        }
    encoded = collect_by_key(encode(spark, documents_df, str(tmp_path)), "doc_id")
    assert all(row.round_trips for row in encoded.values())
    decode = library_encoder(vocabulary()).decode
    assert {key: decode(row.token_ids) for key, row in encoded.items()} == {
        key: text or "" for key, text in expected_texts.items()
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
        and result_df.isEmpty()
    )


def test_cli_runs_operator(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda cores: spark)
    write_corpus(spark, tmp_path, [(1, ITEM)])
    command_line.main(["find_benchmark_leaks", str(tmp_path), f"{tmp_path}/report"])
    assert spark.read.parquet(f"{tmp_path}/report").first().n_hit == 15


@pytest.mark.parametrize("name", ["tableproof.llm", "corpus_pipeline"])
def test_core_library_does_not_depend_on_llm_operators(name):
    root = Path(tableproof.__file__).parent
    core_files = [
        file for file in root.rglob("*.py") if not file.is_relative_to(root / "llm")
    ]
    assert not [file for file in core_files if name in file.read_text()]
