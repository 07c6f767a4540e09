"""Binary token records: their bytes, their order, and reading them back."""

import io
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException, PythonException

from tableproof.llm.plans.tokens import export_token_records
from tableproof.llm.tokens.framing import CorruptRecordError, encode_frame, read_frame
from tableproof.llm.tokens.records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.llm.vocabularies import batch_tokenizer, encode_reference
from tests.support import assert_same_rows

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((100 - n, generate_text(n, 40)) for n in range(40)),
    *[(-3, "below zero"), (None, "no id"), (7, "same id"), (8, "twice"), (8, "twice")],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with many small shards and a partial file simulating a lost executor."""
    output_dir = tmp_path_factory.mktemp("token records")
    documents_df = create_documents_df(spark, ROWS)
    write_token_records(
        documents_df, str(output_dir), batch_tokenizer(), 2, shard_bytes=999
    )
    (output_dir / "shards" / "000000-0000-lost.records").write_bytes(b"half a rec")
    return output_dir


def test_frame_byte_layout():
    # 0xCBF43926 is the standard check value of CRC-32; rotated by 15 bits it is 0x724D97E8.
    frame = encode_frame(b"123456789")
    assert frame[:8] == struct.pack("<Q", 9) and frame[12:-4] == b"123456789"
    assert frame[-4:] == struct.pack("<I", (0x724D97E8 + 0xA282EAD8) % 2**32)


def test_detects_bit_flip_or_truncation_at_any_offset():
    # The frames are corrupted on purpose.
    frame = encode_frame(b"payload")
    for i in range(len(frame)):
        for corrupted in (
            frame[:i],
            frame[:i] + bytes([frame[i] ^ 64]) + frame[i + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_frame(io.BytesIO(corrupted))


def test_all_rows_round_trip_in_doc_id_order(spark, folder):
    records = sorted(read_token_records(spark, str(folder)).collect())
    assert len(list(folder.glob("shards/*.index"))) > 8
    assert [r.doc_id for r in records] == [
        *sorted(n for n, _ in ROWS if n is not None),
        None,
    ]
    assert [r.start for r in records] == [
        0,
        *accumulate(len(r.token_ids) for r in records),
    ][:-1]
    assert Counter((r.doc_id, *r.token_ids) for r in records) == Counter(
        (doc_id, *encode_reference(text).ids, 2) for doc_id, text in ROWS
    )


def test_shuffled_reads_are_complete_and_deterministic_per_seed(spark, folder):
    def collect_records(df):
        return [(r.doc_id, *r.token_ids) for r in df.collect()]

    baseline, same_seed, other_seed = (
        collect_records(read_shuffled(spark, str(folder), seed)) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    assert Counter(other_seed) == Counter(
        collect_records(read_token_records(spark, str(folder)))
    )


def test_rejects_overwriting_committed_output_and_reading_uncommitted_output(
    spark, folder, tmp_path
):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_records(
            create_documents_df(spark, ROWS), str(folder), batch_tokenizer(), 2
        )
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, str(tmp_path))


def test_large_token_ids_round_trip_and_truncated_shard_raises(spark, tmp_path):
    write_token_records(
        create_documents_df(spark, [(1, None)]),
        str(tmp_path),
        batch_tokenizer(),
        70_000,
    )
    assert read_token_records(spark, str(tmp_path)).collect() == [(0, 1, [70_000])]
    (shard,) = tmp_path.glob("shards/*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    write_token_records(
        create_documents_df(spark, []), str(tmp_path), batch_tokenizer(), 2
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []
    assert read_shuffled(spark, str(tmp_path), 0).collect() == []


def test_sample_documents_match_reference(spark, sample_folder):
    expected, token_offset = [], 0
    for doc_id, text in sorted(
        read_stored_rows(sample_folder, "documents", "doc_id", "text")
    ):
        token_ids = np.array([*encode_reference(text).ids, 2], "<u4")
        expected.append((doc_id, token_offset, len(token_ids), zlib.crc32(token_ids)))
        token_offset += len(token_ids)
    assert_same_rows(export_token_records(spark, sample_folder).collect(), expected)
