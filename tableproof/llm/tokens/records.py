"""Write tokenized documents as sharded binary records and read them sequentially or shuffled.

    <folder>/shards/<name>.records   records in the `framing` format
    <folder>/shards/<name>.index     byte offset of each record
    <folder>/manifest/               Parquet: one row per shard

Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one
attempt. Readers use the manifest, so they never see orphaned files from a lost executor.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64

from tableproof.functions.expressions import alias_columns, quoted
from tableproof.llm.support.arrays import (
    SLICE_SIZE,
    binary_array,
    list_array,
    lengths_to_offsets,
    iter_python_rows,
)
from tableproof.llm.support.frames import (
    Columns,
    iter_batch_slices,
    map_partitions,
    text_bytes,
)
from tableproof.llm.support.storage import open_location
from tableproof.llm.tokens.framing import (
    TokenSequence,
    encode_frame,
    read_frame,
    read_sequences,
    serialize,
)
from tableproof.llm.tokens.tokenizer import BatchTokenizer
from tableproof.operators.ordering import add_running_totals
from tableproof.sources import files

_MANIFEST_SCHEMA = (
    "task int, number int, name string, n_records bigint, n_tokens bigint"
)
_BUFFER_BYTES = 1 << 20
# Bytes of records that a shuffled read buffers, one shard at a time, before yielding them.
_FETCH_BYTES = 16 << 20


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer: BatchTokenizer,
    eos_token_id: int,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 256 << 20,
) -> None:
    """Write one record per document, sorted by id, with its tokens followed by `eos_token_id`.

    `folder` must be accessible to all executors and must not already contain a manifest.
    A null or empty text produces only the EOS token. Every row is written: null ids sort last,
    and duplicate ids are ordered by a hash of the text. Records are never split, so a shard may
    exceed `shard_bytes` by up to one record. Texts are shuffled once; tokens are never shuffled.
    """
    if not 0 <= eos_token_id < 2**31:
        raise ValueError(f"the end id must be from 0 to 2**31 - 1, not {eos_token_id}")
    spark = documents.sparkSession
    folder, tokenizer_bc = files.qualify_path(
        spark, folder
    ), spark.sparkContext.broadcast(tokenizer)
    token_dtype = "<u2" if max(tokenizer.largest_id, eos_token_id) < 2**16 else "<u4"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenSequence]:
        for texts, doc_ids in iter_batch_slices(batches):
            ids, offsets = tokenizer_bc.value.encode(texts)
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(token_dtype)
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (start, end) in zip(doc_ids.to_pylist(), bounds):
                yield TokenSequence(doc_id, ids_with_eos[start:end])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        sequences = encode_batches(batches)
        for shard_number, first in enumerate(sequences):
            name = f"{partition_id:06}-{shard_number:04}-{uuid.uuid4().hex}"
            counts = _write_shard(
                f"{folder}/shards/{name}", chain([first], sequences), shard_bytes
            )
            yield [[value] for value in (partition_id, shard_number, name, *counts)]

    df = documents.select(
        *alias_columns(
            text=text_bytes(text_col), doc_id=f"bigint({quoted(doc_id_col)})"
        )
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_records(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read all records as `start`, `doc_id` and `token_ids` columns, verifying checksums.

    `start` is the total number of tokens in all preceding records. If `packed` is set, the ids
    are returned as a little-endian int32 buffer for tensor libraries instead of as an array.
    """
    folder, manifest = files.qualify_path(spark, folder), _read_manifest(spark, folder)
    keyed_df = manifest.selectExpr("*", "struct(task, number) AS place")
    offsets_df = add_running_totals(keyed_df, [], "place", ["n_tokens"])

    def read_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, TokenSequence]]:
        for name, n_records, start in iter_python_rows(batches):
            file_system, path = open_location(f"{folder}/shards/{name}.records")
            with io.BufferedReader(
                file_system.open_input_stream(path), _BUFFER_BYTES
            ) as file:
                for sequence in read_sequences(file, n_records):
                    yield start, sequence
                    start += len(sequence.token_ids)

    return map_partitions(
        offsets_df.select("name", "n_records", "n_tokens_before").repartition(
            manifest.count() or 1
        ),
        lambda batches: _to_column_batches(read_shards(batches), packed),
        f"start bigint, doc_id bigint, token_ids {'binary' if packed else 'array<int>'}",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read every record once, ordered by a pseudorandom `draw` column derived from `seed`.

    Only the index entries are shuffled; each record is then fetched by its offset.
    """
    folder, manifest = files.qualify_path(spark, folder), _read_manifest(spark, folder)

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (name,) in iter_python_rows(batches):
            file_system, path = open_location(f"{folder}/shards/{name}.index")
            with file_system.open_input_stream(path) as file:
                offsets = np.frombuffer(read_frame(file), "<u8")
            yield pa.repeat(name, len(offsets) - 1), offsets[:-1], np.diff(offsets)

    def fetch_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, TokenSequence]]:
        for batch in batches:
            chunk_ids = lengths_to_offsets(batch["size"].to_numpy()) // _FETCH_BYTES
            for _, rows in groupby(
                zip(chunk_ids, iter_python_rows([batch])), itemgetter(0)
            ):
                sort_keys = {(name, offset): key for _, (name, offset, _, key) in rows}
                records = _fetch_records(folder, sort_keys)
                yield from (
                    (key, records[location]) for location, key in sort_keys.items()
                )

    shard_names = manifest.select("name").repartition(manifest.count() or 1)
    index_df = map_partitions(
        shard_names, read_indexes, "name string, offset bigint, size bigint"
    )
    shuffled_df = index_df.withColumn(
        "draw", xxhash64(lit(seed), "name", "offset")
    ).orderBy("draw")
    return map_partitions(
        shuffled_df,
        lambda batches: _to_column_batches(fetch_sequences(batches)),
        "draw bigint, doc_id bigint, token_ids array<int>",
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished token records")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _write_shard(
    uri: str, sequences: Iterator[TokenSequence], shard_bytes: int
) -> tuple[int, int]:
    """Write sequences until the shard reaches `shard_bytes`; return its record and token counts."""
    file_system, path = open_location(uri)
    file_system.create_dir(path.rpartition("/")[0])
    offsets, n_tokens = [0], 0
    with file_system.open_output_stream(
        f"{path}.records", buffer_size=_BUFFER_BYTES
    ) as file:
        for sequence in sequences:
            offsets.append(offsets[-1] + file.write(encode_frame(serialize(sequence))))
            n_tokens += len(sequence.token_ids)
            if offsets[-1] >= shard_bytes:
                break
    with file_system.open_output_stream(f"{path}.index") as file:
        file.write(encode_frame(np.array(offsets, "<u8").tobytes()))
    return len(offsets) - 1, n_tokens


def _fetch_records(
    folder: str, locations: Iterable[tuple[str, int]]
) -> dict[tuple[str, int], TokenSequence]:
    """Fetch the records at the given (shard name, offset) locations, opening each shard once."""
    records = {}
    for name, shard_locations in groupby(sorted(locations), itemgetter(0)):
        file_system, path = open_location(f"{folder}/shards/{name}.records")
        with file_system.open_input_file(path) as file:
            for _, offset in shard_locations:
                file.seek(offset)
                (records[name, offset],) = read_sequences(file, 1)
    return records


def _to_column_batches(
    records: Iterator[tuple[int, TokenSequence]], packed: bool = False
) -> Iterator[Columns]:
    """Yield columnar batches of sort keys, document ids and token ids, bounded by token count."""
    for first in records:
        rows, n_tokens = [], 0
        for sort_key, sequence in chain([first], records):
            rows.append((sort_key, *sequence))
            if (n_tokens := n_tokens + len(sequence.token_ids)) >= SLICE_SIZE:
                break
        sort_keys, doc_ids, tokens = zip(*rows)
        flat = np.concatenate(tokens).astype("<i4")
        offsets = lengths_to_offsets(map(len, tokens))
        ids = (
            binary_array(flat, offsets * flat.itemsize)
            if packed
            else list_array(flat, offsets)
        )
        yield sort_keys, doc_ids, ids
