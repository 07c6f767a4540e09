"""Pipelines for tokenizing documents, using vocabularies from the `TOKENIZER_DIR` directory."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import alias_columns
from tableproof.llm.tokens.attribution import SENTENCE_PATTERN, count_tokens
from tableproof.llm.tokens.bpe import encode_texts
from tableproof.llm.tokens.merges import RankedVocabulary
from tableproof.llm.tokens.records import read_token_records, write_token_records
from tableproof.llm.tokens.tokenizer import BatchTokenizer, resolve_vocabulary_path
from tableproof.sources.folder import read_table
from tableproof.sources.scratch import create_temp_directory

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2


def count_tokens_by_sentence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens and attribute them to its sentences and line breaks."""
    tokenizer = BatchTokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    token_counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer, SENTENCE_PATTERN
    )
    return token_counts.select(
        "doc_id", "n_tokens", "n_crossing", "n_unattributed", "section_tokens"
    )


def export_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as binary token records, and describe each record as read back."""
    tokenizer = BatchTokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    output_dir = create_temp_directory(spark, "token_records")
    write_token_records(
        read_table(spark, sf_dir, "documents"), output_dir, tokenizer, EOS_TOKEN_ID
    )
    return read_token_records(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        *alias_columns(
            n_tokens="length(token_ids) div 4", ids_crc32="crc32(token_ids)"
        ),
    )


def encode_and_decode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, and hash the token ids and decoded text."""
    vocabulary = RankedVocabulary.from_file(resolve_vocabulary_path(RANKS_FILE))
    return encode_texts(
        read_table(spark, sf_dir, "documents"), vocabulary, decode=True
    ).select(
        "doc_id",
        *alias_columns(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )
