"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns and keep `n_chars` in sync with the text. `sf_dir` is a
directory containing the `documents`, `labels` and `benchmark` tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from tableproof.llm.decontamination.removal import decontaminate
from tableproof.llm.jaccard.join import drop_near_duplicates
from tableproof.llm.plans.tokens import RANKS_FILE
from tableproof.llm.repeats.dedup import remove_repeated_substrings
from tableproof.llm.support.frames import text_bytes
from tableproof.llm.support.storage import CheckpointStore, working_steps
from tableproof.llm.tokens.bpe import encode_texts
from tableproof.llm.tokens.merges import RankedVocabulary
from tableproof.llm.tokens.tokenizer import resolve_vocabulary_path
from tableproof.llm.toxicity.scoring import score_toxicity
from tableproof.llm.toxicity.training import train_toxicity_model
from tableproof.session import start_session
from tableproof.sources.folder import read_table
from tableproof.sources.scratch import scratch_scope, create_temp_directory

# Documents whose fraction of contaminated words exceeds this threshold are dropped entirely.
MAX_CONTAMINATION_RATIO = 0.5


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents predicted to be toxic."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_wrap_in_struct(docs), model)
        .filter("predicted = 0")
        .select("document.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents that become blank."""
    deduplicated_df = remove_repeated_substrings(_wrap_in_struct(docs))
    filtered_df = deduplicated_df.filter(
        r"size(repeated_spans) = 0 OR string(kept) RLIKE r'\S'"
    )
    return _unwrap_with_updated_text(
        filtered_df, changed="size(repeated_spans) > 0", text="string(kept)"
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark and drop heavily contaminated documents."""
    decontaminated_df = decontaminate(
        _wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    filtered_df = decontaminated_df.filter(
        f"n_hit <= {MAX_CONTAMINATION_RATIO} * n_words"
    )
    return _unwrap_with_updated_text(
        filtered_df, changed="n_hit > 0", text="clean_text"
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text has no tokens."""
    vocabulary = RankedVocabulary.from_file(resolve_vocabulary_path(RANKS_FILE))
    return encode_texts(docs, vocabulary, decode=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_bytes("text")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, checkpointing each result to Parquet.

    Null and empty texts pass through every stage unchanged, and empty input gives empty output.
    Only the final result is retained, in the shared directory, until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    final_store = CheckpointStore(create_temp_directory(spark, "corpus"))
    with working_steps(spark) as intermediate_store:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            checkpoint_store = (
                final_store if stage_number == len(STAGES) else intermediate_store
            )
            with scratch_scope(spark):
                docs = checkpoint_store.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the token IDs as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="the folder that holds the Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    arguments = parser.parse_args()
    run(start_session(arguments.local), arguments.folder).write.parquet(
        arguments.output
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest the document columns in a struct so operator output columns cannot overwrite them."""
    return docs.select(struct("*").alias("document"), "text")


def _unwrap_with_updated_text(df: DataFrame, changed: str, text: str) -> DataFrame:
    """Flatten the document struct, updating `text` and `n_chars` where `changed` is true."""
    document = col("document")
    for field in df.schema["document"].dataType:
        if update_expr := {"text": text, "n_chars": f"length({text})"}.get(field.name):
            value = expr(f"if({changed}, {update_expr}, document.{field.name})").cast(
                field.dataType
            )
            document = document.withField(field.name, value)
    return df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    main()
