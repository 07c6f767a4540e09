"""Pipelines for detecting toxicity and benchmark contamination in training data."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import alias_columns
from tableproof.llm.decontamination.removal import decontaminate
from tableproof.llm.toxicity.scoring import score_toxicity
from tableproof.llm.toxicity.training import train_toxicity_model
from tableproof.sources.folder import read_table

# DuckDB SQL equivalent of `find_benchmark_leaks`.
BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
           unnest(list_transform(generate_series(1, len(words) - width + 1),
                                 lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (run)
    WHERE i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""


def score_toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    held_out = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(documents, labels.filter(f"NOT {held_out}"))
    return score_toxicity(documents, model).select(
        "doc_id",
        *alias_columns(held_out=held_out),
        "score",
        "predicted",
        "n_toxic_windows",
    )


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram or an entire shorter item."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *alias_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(concat_ws(',', item_ids), 256)",
            contaminated="n_hit > 0",
        ),
    )
