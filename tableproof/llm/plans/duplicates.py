"""Pipelines for detecting repeated passages and near-duplicate documents."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import alias_columns
from tableproof.llm.jaccard.join import group_near_duplicates
from tableproof.llm.repeats.dedup import remove_repeated_substrings
from tableproof.sources.folder import read_table

# DuckDB SQL equivalent of `find_near_duplicates`.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def find_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the rest."""
    documents = read_table(spark, sf_dir, "documents")
    return remove_repeated_substrings(
        documents, length=200, whole_characters=False
    ).select(
        "doc_id",
        *alias_columns(
            n_bytes="bigint(coalesce(octet_length(text), 0))",
            n_removed="aggregate(repeated_spans, 0L, (total, s) -> total + s.end - s.start)",
            n_spans="bigint(size(repeated_spans))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    grouped = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")
