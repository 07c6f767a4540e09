"""Pipeline for nearest-neighbour search over embeddings."""

from pyspark.sql import DataFrame, SparkSession

from tableproof.functions.expressions import alias_columns
from tableproof.llm.vector_search import build_index, search
from tableproof.sources.folder import read_table

# DuckDB SQL equivalent of `find_nearest_embeddings`.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def find_nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each id divisible by 50.

    Components are quantized to units of 1/256, so scores are integers and reproducible across
    machines. A vector is excluded if it is null, has a null or non-finite component, or has a norm
    large enough that its scores could overflow.
    """
    fixed_point = (
        "transform(embedding, x -> if(abs(x) < 1e15, floor(256 * double(x)), NULL))"
    )
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", *alias_columns(embedding=fixed_point)
    )
    return search(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5, skip_own_id=True
    )
