"""Sample violating keys for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tableproof.functions.expressions import alias_columns

# Up to this size, Spark applies the window group limit in each task before the shuffle.
MAX_SAMPLE_SIZE = 1000


def sample_violating_keys(violations_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` keys per check from `find_violating_keys`, numbered by ascending key.

    The keys with the lowest hashes are selected, so every key is equally likely regardless of
    its row count, and the sample is independent of row order. `offending_keys` is the check's
    total number of violating keys.
    """
    if not 1 <= size <= MAX_SAMPLE_SIZE:
        raise ValueError(f"size must be between 1 and {MAX_SAMPLE_SIZE}, not {size}")
    hash_expr = f"xxhash64({seed}L, check_name, key_value)"
    sampled_df = violations_df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY check_name ORDER BY {hash_expr}, key_value) AS draw",
    ).filter(f"draw <= {size}")
    key_counts_df = violations_df.groupBy("check_name").agg(
        *alias_columns(offending_keys="count(*)")
    )
    return sampled_df.join(broadcast(key_counts_df), "check_name").selectExpr(
        "check_name",
        "row_number() OVER (PARTITION BY check_name ORDER BY key_value) AS sample_no",
        "key_value",
        "offending_keys",
    )
