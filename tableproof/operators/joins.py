"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits a skewed partition only when both sides come directly from a
shuffle. The lookup side of these joins is usually an aggregate, so hot keys are salted here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, xxhash64
from pyspark.sql.types import IntegralType

from tableproof.functions.expressions import is_one_of, alias_columns, quoted
from tableproof.functions.hashing import row_hash
from tableproof.sources.scratch import materialize

# Sampling only determines how rows are distributed across tasks; it never affects results.
_SAMPLE_FRACTION = 0.01
_MIN_HOT_SAMPLE_ROWS = 20

# Bloom filter sizing, in 64-bit words. The false positive rate is about 1 in 200, rising to
# 1 in 30 at capacity.
_FILTER_HASHES_PER_WORD = 4
_MAX_FILTER_WORDS = 2**19
_MAX_FILTER_HASHES = 8 * _MAX_FILTER_WORDS


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    `how` is left, inner, left_semi or left_anti; null keys never match. `lookup_df` is broadcast
    if its size estimate allows. Otherwise both sides are shuffled, hot keys are salted across
    all partitions, and only the lookup rows for those keys are replicated.

    Hot keys are detected by sampling `keys_like`, which can be any cheap input with the same key
    distribution as `df`. It defaults to `df`, which is materialized first if its plan contains
    a shuffle join, to avoid running that join twice.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        joined_df = df.join(broadcast(lookup_df), join_keys, how)
    else:
        if keys_like is None:
            keys_like = df = materialize_if_shuffle_join(df)
        joined_df = _salted_join(df, lookup_df, join_keys, how, keys_like)
    lookup_columns = [
        name
        for name in lookup_df.columns
        if name not in join_keys and name in joined_df.columns
    ]
    return joined_df.selectExpr(
        *map(quoted, dict.fromkeys([*df.columns, *lookup_columns]))
    )


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Return the distinct non-null values of a column."""
    keys_df = df.filter(f"{quoted(key)} IS NOT NULL").select(
        *alias_columns(**{alias or key: quoted(key)})
    )
    return keys_df.distinct()


def flag_matches(df: DataFrame, keys_df: DataFrame, flag: str) -> DataFrame:
    """Add a boolean `flag` marking rows whose key is in `keys_df`, which must be deduplicated."""
    joined_df = lookup_join(
        df, keys_df.select("*", *alias_columns(**{flag: "true"})), keys_df.columns
    )
    return joined_df.withColumn(flag, expr(f"{quoted(flag)} IS NOT NULL"))


def filter_duplicate_candidates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a superset of the rows that are duplicates on `columns`, treating nulls as equal.

    Only hashes are counted, and duplicate hashes are matched with a Bloom filter when that
    avoids shuffling the rows. The result may include a few false positives, so callers must
    compare the actual values on this reduced set.
    """
    hashed_df = df.select("*", *alias_columns(_hash=row_hash(map(quoted, columns))))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if (
        is_broadcastable(duplicate_hashes_df)
        or (hash_count := duplicate_hashes_df.count()) > _MAX_FILTER_HASHES
    ):
        return lookup_join(hashed_df, duplicate_hashes_df, "_hash", "left_semi").drop(
            "_hash"
        )
    return _apply_bloom_filter(hashed_df, duplicate_hashes_df, hash_count).drop("_hash")


def materialize_if_shuffle_join(df: DataFrame) -> DataFrame:
    """Materialize `df` if reading it repeatedly would rerun a shuffle join."""
    return materialize(df) if _has_shuffled_join(df) else df


def _apply_bloom_filter(
    df: DataFrame, hashes_df: DataFrame, hash_count: int
) -> DataFrame:
    """Keep rows whose `_hash` is in `hashes_df`, plus false positives, without shuffling `df`."""
    word_count = min(hash_count // _FILTER_HASHES_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = f"shiftrightunsigned(_hash, 24) % {word_count}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    bloom_df = hashes_df.groupBy(*alias_columns(_word_no=word_index)).agg(
        *alias_columns(_word=f"bit_or({mask})")
    )
    might_contain = expr(f"_word_no = {word_index} AND (({mask}) & ~_word) = 0")
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def _has_shuffled_join(df: DataFrame) -> bool:
    physical_plan = df._jdf.queryExecution().sparkPlan().toString()
    return not df.is_cached and (
        "SortMergeJoin" in physical_plan or "ShuffledHashJoin" in physical_plan
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    keys_like: DataFrame,
) -> DataFrame:
    key_hash = _join_key_hash(df, lookup_df, join_keys)
    hot_hashes = _find_hot_key_hashes(keys_like, key_hash)
    if not hot_hashes:
        return df.join(lookup_df, join_keys, how)
    salt_count = f"if({is_one_of('_key_hash', hot_hashes)}, {shuffle_partitions(df.sparkSession)}, 1)"
    salted_df = df.withColumn("_key_hash", key_hash).selectExpr(
        *map(quoted, df.columns),
        f"pmod({_deterministic_salt(df)}, {salt_count}) AS _salt",
    )
    replicated_df = lookup_df.withColumn("_key_hash", key_hash).selectExpr(
        *map(quoted, lookup_df.columns),
        f"explode(sequence(0, {salt_count} - 1)) AS _salt",
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how)


def _deterministic_salt(df: DataFrame) -> str:
    """Return a salt expression that, unlike a random salt, is stable across task retries.

    The source partition ID distributes even identical rows. Integer columns, such as IDs,
    distribute a key confined to one partition. Floats are excluded: their sums can vary on retry.
    """
    integer_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    return f"spark_partition_id() + shiftright(hash({', '.join(['0', *integer_columns])}), 1)"


def _join_key_hash(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> Column:
    """Cast the join keys to their common types and hash them, so both sides hash identically."""
    names = [quoted(key) for key in join_keys]
    common_schema = df.selectExpr(*names).union(lookup_df.selectExpr(*names)).schema
    return xxhash64(
        *[expr(name).cast(field.dataType) for name, field in zip(names, common_schema)]
    )


def _find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return hashes of keys large enough to fill half a partition (at most two per partition)."""
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    sample_df = df.select(key_hash.alias("key_hash")).sample(_SAMPLE_FRACTION, seed=0)
    top_counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(top_counts.pop(None, 0) / max_hot_keys, _MIN_HOT_SAMPLE_ROWS)
    return [
        hash_value for hash_value, count in top_counts.items() if count >= threshold
    ]
