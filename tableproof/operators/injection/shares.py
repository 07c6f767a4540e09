"""Sample a fraction of all keys, for defects that should scale with table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableproof.functions.expressions import all_matches, literal, alias_columns, quoted
from tableproof.functions.hashing import uniform
from tableproof.operators.frames import collect_at_most
from tableproof.operators.injection.keys import SortedKeyIndex
from tableproof.operators.injection.manifest import Defect, DefectImpact
from tableproof.operators.joins import flag_matches
from tableproof.sources.scratch import materialize


def hash_sample_condition(key: str, rate: float, seed: int) -> str:
    """Return a SQL condition that selects each non-null key with probability `rate`.

    Selection depends only on the seed and the key value. It needs no shuffle and is stable
    when rows are reordered or new keys are added.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    return f"({quoted(key)} IS NOT NULL AND {uniform(seed, quoted(key))} < {literal(float(rate))})"


def key_bucket_condition(key: str, bucket: int, num_buckets: int) -> str:
    """Return a streaming-safe SQL condition that selects one modulo bucket of integer keys."""
    if not 0 <= bucket < num_buckets:
        raise ValueError(f"slot must lie between 0 and {num_buckets - 1}, not {bucket}")
    return f"(pmod({quoted(key)}, {num_buckets}) = {bucket})"


def flag_every_nth_key(
    df: DataFrame, key: str, every: int, start: int, flag: str
) -> DataFrame:
    """Add `flag`, true for the rows of each `every`-th key in sorted order from `start`.

    The sampled fraction is exact and spans the full key range, regardless of gaps in the keys.
    """
    if not 0 <= start < every:
        raise ValueError(f"start must lie between 0 and {every - 1}, not {start}")
    selected_df = SortedKeyIndex(df, key).numbered.filter(
        key_bucket_condition("key_position", start, every)
    )
    return flag_matches(
        df, materialize(selected_df.select(*alias_columns(**{key: "key_value"}))), flag
    )


def measure_impacts(
    df: DataFrame, defect_conditions: Sequence[tuple[Defect, str]]
) -> list[DefectImpact]:
    """Count the rows and keys matching each defect's condition. Defects must share a key column."""
    (key,) = {defect.key for defect, _ in defect_conditions}
    conditions = {
        str(index): condition for index, (_, condition) in enumerate(defect_conditions)
    }
    counts_df = (
        df.selectExpr(
            f"{quoted(key)} AS key", f"explode({all_matches(conditions)}) AS index"
        )
        .groupBy("index")
        .agg(*alias_columns(row_count="count(*)", key_count="count(DISTINCT key)"))
    )
    counts = {
        row.pop("index"): row
        for row in collect_at_most(counts_df, len(defect_conditions), "defects")
    }
    zero_counts = {"row_count": 0, "key_count": 0}
    return [
        DefectImpact(defect, **counts.get(index, zero_counts))
        for index, (defect, _) in zip(conditions, defect_conditions)
    ]
