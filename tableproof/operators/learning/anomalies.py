"""Unsupervised anomaly scoring against a baseline, with no labels or hand-written rules.

Uses the histogram-based outlier score (Goldstein and Dengel, KI 2012): each row is mapped to a
few discrete features, and its score is the sum of their surprisals under the baseline.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, NumericType, StringType, StructType

from tableproof.functions.expressions import is_one_of, literal, alias_columns, quoted
from tableproof.functions.times import micros_between
from tableproof.operators.frames import collect_at_most, materialize_small_result
from tableproof.operators.joins import lookup_join
from tableproof.operators.profiling.stack import TIME_TYPES

# An unseen value is treated as this many times rarer than a value seen once.
_UNSEEN_RARITY = 100
# Rare values produce many unseen combinations, so an unseen value weighs this many times more.
_NEW_VALUE_WEIGHT = 3
# Features with at most this many distinct values are scored with a map literal, others by a join.
_LOW_CARDINALITY_THRESHOLD = 200

_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class AnomalyModel:
    """Baseline histograms: `counts` holds the row count per feature index (`trait`) and value."""

    # Maps each feature expression to the weight applied to its unseen values.
    traits: Mapping[str, int]
    counts: DataFrame
    baseline_rows: int

    @classmethod
    def fit(cls, baseline_df: DataFrame) -> Self:
        """Derive features from the baseline schema and count all of their values in one scan."""
        features = _build_features(baseline_df.schema)
        counts_df = (
            baseline_df.selectExpr(
                f"posexplode(array({', '.join(features)})) AS (trait, value)"
            )
            .groupBy("trait", "value")
            .agg(*alias_columns(rows="count(*)"))
        )
        return cls(features, materialize_small_result(counts_df), baseline_df.count())

    def scored(self, df: DataFrame) -> DataFrame:
        """Add a finite `score`, computed independently per row. Higher is more anomalous."""
        surprisal_df = self.counts.select(
            "*", *alias_columns(surprise=f"ln({self.baseline_rows} / rows)")
        )
        cardinalities = dict(surprisal_df.groupBy("trait").count().collect())
        high_cardinality_indices = [
            index
            for index, size in cardinalities.items()
            if size > _LOW_CARDINALITY_THRESHOLD
        ]
        low_cardinality_df = surprisal_df.filter(
            f"NOT {is_one_of('trait', high_cardinality_indices)}"
        )
        map_entries = collect_at_most(
            low_cardinality_df,
            len(self.traits) * _LOW_CARDINALITY_THRESHOLD,
            "trait values",
        )
        map_entries.sort(key=lambda entry: entry["surprise"])
        feature_exprs = {
            f"_trait_{index}": expr for index, expr in enumerate(self.traits)
        }
        features_df = df.select("*", *alias_columns(**feature_exprs))
        joined_df, terms = features_df, []
        for index, column in enumerate(feature_exprs):
            if index in high_cardinality_indices:
                term = f"_surprise_{index}"
                lookup_df = surprisal_df.filter(f"trait = {index}").select(
                    "value", "surprise"
                )
                joined_df = lookup_join(
                    joined_df,
                    lookup_df.toDF(column, term),
                    column,
                    keys_like=features_df,
                )
            else:
                surprisals = {
                    entry["value"]: entry["surprise"]
                    for entry in map_entries
                    if entry["trait"] == index
                }
                map_expr = f"map_from_arrays({literal(list(surprisals))}, {literal(list(surprisals.values()))})"
                term = f"try_element_at({map_expr}, {column})" if surprisals else "NULL"
            terms.append(term)
        unseen_surprisal = math.log(_UNSEEN_RARITY * (self.baseline_rows + 1))
        weighted_terms = zip(terms, self.traits.values())
        score = " + ".join(
            f"coalesce({expr}, {literal(weight * unseen_surprisal)})"
            for expr, weight in weighted_terms
        )
        return joined_df.select(*map(quoted, df.columns), *alias_columns(score=score))


def _build_features(schema: StructType) -> dict[str, int]:
    """Return hashed, time-invariant feature expressions mapped to their unseen-value weights.

    IDs (bigint) and absolute timestamps always drift, so they contribute only null indicators.
    The features are the row's null pattern; each categorical column, alone and crossed with that
    pattern; and log-scale bins of each measure and of the interval between each timestamp pair.
    """

    def get_columns_of_type(*data_types: type) -> list[str]:
        return [
            quoted(field.name)
            for field in schema
            if isinstance(field.dataType, data_types)
        ]

    def to_log_bin(expr: str) -> str:
        return f"sign({expr}) * ceil(log2(1 + abs({expr})))"

    null_pattern = ", ".join(f"{quoted(name)} IS NULL" for name in schema.names)
    categoricals = get_columns_of_type(StringType, BooleanType)
    measures = [
        f"double({name})"
        for name in get_columns_of_type(NumericType)
        if name not in get_columns_of_type(LongType)
    ]
    intervals = [
        f"{micros_between(start, end)} / {_MICROS_PER_HOUR}"
        for start, end in combinations(get_columns_of_type(*TIME_TYPES), 2)
    ]
    base_features = [
        null_pattern,
        *categoricals,
        *map(to_log_bin, measures + intervals),
    ]
    weights = dict.fromkeys(base_features, _NEW_VALUE_WEIGHT) | {
        f"{name}, {null_pattern}": 1 for name in categoricals
    }
    return {f"xxhash64({hash_args})": weight for hash_args, weight in weights.items()}
