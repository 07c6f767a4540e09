"""Estimate the probability that a row is defective from boolean signals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tableproof.functions.expressions import literal, alias_columns, quoted
from tableproof.sources.scratch import materialize

# Round coefficients so that scores do not depend on task completion order.
_COEFFICIENT_DIGITS = 6


@dataclass(frozen=True)
class SignalClassifier:
    """A logistic regression model in which each true signal adds its weight to the log odds."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        signals: Sequence[str],
        label: str,
        reg_param: float = 1e-3,
    ) -> Self:
        """Train on the rows with a non-null `label`. Null signals are treated as false.

        Identical examples are aggregated into one weighted row, so the cost per iteration does
        not grow with the table. One all-false example per class is added as a prior, which keeps
        the coefficients finite when a class is missing.
        """
        features = {
            f"x{i}": f"coalesce({quoted(name)}, false)"
            for i, name in enumerate(signals)
        }
        labelled_df = examples_df.select(
            *alias_columns(**features, label=f"double({quoted(label)})")
        )
        prior_df = examples_df.sparkSession.range(0, 2, numPartitions=1).select(
            *alias_columns(**dict.fromkeys(features, "false"), label="double(id)")
        )
        pattern_counts_df = (
            labelled_df.dropna().union(prior_df).groupBy(*features, "label").count()
        )
        training_df = materialize(
            pattern_counts_df.sortWithinPartitions(*features, "label")
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        regression = LogisticRegression(weightCol="count", regParam=reg_param, tol=1e-4)
        model = regression.fit(assembler.transform(training_df))
        weights = [
            round(float(weight), _COEFFICIENT_DIGITS) for weight in model.coefficients
        ]
        return cls(
            round(model.intercept, _COEFFICIENT_DIGITS), dict(zip(signals, weights))
        )

    @property
    def score(self) -> str:
        """A SQL expression for the probability that a row is defective, given its signals."""
        terms = [
            f"if({quoted(name)}, {literal(weight)}, 0D)"
            for name, weight in self.weights.items()
        ]
        return f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"
