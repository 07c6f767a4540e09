"""Use greedy set cover to select a few conditions that best identify bad rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, permutations

import numpy as np
from pyspark.sql import DataFrame

from tableproof.functions.expressions import bitmask, alias_columns, quoted

# Maximum number of signal combinations collected to the driver. Twenty signals cannot exceed it,
# and larger sets rarely do, because few defects co-occur.
MAX_PATTERNS = 1 << 20


@dataclass(frozen=True)
class Condition:
    """A conjunction of signals that must be true (`present`) and must not be (`absent`)."""

    present: tuple[str, ...]
    absent: tuple[str, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(
            [*self.present, *(f"NOT {signal}" for signal in self.absent)]
        )

    @property
    def signals(self) -> tuple[str, ...]:
        """All signals referenced by the condition."""
        return self.present + self.absent

    @property
    def test(self) -> str:
        """The condition as a SQL predicate. Null signals are treated as false."""
        present = [f"{quoted(signal)} IS TRUE" for signal in self.present]
        return " AND ".join(
            [*present, *(f"{quoted(signal)} IS NOT TRUE" for signal in self.absent)]
        )


@dataclass(frozen=True)
class SelectedCondition:
    """A selected condition, with counts of newly covered rows and of bad rows still uncovered."""

    condition: Condition
    new_bad: int
    new_good: int
    remaining_bad: int


def single_signal_conditions(signals: Sequence[str]) -> list[Condition]:
    """Return one condition per signal, sorted by name."""
    return [Condition((signal,)) for signal in sorted(signals)]


def single_and_pair_conditions(signals: Sequence[str]) -> list[Condition]:
    """Return all conditions of the form `a`, `a AND b` and `a AND NOT b`, in that order."""
    names = sorted(signals)
    return [
        *single_signal_conditions(names),
        *(Condition(pair) for pair in combinations(names, 2)),
        *(
            Condition((present,), (absent,))
            for present, absent in permutations(names, 2)
        ),
    ]


def greedy_set_cover(
    examples_df: DataFrame,
    label: str,
    candidates: Sequence[Condition],
    signal_cost: float = 0.0,
) -> list[SelectedCondition]:
    """Repeatedly select the candidate that maximizes newly covered bad rows minus good rows.

    To limit overfitting, each signal in a condition incurs a penalty of `signal_cost` times the
    total bad row count. Ties go to the earlier candidate, and selection stops when no candidate
    has a positive gain. Rows with a null `label` are ignored.

    Selection depends only on the bad and good row counts per signal combination, so the table
    is aggregated once regardless of the number of iterations. Raises an error for more than 63
    signals or more than `MAX_PATTERNS` observed combinations.
    """
    signals = sorted({name for candidate in candidates for name in candidate.signals})
    patterns, bad_counts, good_counts = _count_patterns(examples_df, signals, label)
    signal_penalty = signal_cost * bad_counts.sum()

    def to_bitmask(names: Sequence[str]) -> int:
        return sum(1 << signals.index(name) for name in names)

    def match_patterns(condition: Condition) -> np.ndarray:
        return patterns & to_bitmask(condition.signals) == to_bitmask(condition.present)

    def compute_gain(condition: Condition) -> float:
        matched = match_patterns(condition)
        return (
            bad_counts[matched].sum()
            - good_counts[matched].sum()
            - signal_penalty * len(condition.signals)
        )

    selected = []
    while compute_gain(best := max(candidates, key=compute_gain)) > 0:
        covered = match_patterns(best)
        new_bad = int(bad_counts[covered].sum())
        new_good = int(good_counts[covered].sum())
        patterns, bad_counts, good_counts = (
            patterns[~covered],
            bad_counts[~covered],
            good_counts[~covered],
        )
        selected.append(
            SelectedCondition(
                best, new_bad, new_good, remaining_bad=int(bad_counts.sum())
            )
        )
    return selected


def _count_patterns(
    examples_df: DataFrame, signals: Sequence[str], label: str
) -> list[np.ndarray]:
    counts_df = examples_df.groupBy(
        *alias_columns(pattern=bitmask([quoted(name) for name in signals]))
    ).agg(
        *alias_columns(
            bad=f"count_if({quoted(label)})", good=f"count_if(NOT {quoted(label)})"
        )
    )
    arrow_table = counts_df.limit(MAX_PATTERNS + 1).toArrow()
    if arrow_table.num_rows > MAX_PATTERNS:
        raise ValueError(
            f"the {len(signals)} signals combine in more than {MAX_PATTERNS} ways"
        )
    return [column.to_numpy() for column in arrow_table.columns]
