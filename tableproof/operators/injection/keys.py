"""Select keys by their position in a table's sorted distinct keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tableproof.functions.expressions import all_matches, literal, alias_columns, quoted
from tableproof.operators.frames import collect_at_most
from tableproof.operators.joins import is_broadcastable
from tableproof.operators.ordering import number_rows

# Use a top-k query for up to this many keys; beyond that, range-partition and sort all keys.
MAX_TOP_KEYS = 10_000

_UPPER_BOUND_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class KeyWindow:
    """`count` consecutive key positions starting at `offset`, truncated at the last key."""

    offset: int
    count: int

    def __post_init__(self) -> None:
        if self.offset < 0 or self.count < 0:
            raise ValueError(f"offset and count must not be negative: {self}")

    @property
    def stop(self) -> int:
        """The exclusive end position of the window."""
        return self.offset + self.count


@dataclass(frozen=True)
class KeyRange:
    """The keys a window selects in one table, from `first_key` to `last_key` inclusive."""

    first_key: object = None
    last_key: object = None
    key_count: int = 0
    row_count: int = 0

    def contains(self, key: str) -> str:
        """Return a SQL range predicate, which avoids a join and is pushed down to the scan."""
        if not self.key_count:
            return "false"
        return f"({key} >= {literal(self.first_key)} AND {key} <= {literal(self.last_key)})"


class SortedKeyIndex:
    """A table's distinct non-null keys, numbered in ascending order from 0.

    `numbered` has `key_position`, `key_value` and the `row_count` of each key. Pass `depth`
    when no window extends beyond that many keys, which can avoid numbering the rest.
    """

    def __init__(self, table: DataFrame, key: str, depth: int | None = None) -> None:
        self.key = key
        keys_df = table.selectExpr(f"{quoted(key)} AS key_value").filter(
            "key_value IS NOT NULL"
        )
        if depth is not None and depth <= MAX_TOP_KEYS:
            self.numbered = _rank_lowest_keys(keys_df, depth)
        else:
            self.numbered = number_rows(_counted(keys_df), "key_value", "key_position")

    @cached_property
    def size(self) -> int:
        """The number of indexed keys."""
        return self.numbered.count()

    def select(
        self, windows: Mapping[str, KeyWindow], strict: bool = True
    ) -> DataFrame:
        """Return the indexed keys in each window, tagged with `window_name`. Windows may overlap.

        If `strict`, raise ValueError when the table has no keys or fewer than a window's count.
        """
        if strict:
            self._require(self.size, list(windows.values()))
        matching_windows = all_matches(
            {
                name: f"key_position >= {window.offset} AND key_position < {window.stop}"
                for name, window in windows.items()
            }
        )
        return self.numbered.selectExpr(
            f"explode({matching_windows}) AS window_name",
            "key_position",
            "key_value",
            "row_count",
        )

    def spans(
        self, windows: Sequence[KeyWindow], strict: bool = True
    ) -> list[KeyRange]:
        """Return each window's key range, collecting one row per window regardless of its size."""
        windows_by_name = {str(index): window for index, window in enumerate(windows)}
        size_probe = {
            "available": KeyWindow(0, max(1, *(window.count for window in windows)))
        }
        ranges_df = (
            self.select(windows_by_name | size_probe, strict=False)
            .groupBy("window_name")
            .agg(
                *alias_columns(
                    first_key="min(key_value)",
                    last_key="max(key_value)",
                    key_count="count(*)",
                    row_count="sum(row_count)",
                )
            )
        )
        rows = collect_at_most(ranges_df, len(windows) + 1, "windows")
        ranges_by_name = {row.pop("window_name"): KeyRange(**row) for row in rows}
        if strict:
            self._require(
                ranges_by_name.get("available", KeyRange()).key_count, windows
            )
        return [ranges_by_name.get(name, KeyRange()) for name in windows_by_name]

    def _require(self, available: int, windows: Sequence[KeyWindow]) -> None:
        requested = max(window.count for window in windows)
        if available == 0:
            raise ValueError(f"column {self.key} has no keys to choose from")
        if available < requested:
            raise ValueError(
                f"column {self.key} has {available} keys, fewer than {requested}"
            )


def _counted(keys_df: DataFrame) -> DataFrame:
    return keys_df.groupBy("key_value").agg(*alias_columns(row_count="count(*)"))


def _rank_lowest_keys(keys_df: DataFrame, depth: int) -> DataFrame:
    candidates_df = (
        keys_df if is_broadcastable(keys_df) else _prune_by_upper_bound(keys_df, depth)
    )
    lowest_df = _counted(candidates_df).orderBy("key_value").limit(depth)
    rank_expr = "posexplode(sort_array(collect_list(struct(key_value, row_count))))"
    return lowest_df.selectExpr(f"{rank_expr} AS (index, entry)").selectExpr(
        "entry.*", "bigint(index) AS key_position"
    )


def _prune_by_upper_bound(keys_df: DataFrame, depth: int) -> DataFrame:
    """Reduce the shuffle by filtering out keys that cannot be among the lowest `depth`.

    The `depth`-th lowest key of any sample is an upper bound on the `depth`-th lowest key of
    the full table, so the result is exact regardless of which rows are sampled.
    """
    sample_df = (
        keys_df.sample(_UPPER_BOUND_SAMPLE_FRACTION, seed=0)
        .distinct()
        .orderBy("key_value")
        .limit(depth)
    )
    upper_bound = sample_df.selectExpr(
        f"if(count(*) = {depth}, max(key_value), NULL)"
    ).scalar()
    return keys_df.filter(coalesce(col("key_value") <= upper_bound, lit(True)))
