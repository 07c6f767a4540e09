"""Tests for the discovery operators, including brute-force comparisons on random data."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tableproof.operators.discovery import repeats
from tableproof.operators.discovery.counting import (
    AnchorColumns,
    count_duplicates_by_anchor,
    find_anchors,
)
from tableproof.operators.discovery.dependencies import functional_dependencies
from tableproof.operators.discovery.duplicates import cluster_by_email
from tableproof.operators.discovery.inclusions import find_inclusion_dependencies
from tableproof.operators.discovery.keys import find_candidate_keys
from tableproof.operators.discovery.repeats import DuplicateCounter
from tests.support import collect_by_key, collect_sorted_rows


@pytest.mark.parametrize(
    "sizes", [(2, 30, 30, 30, 30), (1, 3, 900, 4000, 10**9), (2, 2, 2, 2, 2)]
)
@pytest.mark.parametrize("wrong_estimates", [None, (0,), (0, 400)])
def test_candidate_keys_match_brute_force(table, monkeypatch, sizes, wrong_estimates):
    def fake_estimates(_, column_sets):
        return [*rng.choices(wrong_estimates, k=len(column_sets) - 1), 400]

    if wrong_estimates:
        monkeypatch.setattr(DuplicateCounter, "estimates", fake_estimates)
    rng = random.Random(sum(sizes))
    rows = [tuple(rng.randrange(size) or None for size in sizes) for _ in range(400)]
    rows += [rows[0]] * 200
    distinct_counts = {
        columns: len(
            {tuple(row["abcde".index(name)] for name in columns) for row in rows}
        )
        for size in range(1, 6)
        for columns in combinations("abcde", size)
    }
    near_unique = {
        columns: count
        for columns, count in distinct_counts.items()
        if count >= 0.99 * len(set(rows))
    }
    minimal_keys = [
        key
        for key in near_unique
        if not any(set(other) < set(key) for other in near_unique)
    ]
    df = table("a int, b int, c int, d int, e int", *rows)
    keys_df = find_candidate_keys({"t": df, "empty": table("a int")}, Fraction(99, 100))
    assert collect_sorted_rows(
        keys_df.select("key_columns", "distinct_count")
    ) == sorted((",".join(key), near_unique[key]) for key in minimal_keys)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("a_is_rare", ["true", "a IS NOT NULL"])
def test_shared_shuffle_key_counts_are_exact_for_edge_case_values(
    table, monkeypatch, a_is_rare
):
    def count_distinct(columns):
        projected = ([row["abcd".index(name)] for name in columns] for row in rows)
        return len(
            {
                repr([x + 0.0 if type(x) is float else x for x in row])
                for row in projected
            }
        )

    monkeypatch.setattr(repeats, "_FEW_COMBINATIONS", 0)
    anchors = AnchorColumns({"a": a_is_rare, "b": "true", "c": "true"})
    monkeypatch.setattr(repeats, "find_anchors", lambda _: anchors)
    rng = random.Random(11)
    edge_values = [
        [None, 5],
        [None, 0.0, -0.0, math.nan, -math.nan],
        [None, "", "x", "X"],
        [None, 1],
    ]
    rows = [(key, key + 0.5, f"row {key}", key % 2) for key in range(2000)]
    rows += [tuple(map(rng.choice, edge_values)) for _ in range(40)] + rows[:20]
    column_sets = [
        columns for size in range(1, 5) for columns in combinations("abcd", size)
    ]
    near_unique = [
        key
        for key in column_sets
        if 1000 * count_distinct(key) >= 995 * count_distinct("abcd")
    ]
    minimal_keys = [
        key
        for key in near_unique
        if not any(set(other) < set(key) for other in near_unique)
    ]
    schema = "a bigint, b double, c string, d int"
    keys_df = find_candidate_keys({"t": table(schema, *rows), "empty": table(schema)})
    assert all(len(key) > 1 for key in minimal_keys)
    assert collect_sorted_rows(
        keys_df.select("key_columns", "distinct_count", "distinct_rows")
    ) == sorted(
        (",".join(key), count_distinct(key), count_distinct("abcd"))
        for key in minimal_keys
    )


def test_column_set_with_unique_column_has_no_duplicates(spark):
    df = spark.range(100).selectExpr("id AS a", "0 AS b")
    column_sets = {0: ["a", "b"], 1: ["a"]}
    assert count_duplicates_by_anchor(
        df, 100, column_sets, AnchorColumns({"a": "true"})
    ).isEmpty()


def test_duplicate_counts_by_anchor_match_brute_force(table):
    def normalize(value):
        return repr(value + 0.0 if isinstance(value, float) else value)

    rng = random.Random(5)
    values = [
        [None, None, 7, 7, 2**62, 2**62 + 1, *range(20)],
        [None, 0.0, -0.0, math.nan, -math.nan, math.inf, 1.5],
        [None, "", "x", "X", "x "],
    ]
    rows = [tuple(map(rng.choice, values)) for _ in range(600)]
    column_sets = dict(
        enumerate(
            list(columns) for size in (1, 2, 3) for columns in combinations("abc", size)
        )
    )
    expected = Counter(
        (
            set_id,
            *(
                normalize(value if name in columns else None)
                for name, value in zip("abc", row)
            ),
        )
        for set_id, columns in column_sets.items()
        for row in rows
    )
    anchors = AnchorColumns({"a": "coalesce(a <> 7, false)", "b": "NOT (b <=> 1.5)"})
    counts_df = count_duplicates_by_anchor(
        table("a bigint, b double, c string", *rows), 600, column_sets, anchors
    )
    actual = [
        ((row.set_no, *(normalize(row[name]) for name in "abc")), row.row_count)
        for row in counts_df.collect()
    ]
    assert sorted(actual) == sorted(item for item in expected.items() if item[1] > 1)


def test_anchors_have_high_cardinality_and_exclude_hot_values(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id < 300000, id, NULL) AS a", "id % 7 AS b"
    )
    is_rare = find_anchors(df).is_rare
    assert list(is_rare) == ["a"] and df.filter(is_rare["a"]).count() == 300_000
    assert not find_anchors(df.selectExpr("a", "array(b) AS b")).is_rare


def test_dependencies_skip_null_determinants_but_count_null_dependents(table):
    pairs = [(1, "x"), (1, "x"), (1, None), (2, "x"), (None, "y"), (None, "z")]
    df = table("a int, b string", *pairs)
    assert collect_sorted_rows(functional_dependencies(df)) == [
        ("a", "b", 4, 2, 1, 1, False),
        ("b", "a", 5, 3, 1, 1, False),
    ]
    dependencies_df = functional_dependencies(table("a int, b string"))
    assert {row[2:] for row in dependencies_df.collect()} == {(0, 0, 0, 0, False)}


def test_inclusion_dependencies_when_columns_exceed_bitmask_width(spark):
    wide_df = spark.range(10).selectExpr(
        *[f"id + {100 * n} AS c{n}" for n in range(70)]
    )
    tables = {"wide": wide_df, "parent": spark.range(6300, 6600)}
    inclusions = collect_by_key(
        find_inclusion_dependencies(tables), "child_column", "parent_column"
    )
    assert {child for child, _ in inclusions} == {"c63", "c64", "c65", "id"}
    assert (
        inclusions["c64", "id"].is_candidate
        and not inclusions["id", "c64"].is_candidate
    )


def test_email_clusters_match_pairwise_comparison(table):
    def is_within_one_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(shorter, longer)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(3)
    names = ["".join(rng.choices("abc", k=rng.randint(6, 9))) for _ in range(500)]
    clusters = [{key} for key in range(len(names))]
    for a, b in combinations(range(len(names)), 2):
        if is_within_one_edit(names[a], names[b]):
            for key in (merged := clusters[a] | clusters[b]):
                clusters[key] = merged
    expected = [
        (key, min(members), len(members))
        for key, members in enumerate(clusters)
        if len(members) > 1
    ]
    # Synthetic email addresses.
    accounts_df = table(
        "id int, email string", *enumerate(f"{name}@x.test" for name in names)
    )
    assert len({cluster_id for _, cluster_id, _ in expected}) > 20
    assert collect_sorted_rows(cluster_by_email(accounts_df, "id", "email")) == expected


def test_emails_cluster_transitively_by_single_edits_only(table):
    # Synthetic email addresses.
    emails = {
        1: "abcdef@x.test",
        2: " ABCDEFG@X.test ",
        3: "abcdxfg@x.test",
        4: "bacdef@x.test",
        5: "abcdef@y.test",
        6: "abcde@x.test",
        7: "other.name@x.test",
        8: None,
    }
    accounts_df = table(
        "id int, email string", *emails.items(), (3, emails[7]), (4, emails[4])
    )
    clusters_df = cluster_by_email(accounts_df, "id", "email")
    assert collect_sorted_rows(clusters_df) == [(key, 1, 4) for key in (1, 2, 3, 7)]
