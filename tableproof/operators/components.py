"""Compute connected components by randomised contraction.

In each iteration, every node is labelled with the lowest-hashing node among itself and its
neighbours, and the labels become the next iteration's nodes. A constant fraction of the nodes is
removed each time, so chains of any length take a logarithmic number of iterations (Bögeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import DataFrame

from tableproof.functions.expressions import alias_columns
from tableproof.operators.joins import lookup_join
from tableproof.sources.scratch import materialize
from tableproof.sources.values import create_local_dataframe

# Finish on the driver once the graph is this small; further iterations would only add overhead.
MAX_DRIVER_EDGES = 50_000


def connected_components(
    edges: DataFrame,
    max_remaining_edges: int = MAX_DRIVER_EDGES,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label each node of a two-column edge list with its connected component.

    Returns `node`, `component` (its lowest node) and `component_size`. Nodes with only
    self-loops are excluded. `finish` converts the edges left after contraction into a DataFrame
    of `node` and `label`; by default they are collected and labelled on the driver.
    """
    edges = materialize(_normalize_edges(edges))
    label_history = []
    for iteration in count():
        label_history.append(materialize(_assign_group_labels(edges, iteration)))
        edges = materialize(_contract_edges(edges, label_history[-1]))
        if edges.count() <= max_remaining_edges:
            break
    labels_df = (finish or _label_components_on_driver)(edges)
    for groups_df in reversed(label_history):
        joined_df = lookup_join(
            groups_df, labels_df.toDF("label", "later_label"), "label"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(later_label, label) AS label"
        )
    labels_df = materialize(labels_df)
    components_df = labels_df.groupBy("label").agg(
        *alias_columns(component="min(node)", component_size="count(*)")
    )
    return lookup_join(labels_df, components_df, "label").drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    pairs_df = edges.toDF("a", "b").filter("a <> b")
    return pairs_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _assign_group_labels(edges: DataFrame, iteration: int) -> DataFrame:
    candidates_df = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, choice)"
    )
    return candidates_df.groupBy("node").agg(
        *alias_columns(label=f"min_by(choice, xxhash64({iteration}, choice))")
    )


def _contract_edges(edges: DataFrame, groups_df: DataFrame) -> DataFrame:
    labelled_df = edges
    for endpoint in ("a", "b"):
        labelled_df = lookup_join(
            labelled_df,
            groups_df.toDF(endpoint, f"{endpoint}_label"),
            endpoint,
            keys_like=edges,
        )
    return _normalize_edges(labelled_df.select("a_label", "b_label"))


def _label_components_on_driver(edges: DataFrame) -> DataFrame:
    schema = edges.toDF("node", "label").schema
    return create_local_dataframe(
        edges.sparkSession, union_find(edges.collect()).items(), schema
    )


def union_find(edges: Iterable[tuple]) -> dict:
    """Map every node of a small graph to the root node of its component."""
    parents: dict = {}

    def find_root(node: object) -> object:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges:
        parents[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parents}
