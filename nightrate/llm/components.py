"""Connected components over a DataFrame of edges (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightrate.llm.storage import stored
from nightrate.llm.summaries import join_summary
from nightrate.operators.columns import aggregate, project


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node of its ``component``.

    Large-star and small-star steps alternate until every component is a star, which takes a
    number of iterations logarithmic in the component size. Adjacency lists are never collected:
    each node's minimum neighbour is aggregated and joined back. Self-loops are ignored.
    """
    oriented = project(
        input_edges.toDF("a", "b"), node="greatest(a, b)", parent="least(a, b)"
    )
    edges = stored(oriented.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = stored(_large_star(_small_star(edges)).distinct())
    roots = project(edges, node="parent", component="parent").distinct()
    return project(edges, "node", component="parent").unionByName(roots)


def link_to_key_hubs(postings: DataFrame) -> DataFrame:
    """Link each ``node`` to the ``hub`` (minimum node) of every ``key`` it shares with another.

    This connects all nodes with the same key without enumerating every pair.
    """
    hubs = aggregate(postings, "key", hub="min(node)", last="max(node)").filter(
        "hub < last"
    )
    return join_summary(postings, hubs, "key").select("node", "hub").distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return aggregate(edges, "node", smallest="min(parent)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    joined = join_summary(edges, _min_parents(edges), "node")
    return project(
        joined, node="IF(parent = smallest, node, parent)", parent="smallest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the children of each node to its smallest parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_summary(edges, grandparents, "parent", "left")
    return project(joined, "node", parent="coalesce(smallest, parent)")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = aggregate(
        endpoints, "node", has_parent="any(is_child)", n_links="count(*)"
    )
    return degrees.filter("has_parent AND n_links > 1").count() == 0
