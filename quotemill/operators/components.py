"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list. The component ID is an arbitrary member node.

    In each iteration every node merges into the neighbour, or itself, with the lowest hash. The graph shrinks by
    a constant factor each time, so even a long chain takes a logarithmic number of iterations. Each iteration is
    materialized to shared scratch space, so losing an executor recomputes at most the current iteration.
    """
    edges = materialize(edges.toDF("a", "b"))
    leader_mappings, n_edges = [], edges.count()
    for iteration in itertools.count():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        neighbour_hash = F.xxhash64("neighbour", F.lit(iteration))
        leaders = neighbours.groupBy("node").agg(
            F.min_by("neighbour", neighbour_hash).alias("leader")
        )
        mapping = materialize(leaders, narrow_rows=2 * n_edges)
        leader_mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        contracted_edges = relabelled.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        ).filter("a != b")
        edges = materialize(contracted_edges.distinct(), narrow_rows=n_edges)
        if not (n_edges := edges.count()):
            break

    # Compose the mappings in reverse order, starting from the last and smallest.
    components = leader_mappings.pop().toDF("node", "component")
    for mapping in reversed(leader_mappings):
        components = mapping.join(
            components.toDF("leader", "component"), "leader", "left"
        ).selectExpr("node", "ifnull(component, leader) AS component")
    return components
