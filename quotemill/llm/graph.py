"""Connected-component helpers for grouping near duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.skew import salted_left_join
from quotemill.operators.components import connected_components
from quotemill.session import materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each node in ``0 .. n_nodes - 1``.

    This lets a task emit one edge from each node to its root instead of every pair it found.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def with_component_min(
    nodes_df: DataFrame, edges_df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Add ``smallest``, the minimum of ``value_col`` over each node's connected component, itself included.

    ``nodes_df`` must be unique on ``node_col``, and ``edges_df`` must have two columns of node ids.
    """
    members_df = materialize(
        connected_components(edges_df).toDF(node_col, "component"),
        narrow_rows=nodes_df.count(),
    )
    component_min_df = (
        members_df.join(nodes_df, node_col)
        .groupBy("component")
        .agg(F.min(value_col).alias("smallest"))
    )
    node_min_df = salted_left_join(
        members_df, component_min_df, "component", spread_by=node_col
    ).drop("component")
    return nodes_df.join(node_min_df, node_col, "left").withColumn(
        "smallest", F.coalesce("smallest", value_col)
    )
