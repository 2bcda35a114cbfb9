"""Distributed connected components for graphs too large for a single machine."""

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendprint.operators.joins import lookup_join
from spendprint.sources.scratch import materialize, materialized

_EDGE_BYTES = 32


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its connected component.

    ``edges_df`` must have two integer columns. Nodes that are their own root are omitted from the
    result. In each iteration, a node keeps only the edge to its smallest neighbour and reconnects
    its other neighbours to that one. Pointer jumping then redirects every edge to its target's
    smallest neighbour. This halves path lengths without ever collecting a node's adjacency list
    in a single task.
    """
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with ExitStack() as stack:
        edges_df = stack.enter_context(
            materialized(directed_df.filter("node > root").distinct())
        )
        num_edges = num_changed = edges_df.count()
        while num_changed:
            with stack.pop_all():
                edges_df = stack.enter_context(
                    materialized(_shortcut_edges(edges_df, num_edges))
                )
            num_edges, num_changed = edges_df.agg(
                F.count("*"), F.count_if("moved")
            ).first()
        return materialize(edges_df.select("node", "root"))


def with_component(
    df: DataFrame, roots_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the component root of each row's ``key``, defaulting to the key if not in ``roots_df``."""
    joined_df = lookup_join(df, roots_df.toDF(key, output_col), [key])
    return joined_df.withColumn(output_col, F.coalesce(output_col, key))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a task-local union-find forest, in place.

    ``roots[i]`` is the smallest node connected to node ``i``.
    """
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _shortcut_edges(edges_df: DataFrame, num_edges: int) -> DataFrame:
    """Run one iteration over edges that point to smaller node ids, flagging new ones as ``moved``."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    estimated_bytes = num_edges * _EDGE_BYTES
    is_rewired = F.col("root") != F.col("least")
    rewired_df = lookup_join(
        edges_df, min_neighbour_df, ["node"], estimated_bytes
    ).select(
        F.when(is_rewired, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        is_rewired.alias("moved"),
    )
    next_hop_df = lookup_join(
        rewired_df, min_neighbour_df.toDF("root", "further"), ["root"], estimated_bytes
    )
    moved = F.max(F.col("moved") | F.isnotnull("further")).alias("moved")
    return next_hop_df.groupBy("node", F.coalesce("further", "root").alias("root")).agg(
        moved
    )
