"""Connected components using minimum-neighbour hooking and pointer jumping.

The number of nodes with edges at least halves every two iterations. Parent pointers are chosen by
an aggregation and followed by joining materialized tables, so Spark can split partitions skewed
by high-degree nodes.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from cellmeter.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges connect ``left`` and ``right``. Root nodes are omitted from the result, and edges with a
    null endpoint are ignored.
    """
    roots_df = edges_df.select(
        col("left").alias("node"), col("right").alias("root")
    ).limit(0)
    while True:
        endpoints = greatest("left", "right").alias("left"), least(
            "left", "right"
        ).alias("right")
        edges_df = materialize(
            edges_df.filter("left != right").select(*endpoints).distinct()
        )
        if edges_df.isEmpty():
            return roots_df
        parents_df = edges_df.groupBy(col("left").alias("node")).agg(
            F.min("right").alias("root")
        )
        roots_df = materialize(roots_df.unionByName(parents_df))
        changed = True
        while changed:
            updated_df = materialize(
                _replace_with_roots(
                    roots_df.withColumn("before", col("root")), "root", roots_df
                )
            )
            changed = not updated_df.filter("root != before").isEmpty()
            roots_df = updated_df.select("node", "root")
        edges_df = _replace_with_roots(
            _replace_with_roots(edges_df, "left", roots_df), "right", roots_df
        )


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, in memory."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
    return roots


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup_df = roots_df.select(col("node").alias(column), col("root").alias("found"))
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("found", column))
        .drop("found")
    )
