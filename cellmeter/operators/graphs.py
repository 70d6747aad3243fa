"""Algorithms on a directed graph given as one row per (source, target) with a positive weight.

Intermediate results are materialized to shared storage, which truncates query plans and lets a run
survive the loss of an executor.
"""

from itertools import combinations_with_replacement
from math import ceil, log

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, min_by, stack, struct

from cellmeter.sources.scratch import cached, materialize

# Number of passes between writes to shared storage.
_PASSES_PER_ROUND = 8


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    most_passes: int | None = None,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalised to sum to one.

    The scores are proportional to the solution of ``x = 1 + damping * inflow(x)``. Each pass
    propagates that equation's ``residual`` along the edges with a join and a sum; the edges are
    partitioned once. Every few passes, the scores are updated with the linear combination of those
    flows that minimises the residual. The largest residual bounds every score's relative error, so
    iteration stops when it is within ``tolerance``. Raises ``ArithmeticError`` if the scores do not
    converge within ``most_passes``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    out_weight = F.sum("weight").over(Window.partitionBy("source"))
    transitions = materialize(
        edges.select(
            "source", "target", (damping * col("weight") / out_weight).alias("share")
        )
    )
    nodes = materialize(
        transitions.selectExpr("explode(array(source, target)) AS node").distinct()
    )
    # Add a self-loop with a null share to preserve each node's own values through a pass.
    links = transitions.union(nodes.selectExpr("node", "node", "NULL")).toDF(
        "node", "target", "share"
    )
    # The sum of all residuals shrinks by at least the damping factor in every pass.
    most_passes = most_passes or ceil(log(tolerance / max(nodes.count(), 1), damping))

    state = nodes.withColumns({"score": lit(0.0), "residual": lit(1.0)})
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with cached(
        links.repartition(num_partitions, "node").sortWithinPartitions("node")
    ) as links:
        for _ in range(ceil(most_passes / _PASSES_PER_ROUND)):
            state, error = _update_scores(
                materialize(_propagate_residuals(state, links))
            )
            if error <= tolerance:
                total = state.select(F.sum("score")).scalar()
                return state.select("node", (col("score") / total).alias("score"))
    raise ArithmeticError(
        f"PageRank is still off by {error:.1e} after {most_passes} passes"
    )


def _propagate_residuals(state: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's ``score`` and, as ``flow_N``, the residual it receives on pass N."""
    flows = state.withColumnRenamed("residual", "flow_0")
    state_cols = ["score", "flow_0"]
    for step in range(1, _PASSES_PER_ROUND + 1):
        aggs = [
            F.expr(f"max(IF(share IS NULL, {name}, NULL)) AS {name}")
            for name in state_cols
        ]
        aggs.append(
            F.expr(f"coalesce(sum(share * {state_cols[-1]}), 0) AS flow_{step}")
        )
        contributions = links.hint("merge").join(flows, "node")
        flows = contributions.groupBy(col("target").alias("node")).agg(*aggs)
        state_cols.append(f"flow_{step}")
    return flows


def _update_scores(flows: DataFrame) -> tuple[DataFrame, float]:
    """Return the updated scores and residuals, and the maximum absolute residual.

    Adding a flow to the scores subtracts it from the residual and adds the next flow in its place.
    Power iteration gives each flow a coefficient of one. Least-squares coefficients are used
    instead when they leave a smaller residual.
    """
    pairs = list(combinations_with_replacement(range(_PASSES_PER_ROUND + 1), 2))
    dot_products = flows.selectExpr(
        *[f"coalesce(sum(flow_{a} * flow_{b}), 0)" for a, b in pairs]
    ).first()
    gram_matrix = np.zeros((_PASSES_PER_ROUND + 1, _PASSES_PER_ROUND + 1))
    for (a, b), product in zip(pairs, dot_products):
        gram_matrix[a, b] = gram_matrix[b, a] = product
    diff_matrix = np.eye(_PASSES_PER_ROUND + 1, _PASSES_PER_ROUND) - np.eye(
        _PASSES_PER_ROUND + 1, _PASSES_PER_ROUND, -1
    )
    fitted_coeffs = np.linalg.lstsq(
        diff_matrix.T @ gram_matrix @ diff_matrix,
        diff_matrix.T @ gram_matrix[0],
        rcond=1e-13,
    )[0]

    def weighted_sum_sql(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight:.17e} * flow_{n}" for n, weight in enumerate(weights)
        )

    def residual_sql(coeffs: np.ndarray) -> str:
        return f"flow_0 - ({weighted_sum_sql(diff_matrix @ coeffs)})"

    candidates = [fitted_coeffs, np.ones(_PASSES_PER_ROUND)]
    norm_exprs = [
        f"array(sum(abs({expr})), max(abs({expr})))"
        for expr in map(residual_sql, candidates)
    ]
    (_, error), best_coeffs = min(
        zip(flows.selectExpr(*norm_exprs).first(), candidates), key=lambda pair: pair[0]
    )
    update_exprs = (
        f"score + {weighted_sum_sql(best_coeffs)} AS score",
        f"{residual_sql(best_coeffs)} AS residual",
    )
    return flows.selectExpr("node", *update_exprs), error or 0.0


def strongest_link_clusters(edges: DataFrame) -> DataFrame:
    """Cluster the nodes of a graph without self-loops by linking each to its strongest neighbour.

    Strength is the total weight in both directions, with ties broken by the lowest node id. Returns
    ``node``, ``cluster_id`` (the cluster's lowest node id) and ``cluster_size``.

    Following these links always ends at a mutually linked pair. Pointer jumping doubles the number
    of links followed in each pass, so the pass count is logarithmic in the longest chain's length.
    """
    both_directions = stack(lit(2), "source", "target", "target", "source").alias(
        "node", "partner"
    )
    # "ahead" is the node reached so far, and "behind" is its predecessor on the path.
    pointers = materialize(
        edges.select(both_directions, "weight")
        .groupBy("node", "partner")
        .agg(F.sum("weight").alias("flow"))
        .groupBy("node")
        .agg(min_by("partner", struct(-col("flow"), "partner")).alias("ahead"))
        .withColumns({"behind": col("node"), "arrived": lit(False)})
    )
    while not pointers.filter(~col("arrived")).isEmpty():
        pointers = materialize(
            pointers.alias("first")
            .join(pointers.alias("then"), col("first.ahead") == col("then.node"))
            .select(
                "first.node",
                "then.ahead",
                "then.behind",
                (col("first.ahead") == col("then.ahead")).alias("arrived"),
            )
        )
    members = pointers.select("node", least("ahead", "behind").alias("core"))
    clusters = members.groupBy("core").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return members.join(materialize(clusters), "core").drop("core")
