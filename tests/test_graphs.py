"""Test PageRank against a direct linear solve, and clustering on edge-case graphs."""

import numpy as np
import pytest

from cellmeter.operators import graphs
from cellmeter.plans import towers
from tests.compare import assert_rows, query_duckdb, rows

EDGE_SCHEMA = "source INT, target INT, weight LONG"


def solve_stationary_distribution(
    edges: list[tuple], damping: float = 0.85
) -> dict[int, float]:
    """Solve for the random walk's stationary distribution using its full transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    size = len(nodes)
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores))


def test_tower_rank(spark, data_dir):
    edges = [
        row[:3] for row in rows(query_duckdb(data_dir, towers.TOWER_TRANSITIONS_SQL))
    ]
    assert dict(rows(towers.tower_rank(spark, data_dir))) == pytest.approx(
        solve_stationary_distribution(edges), rel=1e-8
    )


RING_EDGES = [(node, (node + 1) % 30, 1 + node % 3) for node in range(30)]
HUB_EDGES = [(node, 0, 5) for node in range(2, 28)]


def test_pagerank_handles_hub_self_loop_dangling_node_and_disconnected_component(spark):
    edges = [
        *RING_EDGES,
        *HUB_EDGES,
        (5, 5, 9),
        (7, 99, 2),
        (-1, 3, 1),
        (200, 201, 1),
        (201, 200, 1),
    ]
    ranks_df = graphs.pagerank(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert dict(rows(ranks_df)) == pytest.approx(
        solve_stationary_distribution(edges), rel=1e-8
    )


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="after 8 passes"):
        graphs.pagerank(
            spark.createDataFrame([*RING_EDGES, (-1, 3, 1)], EDGE_SCHEMA), most_passes=8
        )


def test_clusters_span_long_chains_and_break_ties_by_lowest_id(spark):
    chain_edges = [(node, node + 1, node + 1) for node in range(70)]
    tied_edges = [
        (100, 101, 9),
        (101, 102, 1),
        (102, 103, 1),
        (103, 104, 4),
        (104, 103, 5),
    ]
    assert_rows(
        graphs.strongest_link_clusters(
            spark.createDataFrame(chain_edges + tied_edges, EDGE_SCHEMA)
        ),
        [(node, 0, 71) for node in range(71)]
        + [(node, 100, 3) for node in (100, 101, 102)]
        + [(node, 103, 2) for node in (103, 104)],
    )
