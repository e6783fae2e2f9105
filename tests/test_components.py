"""Tests for connected components against a set-merging reference, with and without graph contraction."""

from collections import defaultdict
from random import Random

import pytest

from tests.support import expected_components
from topicloom.operators.components import EDGES_PER_TASK, connected_components


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 40])
def test_components_match_reference_for_each_graph_key(spark, edges_per_task):
    rng = Random(2)
    graphs = {
        "chain": [(n, n + 1) for n in range(400)],
        "star": [(0, n) for n in range(1, 300)],
        "sparse": [(rng.randrange(500), rng.randrange(500)) for _ in range(250)],
        "repeats": [(1, 2), (2, 1), (1, 2), (3, 3), (2**62, 2**62 + 1)],
        None: [(n, n + 2) for n in range(60)],
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    edges_df = spark.createDataFrame(edges, "graph string, src bigint, dst bigint")

    nodes_by_component = defaultdict(list)
    for graph, node, component in connected_components(
        edges_df, ["graph"], edges_per_task
    ).collect():
        nodes_by_component[graph, component].append(node)
    assert all(
        component in nodes and len(nodes) == len(set(nodes))
        for (_, component), nodes in nodes_by_component.items()
    )
    for name, graph in graphs.items():
        assert {
            frozenset(nodes)
            for (graph_name, _), nodes in nodes_by_component.items()
            if graph_name == name
        } == expected_components(graph)


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "src string, dst string")
    ).isEmpty()
