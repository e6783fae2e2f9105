"""Connected components of graphs of any size and shape.

A graph is contracted by joins (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018) until its edge count is small enough for a single task. Each iteration merges a constant fraction
of the nodes, so even one long chain takes a logarithmic number of iterations.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from topicloom.operators.joins import broadcast_if_small, adaptive_skew_join
from topicloom.sources.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the connected components of the undirected edges ``(src, dst)``.

    Each distinct value of ``group_cols`` defines a separate graph, and graphs are processed in parallel. Returns
    ``(*group_cols, node, component)`` for every node with an edge to another node. ``component`` is an arbitrary
    node of the component.
    """
    if group_cols:
        return _label_components(edges, group_cols, edges_per_task)
    return _label_components(
        edges.withColumn("_graph", lit("")), ["_graph"], edges_per_task
    ).drop("_graph")


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``component`` to every row of ``nodes`` and materialize the result. An isolated node is its own component."""
    labels = connected_components(edges, group_cols).withColumnRenamed("node", node_col)
    labelled = adaptive_skew_join(nodes, labels, [*group_cols, node_col], "left")
    return materialize(
        labelled.withColumn("component", coalesce("component", node_col))
    )


def _label_components(
    edges: DataFrame, group_cols: Sequence[str], edges_per_task: int, iteration: int = 0
) -> DataFrame:
    """Label graphs that fit in one task locally; contract the rest once, recurse, and propagate the labels back."""
    edges = materialize(_simplify_edges(edges, group_cols))
    oversized = edges.groupBy(*group_cols).count().where(col("count") > edges_per_task)
    if oversized.isEmpty():
        return _run_local_union_find(edges, group_cols)

    oversized = materialize(oversized)
    oversized = broadcast_if_small(oversized, oversized.count())
    small_graphs, large_graphs = (
        adaptive_skew_join(edges, oversized, group_cols, how)
        for how in ("anti", "semi")
    )
    node_mapping = materialize(_merge_neighbours(large_graphs, group_cols, iteration))
    contracted_labels = _label_components(
        _contract_edges(large_graphs, node_mapping, group_cols),
        group_cols,
        edges_per_task,
        iteration + 1,
    )
    expanded = adaptive_skew_join(
        node_mapping,
        contracted_labels.withColumnRenamed("node", "merged_into"),
        [*group_cols, "merged_into"],
        "left",
    )
    labels = expanded.select(*group_cols, "node", coalesce("component", "merged_into"))
    return materialize(_run_local_union_find(small_graphs, group_cols).union(labels))


def _simplify_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        *group_cols,
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
    )
    return ordered.where(col("src") != col("dst")).distinct()


def _merge_neighbours(
    edges: DataFrame, group_cols: Sequence[str], iteration: int
) -> DataFrame:
    """Map each node to the node with the lowest hash in this iteration among itself and its neighbours."""

    def rank_endpoint(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(iteration), endpoint).alias("rank"),
            col(endpoint).alias("node"),
        )

    min_endpoint = least(rank_endpoint("src"), rank_endpoint("dst")).alias("lower_end")
    endpoints = edges.select(
        *group_cols, explode(array("src", "dst")).alias("node"), min_endpoint
    )
    return endpoints.groupBy(*group_cols, "node").agg(
        F.min("lower_end")["node"].alias("merged_into")
    )


def _contract_edges(
    edges: DataFrame, node_mapping: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined = adaptive_skew_join(
            edges,
            node_mapping.withColumnRenamed("node", endpoint),
            [*group_cols, endpoint],
        )
        edges = joined.drop(endpoint).withColumnRenamed("merged_into", endpoint)
    return edges


def _run_local_union_find(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Label each graph with a vectorised union-find. The caller must check that each graph fits in one task."""
    keys = list(group_cols)

    def label_graph(graph: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(pd.concat([graph["src"], graph["dst"]]))
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        key_rows = graph[keys].iloc[np.zeros(len(nodes), dtype=int)]
        return key_rows.assign(node=nodes, component=nodes[root])

    schema = edges.select(
        *keys, col("src").alias("node"), col("dst").alias("component")
    ).schema
    return edges.groupBy(*keys).applyInPandas(label_graph, schema)
