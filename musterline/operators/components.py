"""Compute connected components of many independent graphs, any of which may be too large for one task.

Graphs are reduced by randomized contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020) until the largest fits in one task. Usually no contraction is needed.
Each task then solves a bundle of graphs locally with vectorized array operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.operators.joins import lookup_join
from musterline.sources.scratch import materialize

# Maximum graph size for a single task, and target size for a bundle of smaller graphs.
EDGES_PER_TASK = 500_000
EDGES_PER_BUNDLE = 20_000


def connected_components(
    edges: DataFrame, graph: list[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with the smallest node ID in its ``component``.

    ``edges`` links ``node`` to ``neighbour`` within the graph identified by the ``graph`` columns.
    """
    contractions = []
    while True:
        edges = materialize(_deduplicate_edges(edges, graph))
        edge_stats = (
            edges.groupBy(graph).count().agg(F.sum("count"), F.max("count")).first()
        )
        total_edges, max_edges = (count or 0 for count in edge_stats)
        if max_edges <= edges_per_task:
            break
        # Use each seed twice: a new hash order only halves a star graph, but a repeat collapses it fully.
        contractions.append(
            materialize(_delegates(edges, graph, seed=len(contractions) // 2))
        )
        for endpoint in ("node", "neighbour"):
            edges = _relabel(edges, endpoint, contractions[-1], graph)

    labels = _find_local_components(
        edges, graph, bundles=total_edges // EDGES_PER_BUNDLE + 1
    )
    if not contractions:
        return labels
    for representatives in reversed(contractions):
        labels = materialize(_relabel(representatives, "component", labels, graph))
    min_nodes = labels.groupBy(*graph, F.col("component").alias("label")).agg(
        F.min("node")
    )
    return _relabel(
        labels, "component", min_nodes.toDF(*graph, "node", "component"), graph
    )


def _deduplicate_edges(edges: DataFrame, graph: list[str]) -> DataFrame:
    endpoints = ("node", "neighbour")
    return (
        edges.where(F.col("node") != F.col("neighbour"))
        .select(
            *graph,
            F.greatest(*endpoints).alias("node"),
            F.least(*endpoints).alias("neighbour"),
        )
        .distinct()
    )


def _delegates(edges: DataFrame, graph: list[str], seed: int) -> DataFrame:
    """Set each node's ``component`` to the node with the lowest hash among itself and adjacent nodes."""
    endpoints = [F.col("node"), F.col("neighbour")]
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), node), node.alias("id"))
            for node in endpoints
        )
    )
    return (
        edges.select(
            *graph,
            min_endpoint.alias("first"),
            F.explode(F.array(*endpoints)).alias("node"),
        )
        .groupBy(*graph, "node")
        .agg(F.min("first")["id"].alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, graph: list[str]
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    lookup = labels.select(
        *graph, F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup, [*graph, column], "left", salts=2)
        .withColumn(column, F.coalesce("_label", column))
        .select(df.columns)
    )


def _find_local_components(
    edges: DataFrame, graph: list[str], bundles: int
) -> DataFrame:
    def label_components(bundle: pd.DataFrame) -> pd.DataFrame:
        node_key = [*graph, "node"]
        endpoints = pd.concat(
            [bundle[node_key], bundle[[*graph, "neighbour"]].set_axis(node_key, axis=1)]
        )
        # Nodes are indexed in sorted order, so the smallest index corresponds to the smallest node ID.
        node_indices = endpoints.groupby(node_key, sort=True).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
        src, dst = np.split(node_indices, 2)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            min_roots, max_roots = np.sort([parent[src], parent[dst]], axis=0)
            np.minimum.at(parent, max_roots, min_roots)
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return nodes.assign(component=nodes["node"].to_numpy()[parent])

    schema = edges.select(*graph, "node", F.col("node").alias("component")).schema
    bundled_edges = edges.withColumn(
        "_bundle", F.pmod(F.xxhash64(*graph), F.lit(bundles))
    )
    return bundled_edges.groupBy("_bundle").applyInPandas(label_components, schema)
