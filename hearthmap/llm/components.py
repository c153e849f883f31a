"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmap.sources.scratch import Workspace

_EDGE_BATCH_SIZE = 1 << 20


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` must have two long columns. Each iteration contracts the edges within a task into star
    graphs, links a node's other parents to its smallest parent, and applies pointer jumping to
    halve path lengths. Skew from high-degree nodes only reaches a partial aggregation and joins
    that adaptive query execution splits.
    """
    while True:
        star_edges = workspace.stage(
            edges.mapInArrow(_contract_edge_batches, "node long, parent long")
        )
        children = star_edges.selectExpr("node", "parent", "false AS is_parent")
        parents = star_edges.selectExpr("parent", "bigint(NULL)", "true")
        is_unconverged = (
            "count(parent) > 0 AND (any(is_parent) OR min(parent) < max(parent))"
        )
        unconverged = workspace.stage(
            children.union(parents)
            .groupBy("node")
            .agg(
                F.min("parent").alias("smallest"),
                F.expr(is_unconverged).alias("is_unsettled"),
            )
            .filter("is_unsettled")
            .drop("is_unsettled")
        )
        if unconverged.isEmpty():
            return star_edges.toDF("node", "root").distinct()
        edges = (
            star_edges.join(unconverged, "node", "left")
            .join(unconverged.toDF("parent", "above"), "parent", "left")
            .selectExpr(
                "if(smallest < parent, smallest, node)", "coalesce(above, parent)"
            )
            .toDF("node", "parent")
        )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component for an in-memory graph."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)
