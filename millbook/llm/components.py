"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from millbook.llm.corpus import checkpoint
from millbook.operators.joins import attach


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given an edge list of two long columns.

    Root nodes get no row of their own. Each iteration contracts the edges within every task, then replaces each edge's
    smaller endpoint with that endpoint's smallest neighbour. This is the alternating small-star/large-star algorithm
    (Kiveris et al., 2014), which converges in a logarithmic number of iterations. Edges are partitioned by their larger
    endpoint, so a component's root does not become a hot key.
    """
    edges = checkpoint(_contract_edges(edges.toDF("node", "root"), edges_per_task))
    while num_edges := edges.count():
        partitioned = edges.repartition(
            math.ceil(num_edges / edges_per_task), "node"
        ).sortWithinPartitions("node")
        edges = checkpoint(_contract_edges(partitioned, 2 * edges_per_task))
        if _is_star_forest(edges):
            break
        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges = checkpoint(
            attach(edges, parents, "root").select(
                "node", coalesce("above", "root").alias("root")
            )
        )
    return edges


def local_roots(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of about ``chunk_size`` edges to one edge per node, pointing to its root in that chunk."""

    def contract_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[local_roots(*np.split(node_indices, 2), len(nodes))]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield contract_chunk(buffer)
                buffer = []
        if buffer:
            yield contract_chunk(buffer)

    return edges.mapInArrow(contract_partition, "node long, root long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    return (
        endpoints.groupBy("node")
        .agg(((F.min("side") == 0) & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
