"""Connected components of a graph.

Implements the large-star/small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Edges are redirected toward smaller nodes until each component is a
star, so the number of iterations is logarithmic rather than linear in the longest path. After each
iteration, every task also contracts its own edges locally, which eliminates most iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import checkpoint, materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`). Roots have no output row.

    `edges` has two bigint columns, in either order. Tasks are sized to contract about
    `links_per_task` edges each; larger partitions are processed in chunks of that size.
    """
    oriented_edges = materialize(_orient_edges(edges))
    n_partitions = max(1, math.ceil(oriented_edges.count() / links_per_task))
    while True:
        oriented_edges = materialize(
            _contract_within_partitions(
                oriented_edges.coalesce(n_partitions), links_per_task
            )
        )
        if _is_star_forest(oriented_edges):
            return oriented_edges
        oriented_edges = _small_star(_large_star(oriented_edges))


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract int64 node pairs into edges from each `node` to its component's minimum (`root`)."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_non_root = nodes != nodes[parent]
    return pa.record_batch(
        [nodes[is_non_root], nodes[parent[is_non_root]]], names=["node", "root"]
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return oriented_edges.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its own minimum neighbour, if that is smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, root_neighbours, ["root"], spread=["node"])
    return checkpoint(
        _orient_edges(joined.select("node", F.coalesce("lowest", "root").alias("root")))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], "inner", spread=["root"])
    other_endpoint = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined.select(other_endpoint.alias("other"), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n") > 1)).isEmpty()


def _contract_within_partitions(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each partition's edges to stars, `chunk_size` at a time, preserving connectivity."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            n_buffered += len(batch)
            if n_buffered >= chunk_size:
                yield contract_to_stars(np.concatenate(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield contract_to_stars(np.concatenate(buffer))

    return edges.mapInArrow(contract_batches, "node bigint, root bigint")
