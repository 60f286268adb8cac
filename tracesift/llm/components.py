"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from tracesift.operators.lookups import Lookup
from tracesift.session import materialize

EDGES_SCHEMA = "high long, low long"


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the smallest node in its component, preserving the components with the fewest edges."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from `high` to `low`, return each `node` with the smallest node in its component as `root`.

    Roots themselves are omitted. Each iteration replaces an edge's low endpoint with that node's smallest neighbour,
    then contracts the edges in each batch to stars, so chains shrink by at least half. Edges are partitioned by their
    high endpoint, which keeps a component of any size distributed across tasks.
    """
    while True:
        edges = materialize(edges)
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        lowest = least("node", F.min("other")).alias("lowest")
        # Converged when every non-root node has exactly one edge, to a smaller node: each component is then a star.
        internal_nodes = (
            adjacency.groupBy("node")
            .agg(lowest, count("*").alias("degree"))
            .where("lowest < node AND degree > 1")
        )
        internal_nodes = Lookup(internal_nodes.drop("degree"), ["node"])
        if internal_nodes.is_empty:
            return edges.selectExpr("high AS node", "low AS root")
        joined = internal_nodes.join(edges.withColumnRenamed("low", "node"), "left")
        edges = (
            joined.selectExpr("high", "coalesce(lowest, node) AS low")
            .repartition("high")
            .distinct()
            .sortWithinPartitions("high")
            .mapInArrow(_contract, EDGES_SCHEMA)
        )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch to stars, carrying over the highest node's edge since it may have more in the next batch."""
    high = low = np.zeros(0, np.int64)
    for batch in batches:
        high, low = to_star_edges(
            np.append(high[-1:], batch["high"]), np.append(low[-1:], batch["low"])
        )
        yield pa.record_batch([high[:-1], low[:-1]], ["high", "low"])
    yield pa.record_batch([high[-1:], low[-1:]], ["high", "low"])
