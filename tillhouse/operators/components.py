"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, the edge count never increases, and a
node's neighbours are only aggregated with ``min``, never collected into a list.
"""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.frames import aliased_exprs, project
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import ScratchSpace

_MAX_BUFFERED_BATCHES = 100


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edges`` must have the bigint columns ``high`` and ``low``, with ``high > low``.
    """
    while True:
        edges = scratch.save(_contract_edges_locally(edges.distinct()))
        if _is_star_forest(edges):
            return project(edges, node="high", root="low")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_exprs(smallest="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return project(edges_with_min, "high", low="coalesce(smallest, low)")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = lookup_join(edges, _min_neighbours(edges), ["high"])
    return project(edges_with_min, high="if(low = smallest, high, low)", low="smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(*aliased_exprs(tangled="bool_or(points) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )


def _contract_edges_locally(edges: DataFrame) -> DataFrame:
    """Contract bounded chunks of each partition's edges into stars, like a map-side combine, to save iterations."""

    def contract_partition(batches):
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            nodes, endpoints = np.unique(
                np.concatenate(pa.Table.from_batches(chunk).columns),
                return_inverse=True,
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            is_leaf = nodes != nodes[root]
            yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[root][is_leaf]})

    return edges.mapInArrow(contract_partition, "high bigint, low bigint")
