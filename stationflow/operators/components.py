"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length and the edge count never grows. A node's neighbours are
only ever aggregated, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode, when

from stationflow.operators.joins import lookup_join
from stationflow.session import checkpoint, materialize


def find_connected_components(
    df: DataFrame, node_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group nodes that are connected, directly or transitively, by equal `link_cols` values.

    Returns `node_col` and `group_id`, the component's minimum node id. Isolated nodes are omitted.
    Nodes that share a value are each linked to their minimum node rather than pairwise.
    """
    df = checkpoint(df.select(node_col, *link_cols))
    min_nodes = (
        df.groupBy(*link_cols)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("_top"))
        .filter(col("low") < col("_top"))
    )
    links = lookup_join(df, min_nodes, link_cols).select(
        col(node_col).alias("high"), "low"
    )
    edges = _compact_edges(links.filter(col("high") > col("low")))
    while not _is_star_forest(edges):
        edges = _compact_edges(_small_star(_large_star(edges)))
    members = edges.select(explode(array("high", "low")).alias(node_col), "low")
    return members.distinct().withColumnRenamed("low", "group_id")


def _compact_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, compress paths within each partition and materialize the result."""
    return materialize(
        edges.distinct().mapInArrow(_link_local_components, "high bigint, low bigint")
    )


def _link_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the minimum node of its partition-local component, using union-find."""
    edge_arrays = [np.array([batch["high"], batch["low"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while np.any(root[endpoints[0]] != root[endpoints[1]]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
    non_root = nodes != nodes[root]
    yield pa.record_batch(
        [nodes[non_root], nodes[root][non_root]], names=["high", "low"]
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_high").alias("leaf")
    )
    return nodes.filter((col("leaf") == 1) & (col("degree") > 1)).isEmpty()
