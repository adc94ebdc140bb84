"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in
a logarithmic number of iterations in practice, even for long chains, and never increases the edge count.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from quotemill.distributed.joins import join_lookup
from quotemill.storage.scratch import stored

_BATCHES_PER_CONTRACTION = 100
_EDGES_PER_TASK = 1_000_000


def label_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return component labels for nodes 0 to `num_nodes - 1`, given a (2, n) edge array that fits in one task."""
    root = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into stars with the same connectivity, to save iterations later."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = pa.concat_arrays(pa.concat_batches(chunk).columns)
        nodes = endpoints.unique().sort()
        root = label_local_components(
            pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1).astype(np.int64),
            len(nodes),
        )
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that one."""
    min_parents = _get_min_parents(edges)
    other_edges = join_lookup(edges, min_parents, ["node"]).filter(
        col("parent") != col("lowest")
    )
    return (
        min_parents.union(other_edges.select("parent", "lowest"))
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "member")
    )
    node_stats = endpoints.groupBy("member").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return node_stats.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list with its `component`, identified by the smallest reachable node.

    `edges` must have the columns `node` and `parent`, where `parent` is the smaller of the two.
    """
    edges = stored(edges.select("node", "parent").distinct())
    # Coalesce first: local contraction is more effective on larger partitions.
    edges = stored(
        edges.coalesce(edges.count() // _EDGES_PER_TASK + 1).mapInArrow(
            _contract_edges, edges.schema
        )
    )
    while not _is_star_forest(edges):
        edges = stored(_apply_large_star(stored(_apply_small_star(edges))))
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return edges.union(roots).toDF("node", "component")
