"""Pairwise vector comparison within cells of any size, using matrix multiplication over bounded-size tiles."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from quotemill.distributed.batches import rebatch_by_group
from quotemill.distributed.components import label_local_components
from quotemill.distributed.joins import join_lookup
from quotemill.session import get_shuffle_partitions
from quotemill.storage.scratch import stored

Members = dict[str, np.ndarray]


def group_by_dimension(batch: pa.RecordBatch) -> Iterator[Members]:
    """Group rows by vector dimension and yield their columns, replacing `embedding` with float64 `unit` vectors."""
    dimensions = batch["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        group = batch.filter(dimensions == dimension)
        vectors = (
            group["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        # Scale by the largest component first to avoid overflow when computing the L2 norm.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        columns = {
            name: np.asarray(group[name])
            for name in group.column_names
            if name != "embedding"
        }
        yield columns | {
            "unit": vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        }


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split each cell's `host` and `guest` nodes into slices, and replicate each node to its slices' tiles."""
    slice_counts = [
        ceil(count_if(role) / tile_size).alias(f"{role}_slices")
        for role in ("host", "guest")
    ]
    cell_sizes = entries.groupBy("cell").agg(count("*").alias("members"), *slice_counts)
    # Large `guest`-only cells produce no pairs, but stay in the lookup so that the join can handle their skew.
    cell_lookup = cell_sizes.filter(
        "members > 1 AND (host_slices > 0 OR guest_slices > 1)"
    )
    candidates = join_lookup(
        entries, cell_lookup, ["cell"], row_counts="members"
    ).filter("host_slices > 0")
    row, column = (
        pmod(xxhash64("node"), f"{role}_slices") for role in ("host", "guest")
    )
    row_tiles = transform(
        sequence(lit(0), col("guest_slices") - 1), lambda index: array(row, index)
    )
    column_tiles = transform(
        sequence(lit(0), col("host_slices") - 1), lambda index: array(index, column)
    )
    is_host = col("host")
    is_guest = col("guest")
    coords = col("place")
    combined_tiles = concat(row_tiles, array_remove(column_tiles, array(row, column)))
    tiles = (
        when(~is_guest, row_tiles)
        .when(~is_host, column_tiles)
        .otherwise(combined_tiles)
    )
    roles = {
        "host": is_host & (coords[0] == row),
        "guest": is_guest & (coords[1] == column),
        "tile": xxhash64("cell", coords),
    }
    return (
        candidates.withColumn("place", explode(tiles))
        .withColumns(roles)
        .select(*entries.drop("cell").columns, "tile")
    )


def search_cells(
    entries: DataFrame,
    vectors: DataFrame,
    tile_size: int,
    compare: Callable[[Members], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Run `compare` on complete tiles, covering each (`host`, `guest`) pair in a cell once, and materialize the result.

    `entries` assigns each `node` to a `table` and `cell` as a `host`, a `guest` or both (the two sides of a
    comparison). `vectors` holds each node's `embedding` and is joined only to entries that have a candidate pair.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(batches, "tile"):
            for members in group_by_dimension(batch):
                yield from compare(members)

    tiles = _assign_tiles(entries, tile_size).join(vectors, "node")
    partitioned = tiles.repartition(
        get_shuffle_partitions(vectors.sparkSession), "tile"
    ).sortWithinPartitions("table", "tile")
    return stored(
        partitioned.mapInArrow(
            compare_partition, "node long, links long, bundle long, parent long"
        )
    )


def find_similar_pairs(
    members: Members, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (`host`, `guest`) row index pairs in each tile with cosine >= `min_cosine`, and their cosines."""
    tile_ids = members["tile"]
    unit_vectors = members["unit"]
    pairs = []
    cosines = []
    for start, end in pairwise(
        [0, *np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(tile_ids)]
    ):
        left, right = (
            start + np.flatnonzero(members[role][start:end])
            for role in ("host", "guest")
        )
        similarities = unit_vectors[left] @ unit_vectors[right].T
        matches = np.nonzero((similarities >= min_cosine) & (left[:, None] != right))
        pairs.append(np.stack([left[matches[0]], right[matches[1]]]))
        cosines.append(similarities[matches])
    return np.hstack(pairs), np.concatenate(cosines)


def aggregate_links(members: Members, pairs: np.ndarray) -> pa.RecordBatch:
    """Aggregate pairs into each `node`'s matched row count (`links`) and its `bundle`'s component root (`parent`)."""
    nodes, first_rows, node_indices = np.unique(
        members["node"], return_index=True, return_inverse=True
    )
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        link_counts, node_indices[pairs].ravel(), members["copies"][pairs[::-1]].ravel()
    )
    bundles, bundle_indices = np.unique(members["bundle"], return_inverse=True)
    parents = bundles[label_local_components(bundle_indices[pairs], len(bundles))]
    node_to_bundle = bundle_indices[first_rows]
    columns = {
        "node": nodes,
        "links": link_counts,
        "bundle": bundles[node_to_bundle],
        "parent": parents[node_to_bundle],
    }
    return pa.record_batch(columns).filter(link_counts > 0)
