"""Near-duplicate detection for embeddings using E8 lattice locality-sensitive hashing (LSH).

In each hash table, a vector is assigned to one E8 home cell and probes the nearest neighbouring cells. Vectors
assigned to a cell are compared by exact cosine similarity with all vectors that are assigned to it or probe it. Tasks
emit link counts and one edge per vector rather than every matching pair.

To keep the cost of dense clusters linear in their size, identical vectors are deduplicated into one node, and
near-identical vectors in a dense cell are grouped into a bundle that is searched through a single representative.
The triangle inequality on angles then determines whether all or none of the pairs between two bundles are linked.
Individual members are compared only when that bound is inconclusive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quotemill.distributed.components import connected_components
from quotemill.distributed.joins import join_lookup
from quotemill.llm.e8 import LatticeTables
from quotemill.llm.kernels import limit_arrow_batch_size
from quotemill.llm.vector_tiles import (
    Members,
    group_by_dimension,
    find_similar_pairs,
    search_cells,
    aggregate_links,
)
from quotemill.storage.scratch import stored

# Well above the floating-point error of an angle, which is largest when the cosine is near 1.
_ANGLE_MARGIN = 1e-5
_CONTENT_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class LatticeSearchConfig:
    """Search settings for linking vectors with a cosine similarity of at least `threshold`.

    The defaults give about 99% recall for pairs exactly at the threshold. `spread` is the distance between such a pair
    per projected coordinate, in lattice units. Each additional block makes random collisions roughly 100 times rarer
    and requires about 50% more tables for the same recall. `tile_size` bounds the work per task. Near-identical
    vectors are bundled in cells with more than `crowd_size` assigned vectors.
    """

    threshold: float = 0.95
    tables: int = 16
    blocks: int = 3
    probes: int = 4
    spread: float = 0.16
    tile_size: int = 512
    crowd_size: int = 4
    seed: int = 0
    _lattices: dict[int, LatticeTables] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's home cell key in the given table, followed by the keys of its probed cells."""
        if (dimensions := unit_vectors.shape[1]) not in self._lattices:
            scale = self.spread / max(math.sqrt(2 - 2 * self.threshold), 1e-3)
            self._lattices[dimensions] = LatticeTables(
                dimensions, self.tables, self.blocks, scale, self.seed
            )
        return self._lattices[dimensions].cells(unit_vectors, table, self.probes)


def _build_cell_entries(
    nodes: DataFrame, config: LatticeSearchConfig, tables: int
) -> DataFrame:
    """Return a row per `node` and home or probed `cell`. `guest` is always true, and `host` marks the home cells."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (
            group for batch in batches for group in group_by_dimension(batch)
        ):
            keys = np.hstack(
                [config.cells(members["unit"], table) for table in range(tables)]
            )
            cells = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )
            yield pa.record_batch({"node": members["node"], "cells": cells})

    hashed = stored(
        nodes.select("node", "embedding").mapInArrow(
            hash_batches, "node long, cells array<long>"
        )
    )
    position = col("place")
    cells_per_table = 1 + config.probes
    cols = {
        "table": floor(position / cells_per_table),
        "host": position % cells_per_table == 0,
        "guest": lit(True),
    }
    return (
        hashed.select("node", posexplode("cells").alias("place", "cell"))
        .withColumns(cols)
        .drop("place")
    )


def _angle(col_a: str, col_b: str) -> Column:
    """Return the angle between two vectors, or null if their norms are too extreme to compute it reliably."""

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda x, y: x + y,
        )

    sq_norms = dot(col_a, col_a), dot(col_b, col_b)
    cos = dot(col_a, col_b) / sqrt(sq_norms[0] * sq_norms[1])
    return when(
        sq_norms[0].between(1e-99, 1e99) & sq_norms[1].between(1e-99, 1e99),
        acos(least(cos, lit(1))),
    )


def _assign_bundles(nodes: DataFrame, config: LatticeSearchConfig) -> DataFrame:
    """Return the nodes assigned to a representative, with its id as `bundle` and their angle to it as `radius`."""
    home_cells = (
        _build_cell_entries(nodes, config, tables=1)
        .filter("host")
        .select("node", "cell")
    )
    cell_stats = home_cells.groupBy("cell").agg(
        F.min("node").alias("node"), count("*").alias("residents")
    )
    centres = cell_stats.filter(col("residents") > config.crowd_size).join(
        nodes, "node"
    )
    centres = centres.select(
        "cell", col("node").alias("bundle"), col("embedding").alias("centre")
    )
    pairs = (
        join_lookup(home_cells, centres, ["cell"])
        .filter(col("node") != col("bundle"))
        .join(nodes, "node")
    )
    distances = stored(
        pairs.select(
            "node",
            "bundle",
            (_angle("embedding", "centre") + _ANGLE_MARGIN).alias("radius"),
        )
    )
    # A radius below a quarter of the threshold angle links all pairs within a bundle and across overlapping bundles.
    return distances.filter(col("radius") < math.acos(config.threshold) / 4)


def _is_first_collision(
    pairs: np.ndarray, members: Members, config: LatticeSearchConfig
) -> np.ndarray:
    """Return a mask that selects each pair only in the first table where it collides.

    If a pair collides in both home cells, the home cell of the smaller node id is used. Rehashing the vectors gives
    the same result in every task, so pairs are deduplicated without a shuffle.
    """
    keys = np.empty((1 + config.probes, len(members["node"])), np.int64)
    is_first = np.zeros(pairs.shape[1], bool)
    pending = np.arange(pairs.shape[1])
    table = 0

    def probes_home_cell(guests: np.ndarray, hosts: np.ndarray) -> np.ndarray:
        home_cells = keys[0, hosts]
        return np.logical_or.reduce([cells[guests] == home_cells for cells in keys])

    while pending.size:
        hosts, guests = pairs[:, pending]
        active_indices = np.flatnonzero(np.bincount(np.append(hosts, guests)))
        keys[:, active_indices] = config.cells(members["unit"][active_indices], table).T
        is_current_table = members["table"][hosts] == table
        has_reverse_hit = probes_home_cell(hosts, guests)
        is_first[pending] = is_current_table & (
            ~has_reverse_hit | (members["node"][hosts] < members["node"][guests])
        )
        pending = pending[
            ~(is_current_table | has_reverse_hit | probes_home_cell(guests, hosts))
        ]
        table = table + 1
    return is_first


def _search_bundles(bundles: DataFrame, config: LatticeSearchConfig) -> DataFrame:
    """Return link counts for fully linked bundles.

    A row with null `links` is an uncertain pair, with the larger bundle in `bundle` and the smaller in `node`.
    """

    def compare(members: Members) -> Iterator[pa.RecordBatch]:
        max_angle = math.acos(config.threshold)
        max_margin = 2 * members["radius"].max()
        pairs, cosines = find_similar_pairs(
            members,
            min(math.cos(min(max_angle + max_margin, math.pi)), config.threshold),
        )
        margins = members["radius"][pairs].sum(axis=0)
        is_uncertain = np.abs(np.arccos(np.clip(cosines, -1, 1)) - max_angle) < margins
        is_first = _is_first_collision(pairs, members, config)
        yield aggregate_links(
            members, pairs[:, is_first & ~is_uncertain & (cosines >= config.threshold)]
        )

        uncertain = pairs[:, is_first & is_uncertain]
        smaller, larger = members["node"][
            np.take_along_axis(
                uncertain, members["copies"][uncertain].argsort(axis=0), 0
            )
        ]
        nulls = pa.nulls(len(smaller), pa.int64())
        yield pa.record_batch(
            {"node": smaller, "links": nulls, "bundle": larger, "parent": nulls}
        )

    return search_cells(
        _build_cell_entries(bundles, config, config.tables),
        bundles,
        config.tile_size,
        compare,
    )


def _resolve_uncertain_links(
    uncertain: DataFrame, nodes: DataFrame, config: LatticeSearchConfig
) -> DataFrame:
    """Count links per node by comparing each larger bundle's members with those of all its uncertain matches."""

    def compare(members: Members) -> Iterator[pa.RecordBatch]:
        yield aggregate_links(members, find_similar_pairs(members, config.threshold)[0])

    if uncertain.isEmpty():
        return uncertain
    cell_bundles = uncertain.select(
        col("bundle").alias("cell"), explode(array("bundle", "node")).alias("bundle")
    )
    is_host = col("bundle") == col("cell")
    entries = join_lookup(
        nodes.select("node", "bundle"), cell_bundles.distinct(), ["bundle"]
    )
    entries = entries.withColumns(
        {"table": lit(0), "host": is_host, "guest": ~is_host}
    ).drop("bundle")
    return search_cells(
        entries,
        nodes.select("node", "bundle", "copies", "embedding"),
        config.tile_size,
        compare,
    )


def _find_linked_nodes(nodes: DataFrame, config: LatticeSearchConfig) -> DataFrame:
    """Return the nodes whose rows have at least one link, with their `n_links` and `component`."""
    assignments = _assign_bundles(nodes, config)
    nodes = nodes.join(assignments, "node", "left").withColumn(
        "bundle", coalesce("bundle", "node")
    )
    bundle_stats = (
        nodes.filter(isnotnull("radius"))
        .groupBy("bundle")
        .agg(F.sum("copies"), F.max("radius"))
    )
    bundle_stats = stored(bundle_stats.toDF("bundle", "following", "radius"))
    with_stats = join_lookup(
        nodes.drop("radius"), bundle_stats, ["bundle"], "left"
    ).fillna(0, ["following", "radius"])
    with_stats = with_stats.withColumn("copies", col("copies") + col("following"))
    bundles = stored(
        with_stats.filter("node = bundle").select(
            "node", "bundle", "copies", "radius", "embedding"
        )
    )

    bundle_links = _search_bundles(bundles, config)
    node_links = _resolve_uncertain_links(
        bundle_links.filter(isnull("links")), nodes, config
    )
    edges = (
        bundle_links.union(node_links)
        .filter(col("bundle") != col("parent"))
        .select("bundle", "parent")
    )
    components = connected_components(edges.toDF("node", "parent")).withColumnRenamed(
        "node", "bundle"
    )

    internal_links = bundles.filter(col("copies") > 1).select(
        "bundle", (col("copies") - 1).alias("links")
    )
    bundle_counts = (
        internal_links.union(bundle_links.select("bundle", "links"))
        .groupBy("bundle")
        .agg(F.sum("links").alias("common"))
    )
    node_counts = node_links.groupBy("node").agg(F.sum("links").alias("own"))
    linked = join_lookup(
        nodes.drop("embedding"),
        bundle_counts.join(components, "bundle", "full"),
        ["bundle"],
    )
    cols = {
        "n_links": zeroifnull("common") + zeroifnull("own"),
        "component": coalesce("component", "bundle"),
    }
    return linked.join(node_counts, "node", "left").withColumns(cols)


def find_near_duplicates(
    vectors: DataFrame, config: LatticeSearchConfig = LatticeSearchConfig()
) -> DataFrame:
    """Return `n_links` to other rows, `component_id` and a `kept` flag for each (`vec_id`, `embedding`) row.

    `component_id` is the smallest id in the connected component, and the row with that id is kept. Vectors that are
    null, empty or all zero, or contain a null or non-finite value, have no links. Vectors of different dimensions are
    never linked. Duplicate rows are preserved and linked to each other. A row with a null id can be linked but is
    never kept. Other columns are ignored.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    hash_cols = [
        when(is_valid, xxhash64(lit(name), "embedding")).alias(name)
        for name in _CONTENT_HASH_COLUMNS
    ]
    hashed = vectors.select("vec_id", "embedding", *hash_cols)
    grouped = hashed.dropna(subset=_CONTENT_HASH_COLUMNS).groupBy(
        *_CONTENT_HASH_COLUMNS
    )
    nodes = grouped.agg(
        first("embedding").alias("embedding"),
        count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    linked = stored(
        _find_linked_nodes(nodes, config).select(
            *_CONTENT_HASH_COLUMNS, "first_id", "n_links", "component"
        )
    )
    components = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    results = join_lookup(linked, components, ["component"]).select(
        *_CONTENT_HASH_COLUMNS, "n_links", "component_id"
    )

    component_id = coalesce("component_id", "vec_id")
    return join_lookup(
        hashed.drop("embedding"), results, _CONTENT_HASH_COLUMNS, "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )
