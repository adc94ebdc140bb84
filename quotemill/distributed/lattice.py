"""Neighbourhood statistics for points on an integer grid, at a per-point cost independent of density.

The grid is partitioned into tiles, each with a halo of the points just outside it. With a tile's points
sorted, a box query is a fixed number of contiguous ranges, and a prefix sum gives the weight of each range
without scanning its points.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
)

from quotemill.distributed.batches import rebatch_by_group
from quotemill.session import get_shuffle_partitions

_TILE_WIDTH = 64
_RUNS_PER_STEP = 500_000


@dataclass(frozen=True)
class _TileIndex:
    """Index of the points in a batch of tiles. The sorted `keys` encode tile and coordinates as base-`side` digits."""

    keys: np.ndarray
    side: int
    dimensions: int

    def runs(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of the key ranges covering each point's box, one column per point."""
        offsets = np.zeros(1, dtype=np.int64)
        for _ in range(self.dimensions - 1):
            offsets = (
                np.add.outer(offsets, np.arange(-radius, radius + 1)).ravel()
                * self.side
            )
        centres = np.add.outer(offsets, self.keys[points])
        return np.searchsorted(self.keys, centres - radius), np.searchsorted(
            self.keys, centres + radius, side="right"
        )

    def nearest(
        self, points: np.ndarray, ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Expand the radius until every point has a neighbour, yielding (points, radius, minimum neighbour ranks)."""
        sentinel = len(ranks)
        for radius in itertools.count(1):
            if len(points) == 0:
                return
            cursor, end = self.runs(points, radius)
            min_ranks = np.full(len(points), sentinel)
            while (in_range := cursor < end).any():
                candidate_ranks = np.where(
                    in_range & (cursor != points),
                    ranks.take(cursor, mode="clip"),
                    sentinel,
                )
                min_ranks = np.minimum(min_ranks, candidate_ranks.min(axis=0))
                cursor = cursor + 1
            yield points[min_ranks < sentinel], radius, min_ranks[min_ranks < sentinel]
            points = points[min_ranks == sentinel]


def _compute_neighbourhood_stats(
    batch: pa.RecordBatch, index: _TileIndex, max_radius: int
) -> pa.RecordBatch:
    """Add `weight_within`, `distance` and `nearest` to the batch, and drop halo points."""
    weights = batch["weight"].to_numpy()
    core_points = np.flatnonzero(batch["is_own"])
    prefix_sums = np.append(0, np.cumsum(weights))
    label_order = pc.sort_indices(batch["label"]).to_numpy()
    ranks = np.argsort(label_order)

    weight_within, distance, nearest = np.zeros((3, len(batch)), dtype=np.int64)
    runs_per_point = (2 * max_radius + 1) ** (index.dimensions - 1)
    for points in np.array_split(
        core_points, len(core_points) * runs_per_point // _RUNS_PER_STEP + 1
    ):
        start, end = index.runs(points, max_radius)
        weight_within[points] = (prefix_sums[end] - prefix_sums[start]).sum(axis=0)
        for matched, radius, rank in index.nearest(
            points[weight_within[points] > weights[points]], ranks
        ):
            distance[matched], nearest[matched] = radius, label_order[rank]

    is_isolated = distance == 0
    batch = batch.append_column("weight_within", pa.array(weight_within))
    batch = batch.append_column(
        "distance", pa.array(distance, pa.int32(), mask=is_isolated)
    )
    return batch.append_column(
        "nearest", batch["label"].take(pa.array(nearest, mask=is_isolated))
    ).take(core_points)


def _replicate_to_tiles(
    points: DataFrame, space_col: str, axes: Sequence[str], max_radius: int
) -> DataFrame:
    """Replicate each point to every `tile` within `max_radius`, adding its offset `place` and an `is_own` flag."""
    side = _TILE_WIDTH + 2 * max_radius
    tiled, key, is_own = points, lit(0), lit(True)
    for axis in axes:
        bounds = (col(axis) - max_radius, col(axis) + max_radius)
        origins = array_distinct(
            array(*(bound - pmod(bound, _TILE_WIDTH) for bound in bounds))
        )
        offset = col(axis) - col(f"origin_{axis}")
        tiled = tiled.withColumn(f"origin_{axis}", explode(origins)).filter(
            (offset + max_radius).between(0, side - 1)
        )
        key = key * side + (offset + max_radius).cast("long")
        is_own = is_own & offset.between(0, _TILE_WIDTH - 1)
    tile = concat_ws(" ", space_col, *(f"origin_{axis}" for axis in axes))
    return tiled.select(
        *points.columns, tile.alias("tile"), key.alias("place"), is_own.alias("is_own")
    )


def with_neighbourhood_stats(
    points: DataFrame, space_col: str, axes: Sequence[str], max_radius: int
) -> DataFrame:
    """Add `weight_within` (total weight, self included), the `nearest` label and its `distance` within `max_radius`.

    `points` must be distinct within each value of `space_col`, and have a positive `weight` and a string `label`.
    Uses Chebyshev distance, the largest difference on any axis. Ties are broken by the smallest label.
    """
    if not 0 <= 2 * max_radius <= _TILE_WIDTH:
        raise ValueError(f"the reach must be between 0 and {_TILE_WIDTH // 2}")
    side = _TILE_WIDTH + 2 * max_radius
    dimensions = len(axes)

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_ids in rebatch_by_group(batches, "tile"):
            index = _TileIndex(
                tile_ids * side**dimensions + batch["place"].to_numpy(),
                side,
                dimensions,
            )
            yield _compute_neighbourhood_stats(batch, index, max_radius).drop_columns(
                ["tile", "place", "is_own"]
            )

    tiled = _replicate_to_tiles(points, space_col, axes, max_radius).repartition(
        get_shuffle_partitions(points.sparkSession), "tile"
    )
    schema = (
        f"{points.schema.toDDL()}, weight_within long, distance int, nearest string"
    )
    return tiled.sortWithinPartitions("tile", "place").mapInArrow(search_tiles, schema)
