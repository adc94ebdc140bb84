"""Exact k-nearest-neighbour search for low-dimensional points.

Oversized cells are split at the quartiles of their widest axis, level by level, until all are small. Each point first
searches its own cell, then traverses the split tree to the cells within its current k-th neighbour distance, usually
only a few. Cell assignment and routing use aggregations and joins, so they work the same way at any scale.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.distributed.joins import join_lookup
from quotemill.session import get_shuffle_partitions
from quotemill.storage.scratch import stored

POINTS_PER_CELL = 256
# Splits only affect load balancing, so approximate quartiles are sufficient.
_QUARTILE_ACCURACY = 100


def _length(offsets: Iterable[Column]) -> Column:
    return sqrt(reduce(operator.add, (offset * offset for offset in offsets)))


def _compute_cell_splits(
    points: DataFrame, axes: list[str], points_per_cell: int
) -> DataFrame:
    """Return the split `axis` and ascending `cuts` for each oversized `cell`. Every split has points on both sides."""
    quartiles = (
        percentile_approx(axis, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY) for axis in axes
    )
    quantiles = (
        concat(array(F.min(a)), q, array(F.max(a)))
        for a, q in zip(axes, quartiles, strict=True)
    )
    cells = points.groupBy("cell").agg(
        count("*").alias("points"), array(*quantiles).alias("marks")
    )
    widths = transform(
        "marks", lambda q, axis: struct(q[3] - q[1], q[4] - q[0], axis.alias("axis"))
    )
    oversized = cells.filter(col("points") > points_per_cell).withColumn(
        "axis", array_max(widths)["axis"]
    )
    axis_quantiles = get("marks", "axis")
    splits = array_distinct(
        F.filter(
            F.slice(axis_quantiles, 2, 3), lambda quartile: quartile < axis_quantiles[4]
        )
    )
    # If all quartiles equal the maximum, split at the midpoint of the range, or as close as double precision allows.
    midpoint = coalesce(
        nullif(axis_quantiles[0] / 2 + axis_quantiles[4] / 2, axis_quantiles[4]),
        axis_quantiles[0],
    )
    return oversized.select(
        "cell",
        "axis",
        when(size(splits) > 0, splits).otherwise(array(midpoint)).alias("cuts"),
    )


def _assign_cells(
    points: DataFrame, axes: list[str], points_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf `cell`, and the splits at each tree level."""
    assigned = stored(points.withColumn("cell", xxhash64("space")))
    levels = []
    while not (
        splits := stored(_compute_cell_splits(assigned, axes, points_per_cell))
    ).isEmpty():
        child_index = size(
            F.filter("cuts", lambda split: split < get(array(*axes), "axis"))
        )
        cell = when(isnull("cuts"), col("cell")).otherwise(
            xxhash64("cell", child_index)
        )
        assigned = stored(
            join_lookup(assigned, splits, ["cell"], "left")
            .withColumn("cell", cell)
            .drop("axis", "cuts")
        )
        levels.append(splits)
    return assigned, levels


def _route_to_child_cells(
    queries: DataFrame, splits: DataFrame, axes: list[str]
) -> DataFrame:
    """Route each query point to the child cells whose minimum distance, from the per-axis gaps, is within `reach`."""
    child_indices = sequence(lit(0), zeroifnull(array_size("cuts")))
    children = join_lookup(queries, splits, ["cell"], "left").withColumn(
        "side", explode(child_indices)
    )
    value = get(array(*axes), "axis")
    child_index = col("side")
    gap = greatest(
        get("cuts", child_index - 1) - value, value - get("cuts", child_index)
    )
    gaps = {
        f"{a}_gap": greatest(f"{a}_gap", when(col("axis") == index, gap))
        for index, a in enumerate(axes)
    }
    cell = when(isnull("cuts"), col("cell")).otherwise(xxhash64("cell", child_index))
    routed = children.withColumns({**gaps, "cell": cell})
    return routed.filter(_length(map(col, gaps)) <= col("reach")).select(
        *queries.columns
    )


def _find_nearest_in_cell(
    queries: DataFrame, assigned: DataFrame, axes: list[str], k: int
) -> DataFrame:
    """Return each query point's `k` nearest neighbours within `reach` in its cell, breaking ties by id."""

    def search_cell(cell_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        offsets = (
            np.subtract.outer(
                cell_queries[axis].to_numpy(), candidates[axis].to_numpy()
            )
            for axis in axes
        )
        distances = np.sqrt(sum(offset * offset for offset in offsets))
        self_indices = (
            pc.index_in(cell_queries["id"], candidates["id"]).fill_null(-1).to_numpy()
        )
        distances[self_indices[:, None] == np.arange(len(candidates))] = np.nan
        nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
        rows, ranks = np.nonzero(
            np.take_along_axis(distances, nearest, 1)
            <= cell_queries["reach"].to_numpy()[:, None]
        )
        keys = {name: cell_queries[name].take(rows) for name in ("space", "id")}
        columns = nearest[rows, ranks]
        return pa.table(
            keys
            | {
                "neighbour": candidates["id"].take(columns),
                "distance": distances[rows, columns],
            }
        )

    def group_by_cell(points: DataFrame, *columns: str) -> GroupedData:
        # Alias the columns to avoid ambiguous references when both cogroup sides derive from the same DataFrame.
        aliased = points.select(
            [col(name).alias(name) for name in ("cell", "id", *axes, *columns)]
        )
        return aliased.repartition(
            get_shuffle_partitions(points.sparkSession), "cell"
        ).groupBy("cell")

    cells = group_by_cell(queries, "space", "reach").cogroup(group_by_cell(assigned))
    return cells.applyInArrow(
        search_cell, "space int, id string, neighbour string, distance double"
    )


def _find_candidate_neighbours(
    assigned: DataFrame, levels: list[DataFrame], axes: list[str], k: int
) -> DataFrame:
    """Return (space, id, neighbour, distance) candidates, a superset of each point's true nearest neighbours."""
    local_matches = stored(
        _find_nearest_in_cell(
            assigned.withColumn("reach", lit(math.inf)), assigned, axes, k
        )
    )
    radii = local_matches.groupBy("space", "id").agg(
        when(count("*") == k, F.max("distance")).alias("reach")
    )
    queries = assigned.join(radii, ["space", "id"], "left").select(
        *("space", "id", *axes),
        col("cell").alias("home"),
        xxhash64("space").alias("cell"),
        coalesce("reach", lit(math.inf)).alias("reach"),
        *(lit(0.0).alias(f"{axis}_gap") for axis in axes),
    )
    for splits in levels:
        queries = stored(_route_to_child_cells(queries, splits, axes))
    return local_matches.union(
        _find_nearest_in_cell(
            queries.filter(col("cell") != col("home")), assigned, axes, k
        )
    )


def find_nearest_neighbours(
    points: DataFrame,
    axes: Sequence[str],
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each point's `k` nearest neighbours in the same space as (space, id, position, neighbour, distance).

    `points` must have an integer `space`, a string `id` and finite `axes`, and is read twice. Ties are broken by the
    smaller id, so the result does not depend on `points_per_cell`. At most `k + 1` points with identical coordinates
    enter the search; the rest take their neighbours from those, at distance 0.
    """
    axes = list(axes)
    location_cols = [*axes, "space"]
    numbered = points.withColumn(
        "copy", row_number().over(Window.partitionBy(*location_cols).orderBy("id"))
    )
    capped_points = numbered.filter(col("copy") <= k + 1).select("space", "id", *axes)
    assigned, levels = _assign_cells(capped_points, axes, max(points_per_cell, k + 1))

    distance_window = Window.partitionBy("id", "space").orderBy("distance", "neighbour")
    ranked = _find_candidate_neighbours(assigned, levels, axes, k).select(
        "space",
        "id",
        row_number().over(distance_window).alias("position"),
        "neighbour",
        "distance",
    )

    locations = assigned.groupBy(*location_cols).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    duplicate_points = join_lookup(
        points, locations.filter(size("ids") > k), location_cols
    )
    overflow = duplicate_points.filter(col("id") > get("ids", k)).select(
        "space", "id", posexplode("ids")
    )
    overflow_neighbours = overflow.select(
        "space", "id", col("pos") + 1, "col", lit(0.0)
    )
    return ranked.union(overflow_neighbours).filter(col("position") <= k)
