"""Partition documents into size-balanced shards clustered by metadata, using the leaves of a k-d tree.

Each node is split along its widest dimension at the byte-weighted median. One distributed sort of narrow rows
splits all nodes of a level, so the medians are exact and the texts are shuffled only when they are written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc_nulls_last,
    ceil,
    col,
    concat_ws,
    element_at,
    isnotnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.distributed.joins import join_lookup
from quotemill.distributed.ordering import with_position, with_running_total
from quotemill.storage.exports import write_parquet
from quotemill.storage.scratch import stored

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_BYTES = 2**30

# Duplicate texts stay together if their total size is at most this fraction of a shard, or twice the largest text.
_UNSPLIT_SHARE = 0.02
_ADDED_COLUMNS = ("size", "shard", "slot")
_UNIT_KEY = ("content", "member", "member_row")


def _row_key(documents: DataFrame) -> Column:
    """Return a 128-bit hash of all columns that identifies each distinct row."""
    metadata_json = to_json(
        struct(
            *(documents[f"`{name}`"] for name in documents.columns if name != "text")
        )
    )
    return unhex(md5(concat_ws(" ", metadata_json, xxhash64("text")))).alias("key")


def _normalize_coordinates(df: DataFrame, axes: list[str]) -> DataFrame:
    """Replace the metadata columns `axes` with a `point` in the unit cube so that their ranges are comparable.

    Each coordinate is the value's normalized dense rank, so any orderable type works and outliers do not distort
    the scale. Nulls rank first.
    """
    ranked, coordinates = df, []
    for axis in axes:
        ranks = with_position(df.select(axis).distinct(), axis).withColumnRenamed(
            "position", f"{axis}_rank"
        )
        coordinates.append((col(f"{axis}_rank") - 1) / max(ranks.count() - 1, 1))
        ranked = join_lookup(ranked, ranks, [axis])
    return ranked.select(
        *(name for name in df.columns if name not in axes),
        array(*coordinates).alias("point"),
    )


def _split_level(
    units: DataFrame, num_dimensions: int, shard_bytes: float
) -> DataFrame:
    """Split each node in two. A node covers `leaves` shards starting at `shard`; odd counts split proportionally."""
    coordinates = [col("point")[axis] for axis in range(num_dimensions)]
    extents = units.groupBy("shard").agg(
        array(*(F.max(c) - F.min(c) for c in coordinates)).alias("widths")
    )
    split_axes = extents.select(
        "shard", array_position("widths", array_max("widths")).cast("int").alias("axis")
    )
    projected = join_lookup(units, stored(split_axes), ["shard"]).withColumn(
        "along", element_at("point", col("axis"))
    )
    cumulative = with_running_total(projected, "weight", "shard", "along", *_UNIT_KEY)

    # The running total spans all nodes, so each split targets a global offset and errors do not accumulate.
    left_leaves = ceil(col("leaves") / 2).cast("int")
    past_median = (
        col("running_total") - col("weight") / 2
        > (col("shard") + left_leaves) * shard_bytes
    )
    in_right_child = past_median & (col("leaves") > 1)
    child_columns = {
        "shard": col("shard") + when(in_right_child, left_leaves).otherwise(0),
        "leaves": when(in_right_child, col("leaves") - left_leaves).otherwise(
            left_leaves
        ),
    }
    return cumulative.withColumns(child_columns).select(*units.columns)


def _assign_shards(
    documents: DataFrame,
    shards: int | None,
    target_bytes: int,
    dimensions: Sequence[str],
) -> DataFrame:
    """Compute each row's `key`, `size`, `shard` and `slot`."""
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    df = documents.select(
        _row_key(documents),
        "doc_id",
        monotonically_increasing_id().alias("row_number"),
        xxhash64("text").alias("content"),
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        # Wrap values in a struct so that nulls join and sort like any other value.
        *(
            struct(col(name).alias("value")).alias(axis)
            for name, axis in zip(dimensions, axes, strict=True)
        ),
    )
    df = stored(df)
    total_bytes, max_bytes = df.select(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    shards = shards or max(-(-total_bytes // target_bytes), 1)

    text_groups = df.groupBy("content").agg(
        F.sum("size").alias("weight"), *(F.min(axis).alias(axis) for axis in axes)
    )
    text_groups = stored(_normalize_coordinates(stored(text_groups), axes))
    is_oversized = col("weight") > max(
        _UNSPLIT_SHARE * total_bytes / shards, 2 * max_bytes
    )
    df = join_lookup(
        df.drop(*axes),
        text_groups.filter(is_oversized).select("content", "point"),
        ["content"],
        "left",
    )
    member_keys = {"member": xxhash64("doc_id"), "member_row": col("row_number")}
    df = df.withColumns(
        {
            name: when(isnotnull("point"), value).otherwise(0)
            for name, value in member_keys.items()
        }
    )
    units = df.filter(isnotnull("point")).select(
        *_UNIT_KEY, "point", col("size").alias("weight")
    )
    units = units.unionByName(
        text_groups.filter(~is_oversized).withColumns(
            dict.fromkeys(member_keys, lit(0))
        )
    )

    units = stored(units.withColumns({"shard": lit(0), "leaves": lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        units = _split_level(units, len(axes), total_bytes / shards)

    sharded = df.join(units.select(*_UNIT_KEY, "shard"), list(_UNIT_KEY))
    sharded = sharded.select("key", "size", "shard", "doc_id", "content", "row_number")
    ordered = with_position(
        sharded, "shard", asc_nulls_last("doc_id"), "content", "row_number"
    )
    shard_starts = ordered.groupBy("shard").agg(F.min("position").alias("first"))
    slot = col("position") - col("first")
    return join_lookup(ordered, shard_starts, ["shard"]).select(
        "key", "size", "shard", slot.alias("slot")
    )


def with_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, replacing any existing columns with those names.

    The tree has `shards` leaves; if unset, the count is derived from `target_bytes`. `size` is the text's UTF-8 byte
    length plus 1, treating null as empty. `slot` is the 0-based index within a shard, ordered by `doc_id`, nulls last.

    Duplicate texts use their minimum value in each dimension and share a shard, unless the group is so large that
    it must be split to keep shards balanced. Duplicate rows each get a slot. Small inputs may leave shards empty.
    """
    if (target_bytes if shards is None else shards) < 1 or not dimensions:
        raise ValueError(
            "sharding needs a dimension and a positive number of shards or bytes"
        )
    deduplicated = documents.select(
        _row_key(documents), struct("*").alias("row")
    ).dropDuplicates(["key"])
    sharded = deduplicated.join(
        _assign_shards(documents, shards, target_bytes, dimensions), "key"
    )
    input_columns = [
        sharded["row"][name].alias(name)
        for name in documents.drop(*_ADDED_COLUMNS).columns
    ]
    return sharded.select(*input_columns, *_ADDED_COLUMNS)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of `with_shards` to a new path, with one directory per shard.

    Large shards are written by multiple tasks. Reading a shard's files in part-number order yields rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_parquet(ordered, path, folder_per="shard")
