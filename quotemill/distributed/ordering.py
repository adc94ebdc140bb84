"""Exact row numbers, ranks and medians, computed without sorting a whole table or group in a single task."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    get,
    isnotnull,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from quotemill.distributed.joins import join_lookup
from quotemill.storage.scratch import materialize, stored

# `monotonically_increasing_id` stores the row number within the partition in the lower 33 bits.
_ROW_BITS = 33


def _compute_partition_offset(
    df: DataFrame, partition_id: Column, agg_expr: Column
) -> Column:
    """Return the sum of `agg_expr` over all partitions preceding each row's partition."""
    totals = dict(df.groupBy(partition_id).agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort by `order_by` and add `position`, a global row number starting at 1.

    Each range partition numbers its own rows. The sorted rows are materialized so that the partition
    sizes, which determine the offsets, cannot change afterwards.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn("position", monotonically_increasing_id())
    )
    offset = _compute_partition_offset(
        numbered, shiftright("position", _ROW_BITS).cast("int"), count("*")
    )
    return numbered.withColumn("position", offset + col("position") % 2**_ROW_BITS + 1)


def with_running_total(
    df: DataFrame, weight_col: str, *order_by: Column | str
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of the long column `weight_col`, ordered by `order_by`."""

    def add_cumsum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0]
        for batch in filter(len, batches):
            totals = totals[-1] + batch[weight_col].to_numpy().cumsum()
            yield batch.append_column("running_total", pa.array(totals))

    ordered = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", spark_partition_id())
    )
    local_totals = stored(
        ordered.mapInArrow(add_cumsum, f"{ordered.schema.toDDL()}, running_total long")
    )
    offset = _compute_partition_offset(local_totals, col("_part"), F.sum(weight_col))
    return local_totals.withColumn("running_total", offset + col("running_total")).drop(
        "_part"
    )


def get_top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top `n` rows by `order_by`, with `position` starting at 1. Each task emits only its local top `n`."""
    # In a single partition, the generated ids are consecutive from 0.
    top_rows = df.orderBy(*order_by).limit(n).coalesce(1)
    return top_rows.withColumn("position", monotonically_increasing_id() + 1)


def sort_within_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Materialize the rows with a global `position`, ordered by group and then by descending value, nulls last.

    `id_col` breaks ties within a group, so even a long run of equal values is split across tasks.
    """
    return with_position(df, *group_cols, desc_nulls_last(value_col), id_col)


def with_rank(
    ordered: DataFrame, group_cols: Sequence[str], value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Add `rank` and the per-group aggregates `agg_exprs` to the result of `sort_within_groups`.

    Tied rows share their minimum rank, and null values get a null rank.
    """
    groups = ordered.groupBy(*group_cols).agg(
        F.min("position").alias("group_start"), *agg_exprs
    )
    values = ordered.groupBy(*group_cols, value_col).agg(
        F.min("position").alias("tie_start"), count("*").alias("tied")
    )
    ties = values.filter(col("tied") > 1).drop("tied")
    joined = join_lookup(
        join_lookup(ordered, groups, group_cols), ties, [*group_cols, value_col], "left"
    )
    rank = when(
        isnotnull(value_col), coalesce("tie_start", "position") - col("group_start") + 1
    )
    return joined.withColumn("rank", rank).drop("position", "group_start", "tie_start")


def exact_median(
    ordered: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `median` of each group with non-null values, given the result of `sort_within_groups`."""
    non_null = ordered.filter(isnotnull(value_col)).select(
        *group_cols, value_col, "position"
    )
    midpoints = non_null.groupBy(*group_cols).agg(
        ((F.min("position") + F.max("position")) / 2).alias("middle")
    )
    median_rows = join_lookup(non_null, midpoints, group_cols).filter(
        F.abs(col("position") - col("middle")) < 1
    )
    return median_rows.groupBy(*group_cols).agg(avg(value_col).alias("median"))
