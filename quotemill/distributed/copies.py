"""Number duplicate rows without shuffling a heavily duplicated row into a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, NumericType, StructType

from quotemill.session import scanning_in

COPIES_PER_SLICE = 10_000
BYTES_PER_TASK = 96 * 2**20
_SAMPLES_PER_SLICE = 20
# Any row outside the 10,000 most frequent accounts for less than 0.01% of the table.
_MAX_HOT_ROWS = 10_000


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size: 8 bytes per field, plus the byte length of any text."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(8),
        )
    if isinstance(kind, NumericType | DateType):
        return lit(8)
    return zeroifnull(octet_length(value.cast("string"))) + 8


def _estimate_size_and_hot_rows(
    hashed: DataFrame, copies_per_slice: int
) -> tuple[float, list[int]]:
    """Estimate by sampling the total bytes and the `_content` hashes of rows with `copies_per_slice` copies or more."""
    fraction = min(_SAMPLES_PER_SLICE / copies_per_slice, 1.0)
    sample = hashed.sample(fraction, seed=0).select(
        "_content", _estimate_value_bytes(struct("*"), hashed.schema).alias("bytes")
    )
    totals = sample.rollup("_content").agg(
        count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    total_and_hot = totals.filter(
        isnull("_content") | (col("rows") >= copies_per_slice * fraction)
    )
    bytes_by_hash = dict(
        total_and_hot.orderBy(desc("rows"))
        .select("_content", "bytes")
        .take(_MAX_HOT_ROWS + 1)
    )
    return bytes_by_hash.pop(None, 0) / fraction, list(bytes_by_hash)


def _number_hot_duplicates(df: DataFrame, copies_per_slice: int) -> DataFrame:
    """Number a few heavily duplicated rows for `number_duplicates`.

    Duplicates are aggregated to a count before the shuffle, then exploded in slices that are
    repartitioned across the cluster, so even a row repeated a billion times does not cause skew.
    """
    columns = df.columns
    counts = df.groupBy(*columns).agg(count("*").alias("_copies"))
    # Always 0, but it must reference the count for both branches to reuse the same aggregation.
    originals = counts.select(*columns, least("_copies", lit(0)).alias("copy"))

    start = col("_start")
    last = col("_copies") - 1
    # For huge counts, bound both the number of slices and the slice length by the square root of the count.
    step = greatest(lit(copies_per_slice), ceil(sqrt(last)))
    slices = counts.filter(last > 0).withColumn(
        "_start", explode(sequence(lit(1), last, step))
    )
    copy_numbers = sequence(start, least(start + step - 1, last))
    duplicates = slices.repartition(*columns, "_start").select(
        *columns, explode(copy_numbers).alias("copy")
    )
    return originals.unionByName(duplicates)


def number_duplicates(
    df: DataFrame,
    copies_per_slice: int = COPIES_PER_SLICE,
    sorted_by: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add `copy`, a zero-based row number within each group of identical rows.

    The shuffle partition count scales with the data size, so a larger table produces more tasks rather than larger
    ones. Only heavily duplicated rows are aggregated before the shuffle. An initial sampling pass finds those rows
    and estimates the size; it affects only the partitioning, not the numbering.

    With `sorted_by`, rows are range-partitioned and sorted within partitions by those columns.

    With `store`, a callback that writes a DataFrame and returns the written data, numbering runs eagerly and files are
    scanned in about as many tasks as the shuffle has. This matters above 200 partitions, where Spark stops streaming
    rows to shuffle files and buffers each scan task's rows in memory.
    """
    columns = df.columns
    hashed = df.withColumn("_content", xxhash64(*columns, *map(isnull, columns)))
    total_bytes, hot_hashes = _estimate_size_and_hot_rows(hashed, copies_per_slice)
    num_tasks = max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = col("_content").isin(hot_hashes)

    non_hot = hashed.filter(~is_hot)
    keys = [*sorted_by, "_content"]
    partitioned = (
        non_hot.repartitionByRange(num_tasks, *keys)
        if sorted_by
        else non_hot.repartition(num_tasks, *keys)
    )
    duplicate_window = Window.partitionBy(
        *keys, *(name for name in columns if name not in keys)
    ).orderBy("_content")
    numbered = partitioned.select(
        *columns, (row_number().over(duplicate_window) - 1).cast("long").alias("copy")
    )
    if hot_hashes:
        numbered = numbered.unionByName(
            _number_hot_duplicates(
                hashed.filter(is_hot).drop("_content"), copies_per_slice
            )
        )
    if store is None:
        return numbered
    with scanning_in(df.sparkSession, num_tasks):
        return store(numbered)
