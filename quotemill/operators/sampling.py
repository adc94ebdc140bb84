"""Exact-size random sampling. Once rows have ids, sampling neither shuffles nor sorts them.

Each row gets random keys hashed from its `row_id` and the seed, and the smallest keys are
selected. The threshold is computed from key counts alone, so the sample itself is a filter on
the scan. Results are independent of partitioning and task retries.
"""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    isnull,
    lit,
    posexplode,
    shiftright,
    xxhash64,
)

from quotemill.distributed.copies import number_duplicates
from quotemill.storage.scratch import stored

DEFAULT_SEED = 42
_BITS_PER_PASS = 10
_MAX_SORTED_KEYS = 50_000


def with_row_ids(df: DataFrame, sorted_by: Sequence[str] = ()) -> DataFrame:
    """Add a `row_id` hashed from each row's values and duplicate index. Costs one shuffle, which can also sort the rows.

    For Parquet, `sources.tables.read_with_row_ids` avoids the shuffle, but its ids depend on the files.
    """
    null_flags = (isnull(name) for name in df.columns)
    row_id = xxhash64(*df.columns, *null_flags, "copy").alias("row_id")
    return number_duplicates(
        df,
        sorted_by=sorted_by,
        store=lambda numbered: stored(numbered.select(*df.columns, row_id)),
    )


def _find_key_threshold(
    keyed_rows: DataFrame, size: int, max_sorted: int
) -> int | None:
    """Return the inclusive threshold that selects exactly `size` keys, or `None` if too few exist or a tie spans it.

    Uses radix selection: each pass buckets the keys by their next leading bits and keeps the bucket
    containing the threshold, until that bucket is small enough to sort.
    """
    candidates = keyed_rows.select("ticket")
    remaining = size
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        prefix = shiftright("ticket", shift)
        for bucket, count in sorted(candidates.groupBy(prefix).count().collect()):
            if remaining <= count:
                break
            remaining -= count
        else:
            return None
        if remaining == count:
            return ((bucket + 1) << shift) - 1
        candidates = candidates.filter(prefix == bucket)
        if count <= max_sorted:
            (last_included,), (first_excluded,) = (
                candidates.orderBy("ticket").offset(remaining - 1).take(2)
            )
            return last_included if last_included < first_excluded else None
    return None


def _sample_by_random_key(
    df: DataFrame, size: int, seed: int, poisson_mean: float | None, max_sorted: int
) -> DataFrame:
    """Select the rows with the `size` smallest random keys. Without `poisson_mean`, each row gets exactly one key."""
    if size == 0:
        return df.drop("row_id").limit(0)
    # The first attempt fails about once in a million runs, so repeated failures indicate duplicate ids.
    for attempt in range(3):
        row_hash = xxhash64("row_id", lit(f"{seed}/{size}/{attempt}"))
        if poisson_mean is None:
            keyed_rows = df.withColumn("ticket", row_hash)
        else:
            repeated_hashes = array_repeat("chance", _poisson("chance", poisson_mean))
            exploded = df.withColumn("chance", row_hash).select(
                *df.columns, posexplode(repeated_hashes)
            )
            keyed_rows = exploded.select(
                *df.columns, xxhash64("col", "pos").alias("ticket")
            )
        threshold = _find_key_threshold(keyed_rows, size, max_sorted)
        if threshold is not None:
            return keyed_rows.filter(col("ticket") <= threshold).drop(
                "row_id", "ticket"
            )
    raise ValueError(
        "cannot draw that many rows: there are too few, or their row_id values repeat"
    )


def _poisson(random_col: str, mean: float) -> Column:
    """Draw a Poisson count from a uniform 64-bit column by inverse transform sampling."""
    max_count = math.ceil(mean + 8 * math.sqrt(mean) + 12)
    pmf = (
        math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        for count in range(max_count)
    )
    bounds = (
        min(int(cumulative_prob * 2**64), 2**64 - 1) - 2**63
        for cumulative_prob in itertools.accumulate(pmf)
    )
    branches = " ".join(
        f"WHEN {random_col} < {bound}L THEN {count}"
        for count, bound in enumerate(bounds)
    )
    return expr(f"CASE {branches} ELSE {max_count} END")


def downsample(
    df: DataFrame,
    size: int,
    seed: int = DEFAULT_SEED,
    max_sorted: int = _MAX_SORTED_KEYS,
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement. `df` must have a `row_id`."""
    return _sample_by_random_key(df, size, seed, None, max_sorted)


def bootstrap(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, row_count: int | None = None
) -> DataFrame:
    """Sample exactly `size` rows uniformly and independently with replacement. `df` must have a `row_id`.

    Independent Poisson counts per row give independent uniform draws with a random total. The mean is set
    to oversample by six standard deviations, and the key threshold then drops the surplus uniformly.
    """
    row_count = df.count() if row_count is None else row_count
    poisson_mean = (size + 6 * math.sqrt(size) + 20) / max(row_count, 1)
    return _sample_by_random_key(df, size, seed, poisson_mean, _MAX_SORTED_KEYS)


def resample(
    df: DataFrame, percent: int, seed: int = DEFAULT_SEED, row_count: int | None = None
) -> DataFrame:
    """Resample to `percent` of the row count, rounded down: downsample below 100, keep all at 100, bootstrap above."""
    if percent == 100:
        return df.drop("row_id")
    row_count = df.count() if row_count is None else row_count
    size = row_count * percent // 100
    return (
        downsample(df, size, seed)
        if percent < 100
        else bootstrap(df, size, seed, row_count)
    )
