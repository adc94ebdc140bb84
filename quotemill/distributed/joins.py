"""Skew-resistant lookup joins that broadcast the lookup or salt hot join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType

from quotemill.session import get_shuffle_partitions
from quotemill.storage.scratch import materialize

ROWS_PER_SLICE = 20_000
_SLICES_PER_PARTITION = 8
# Spark's broadcast threshold is meant for estimates from compressed files. In-memory rows are about this many
# times larger, so the threshold is scaled up for measured sizes: 80 MB with the default of 10 MB.
_MEASURED_TO_ESTIMATED_RATIO = 8
# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def _estimate_plan_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _measure_bytes(df: DataFrame) -> int:
    """Measure the approximate in-memory size: 8 bytes per field, plus row headers, text and nested values."""
    fixed_bytes = 8 * (len(df.columns) + 2)
    variable_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | DateType)
    ]
    size_exprs = [
        f"{fixed_bytes}L",
        *(f"zeroifnull(octet_length(string(`{name}`)))" for name in variable_cols),
    ]
    return df.selectExpr(f"zeroifnull(sum({' + '.join(size_exprs)}))").first()[0]


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    rows_per_slice: int,
    row_counts: str | None,
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows once per salt value.

    The salt is derived from the input partition id rather than a random number, so a retried task
    sends each row to the same shuffle partition as the first attempt.
    """
    key_hash = xxhash64(*keys).alias("_key")
    counts = (
        lookup.select(key_hash, col(row_counts).alias("count"))
        if row_counts
        else df.groupBy(key_hash).count()
    )
    hot_counts = counts.filter(col("count") > rows_per_slice).orderBy(desc("count"))
    max_salts = get_shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION
    required_salts = least(ceil(col("count") / rows_per_slice), lit(max_salts)).cast(
        "int"
    )
    hot_keys = hot_counts.select("_key", required_salts).take(_MAX_HOT_KEYS)
    if not hot_keys:
        return df.join(lookup, keys, how)

    values_sql = ", ".join(f"({key}L, {count})" for key, count in hot_keys)
    salt_counts = broadcast(
        df.sparkSession.sql(f"VALUES {values_sql} AS hot(_key, _slices)")
    )
    num_salts = coalesce("_slices", lit(1))

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        with_counts = join_side.select("*", key_hash).join(salt_counts, "_key", "left")
        return with_counts.select(*join_side.columns, salt.alias("_slice"))

    salted = add_salt(df, spark_partition_id() % num_salts)
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated_lookup, [*keys, "_slice"], how).drop("_slice")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    row_counts: str | None = None,
) -> DataFrame:
    """Run a skew-resistant `df.join(lookup, keys, how)`, for inner, left, semi and anti joins with matching key types.

    The lookup is broadcast if Spark's size estimate is small or, failing that, its measured size is, because Spark
    greatly overestimates aggregates. A large lookup uses a shuffle join with hot keys salted. Finding hot keys takes
    a pass over `df`, unless `row_counts` names a lookup column holding the number of `df` rows per key.
    """
    keys = list(keys)
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if _estimate_plan_bytes(lookup) > threshold:
        lookup = materialize(lookup)
        if _measure_bytes(lookup) > threshold * _MEASURED_TO_ESTIMATED_RATIO:
            return _salted_join(df, lookup, keys, how, rows_per_slice, row_counts)
    return df.join(broadcast(lookup), keys, how)
