"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle too much data."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.functions.dates import year_of
from quotemill.functions.numbers import finite_or_null
from quotemill.operators.profiling import null_if_missing
from quotemill.operators.selection import filter_valid_keys

# 2**14 registers give a standard error below 1%.
_HLL_BITS = 14
# A quantile's rank error is at most 1/400 of the group's rows.
_QUANTILE_ACCURACY = 400
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The frequency error is below 0.2% of the rows: 3.5/4096 from the sketch, plus 1/1000 from top-k truncation.
_MAX_REPORTED_VALUES = 1_000
_MAX_TRACKED_VALUES = 3_000
# Halfway between the 1% that must be reported and the 0.5% that must not.
_FREQUENCY_THRESHOLD = 0.0075
_MERGE_GROUPS = 512


def _group_by_input_partition(df: DataFrame) -> GroupedData:
    """Group by input partition so that no single task has to merge every partial sketch."""
    return df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "merge_group"
    )


def _distinct_sketch(hashed: Column) -> Column:
    return hll_sketch_agg(hashed, _HLL_BITS)


def approx_column_distincts(daily: DataFrame) -> DataFrame:
    """Return the exact value count and approximate distinct count of each column and of (ticker, date) pairs."""
    values = {field.name: null_if_missing(field) for field in daily.schema}
    hashes = {
        name: when(value.isNotNull(), xxhash64(name)) for name, value in values.items()
    }
    has_key = values["ticker"].isNotNull() & values["date"].isNotNull()
    hashes["ticker_date"] = when(has_key, xxhash64("ticker", "date"))

    def build_partial_stats(name: str) -> Column:
        return struct(
            count(name).alias("rows"), _distinct_sketch(col(name)).alias("sketch")
        ).alias(name)

    def merge_partial_stats(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            zeroifnull(F.sum(f"{name}.rows")).alias("value_count"),
            hll_sketch_estimate(hll_union_agg(f"{name}.sketch")).alias(
                "distinct_estimate"
            ),
        )

    hashed = daily.select(*(value.alias(name) for name, value in hashes.items()))
    partial_stats = _group_by_input_partition(hashed).agg(
        *map(build_partial_stats, hashes)
    )
    return partial_stats.agg(
        array(*map(merge_partial_stats, hashes)).alias("columns")
    ).select(inline("columns"))


def approx_yearly_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily closes and volumes per sector and year."""
    sector_quotes = quotes.filter(isnotnull("date") & (col("sector") != "")).select(
        "sector",
        year_of(),
        finite_or_null("close").alias("close"),
        col("volume").cast("double"),
    )

    def build_stats(measure: str) -> Column:
        quantiles = percentile_approx(
            measure, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        quantile_cols = (
            quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
        )
        return struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            *quantile_cols,
        )

    stats = sector_quotes.groupBy("sector", "year").agg(
        array(build_stats("close"), build_stats("volume")).alias("measures")
    )
    return stats.select("sector", "year", inline("measures")).filter(
        col("value_count") > 0
    )


def approx_frequent_values(
    quotes: DataFrame,
    columns: tuple[str, ...] = ("ticker", "name", "sector", "industry"),
) -> DataFrame:
    """Estimate counts of frequent string values, reporting all found in at least 1% of rows and none below 0.5%."""

    def build_top_k(name: str) -> Column:
        top_k = expr(
            f"approx_top_k(`{name}`, {_MAX_REPORTED_VALUES}, {_MAX_TRACKED_VALUES})"
        )
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    partial_top_k = _group_by_input_partition(quotes).agg(
        count("*").alias("rows"), array(*map(build_top_k, columns)).alias("columns")
    )
    entries = partial_top_k.select("rows", inline("columns")).select(
        "rows", "column_name", posexplode_outer("top")
    )
    # Take the row count from only the first entry of each top-k list, so each merge group is counted once.
    value_counts = (
        entries.repartition("column_name")
        .groupBy("column_name", col("col.item").alias("value"))
        .agg(
            F.sum("col.count").alias("frequency_estimate"),
            F.sum(when(zeroifnull("pos") == 0, col("rows"))).alias("rows"),
        )
    )
    share = col("frequency_estimate") / F.sum("rows").over(
        Window.partitionBy("column_name")
    )
    frequent = value_counts.withColumn("share", share).filter(
        (col("value") != "") & (col("share") >= _FREQUENCY_THRESHOLD)
    )
    return frequent.select("column_name", "value", "frequency_estimate")


def build_active_ticker_sketches(quotes: DataFrame) -> DataFrame:
    """Count rows with positive volume and build a mergeable HLL `sketch` of their tickers, per sector and year."""
    traded = filter_valid_keys(quotes).filter(
        (col("volume") > 0) & (col("sector") != "")
    )
    return traded.groupBy("sector", year_of()).agg(
        count("*").alias("quote_rows"),
        _distinct_sketch(xxhash64("ticker")).alias("sketch"),
    )


def approx_active_tickers_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate the number of distinct `tickers` traded in each sector over an inclusive range of years."""
    in_range = sketches.filter(col("year").between(first_year, last_year))
    return in_range.groupBy("sector").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("tickers")
    )


def approx_active_tickers(sketches: DataFrame) -> DataFrame:
    """Estimate yearly, trailing three-year and cumulative distinct ticker counts per sector."""
    sector_window = Window.partitionBy("sector").orderBy("year")

    def estimate_tickers_since(year_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(sector_window.rangeBetween(year_offset, 0))
        )

    return sketches.select(
        "sector",
        "year",
        "quote_rows",
        hll_sketch_estimate("sketch").alias("tickers_year"),
        estimate_tickers_since(-2).alias("tickers_3_years"),
        estimate_tickers_since(Window.unboundedPreceding).alias("tickers_so_far"),
    )
