"""Yearly metrics per stock. Each uses partial aggregation before the shuffle to avoid skew from hot tickers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    size,
    sort_array,
    struct,
    try_divide,
    year,
)

from quotemill.distributed.joins import ROWS_PER_SLICE, join_lookup
from quotemill.functions import measures
from quotemill.functions.dates import count_distinct_days, year_of
from quotemill.functions.numbers import pct_change
from quotemill.operators.selection import filter_since_year, filter_valid_closes
from quotemill.storage.scratch import stored

STOCK_YEAR_KEY = ("ticker", "year")
STOCK_METRICS = ("percentage_change", "min_price", "max_price", "avg_volume")
STOCK_REPORT_ORDER = ("ticker", "year", "name")


def stock_yearly_stats(
    daily: DataFrame, described_by: Sequence[str] = ("name",)
) -> DataFrame:
    """Compute percentage change, min/max price and average volume by ticker, year and the `described_by` columns."""
    stats = (
        filter_valid_closes(daily)
        .groupBy("ticker", year_of(), *described_by)
        .agg(*measures.stock_metrics())
    )
    return stats.select("ticker", *described_by, "year", *STOCK_METRICS)


def build_stock_history(quotes: DataFrame) -> DataFrame:
    """Return one row per stock, with its yearly metrics in a `history` array sorted by year."""
    history = sort_array(collect_list(struct("year", *STOCK_METRICS)))
    return (
        stock_yearly_stats(quotes)
        .groupBy("ticker", "name")
        .agg(history.alias("history"))
    )


def ticker_year_summary(daily: DataFrame) -> DataFrame:
    """Compute unrounded first/last values, min/max prices and totals per ticker and year for downstream reports."""
    return (
        filter_valid_closes(daily)
        .groupBy("ticker", year_of())
        .agg(
            *measures.date_span(),
            *measures.first_last_close(),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            *measures.price_extremes("min_low", "max_high"),
            F.sum("volume").alias("total_volume"),
            count("*").alias("quote_rows"),
            count_distinct_days("date", span=366).alias("trading_days"),
        )
    )


def join_year_endpoints(daily: DataFrame) -> DataFrame:
    """Enrich each valid quote with its ticker's first and last close of the year and the year-to-date change."""
    valid_quotes = filter_valid_closes(daily).select(
        "ticker", "date", "close", year_of()
    )
    endpoints = valid_quotes.groupBy(*STOCK_YEAR_KEY).agg(
        *measures.first_last_close(), count("*").alias("quote_rows")
    )
    return join_lookup(
        valid_quotes, endpoints, STOCK_YEAR_KEY, row_counts="quote_rows"
    ).select(
        *valid_quotes.columns,
        "first_close",
        "last_close",
        pct_change("first_close", "close").alias("year_to_date"),
    )


def with_yearly_aggregates(daily: DataFrame) -> DataFrame:
    """Enrich each valid quote with its ticker's yearly min/max price and average volume.

    Aggregates and joins back, because a window would put a hot ticker's entire year in a single task.
    """
    valid_quotes = filter_valid_closes(daily).withColumn("year", year("date"))
    quotes = valid_quotes.select("ticker", "date", "close", "volume", "year")
    yearly_stats = valid_quotes.groupBy(*STOCK_YEAR_KEY).agg(
        *measures.price_extremes(),
        avg("volume").alias("avg_volume"),
        count("*").alias("quote_rows"),
    )
    relative_volume = try_divide("volume", "avg_volume").alias("relative_volume")
    return join_lookup(
        quotes, yearly_stats, STOCK_YEAR_KEY, row_counts="quote_rows"
    ).select(*quotes.columns, "min_price", "max_price", "avg_volume", relative_volume)


def compute_period_change(quotes: DataFrame, start_year: int = 2000) -> DataFrame:
    """Compute the percentage change from first to last close since `start_year` for tickers with two or more quotes."""
    first_quote = F.min(
        struct("date", "close", isnull("name").alias("unnamed"), "name")
    )
    last_quote = measures.last_quote()
    period_changes = (
        filter_since_year(filter_valid_closes(quotes), start_year)
        .groupBy("ticker")
        .agg(
            first_quote["name"].alias("name"),
            year(first_quote["date"]).alias("first_year"),
            year(last_quote["date"]).alias("last_year"),
            pct_change(first_quote["close"], last_quote["close"]).alias(
                "percentage_change"
            ),
            count("*").alias("quote_rows"),
        )
    )
    return period_changes.filter(col("quote_rows") >= 2)


def _build_series_by_day(quotes: DataFrame) -> DataFrame:
    """Count duplicate closes, sort each day in parallel, then concatenate and expand up to 366 arrays per year."""
    close_counts = quotes.groupBy(*STOCK_YEAR_KEY, "date", "close").agg(
        count("*").cast("int").alias("copies")
    )
    sorted_points = sort_array(collect_list(struct("date", "close", "copies")))
    by_day = close_counts.groupBy(*STOCK_YEAR_KEY, "date").agg(
        sorted_points.alias("points")
    )
    by_year = by_day.groupBy(*STOCK_YEAR_KEY).agg(
        flatten(sort_array(collect_list("points"))).alias("points")
    )
    expand_exprs = (
        f"flatten(transform(points, p -> array_repeat(p.{name}, p.copies)))"
        for name in ("date", "close")
    )
    return by_year.selectExpr(*STOCK_YEAR_KEY, *expand_exprs)


def build_ordered_series(
    daily: DataFrame, skew_threshold: int = ROWS_PER_SLICE
) -> DataFrame:
    """Collect the valid quotes for each ticker and year into sorted parallel arrays, `dates` and `closes`.

    Groups with more than `skew_threshold` rows are sorted per day in parallel. The output arrays still hold one
    element per quote; pass `get_daily_closes(quotes)` to limit them to one element per day.
    """
    quotes = filter_valid_closes(daily).select("ticker", year_of(), "date", "close")
    hot_keys = stored(
        quotes.groupBy(*STOCK_YEAR_KEY).count().filter(col("count") > skew_threshold)
    )
    regular, skewed = (
        join_lookup(quotes, hot_keys, STOCK_YEAR_KEY, how, row_counts="count")
        for how in ("anti", "semi")
    )
    regular_series = regular.groupBy(*STOCK_YEAR_KEY).agg(
        sort_array(collect_list(struct("date", "close"))).alias("points")
    )
    series = regular_series.select(
        *STOCK_YEAR_KEY, "points.date", "points.close"
    ).union(_build_series_by_day(skewed))
    quote_rows = size("date").cast("long").alias("quote_rows")
    return series.select(
        *STOCK_YEAR_KEY,
        quote_rows,
        col("date").alias("dates"),
        col("close").alias("closes"),
    )
