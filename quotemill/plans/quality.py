"""Data quality checks and corrections."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import ingest, updates
from quotemill.operators import feed, quality
from quotemill.sources.tables import read_table
from quotemill.storage import scratch


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split prices into clean and quarantine tables, with a validation status for each row."""
    return ingest.clean_prices(
        read_table(spark, data_dir, "prices"), scratch.new_path(spark, "prices")
    )


def consolidate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid quotes deduplicated by normalised ticker and date, and quarantine the remaining rows."""
    return ingest.consolidate_quotes(
        read_table(spark, data_dir, "quotes"), scratch.new_path(spark, "quotes")
    )


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that appear in only one of the prices and companies tables."""
    return quality.find_unmatched_tickers(
        read_table(spark, data_dir, "prices"), read_table(spark, data_dir, "companies")
    )


def repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, date) keys and flag those with conflicting closes."""
    return quality.find_duplicate_days(read_table(spark, data_dir, "quotes"))


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock's trading-day coverage and longest gap."""
    return quality.find_trading_gaps(read_table(spark, data_dir, "quotes"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-day price spikes that revert at the next close."""
    return quality.detect_price_spikes(read_table(spark, data_dir, "quotes"))


def split_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock splits from jumps in the ratio of adjusted close to close."""
    return quality.detect_stock_splits(read_table(spark, data_dir, "prices"))


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each stock's name, exchange, sector and industry."""
    return quality.build_company_history(read_table(spark, data_dir, "quotes"))


def merge_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new records and corrections from the feed into the prices table."""
    prices = read_table(spark, data_dir, "prices")
    messages = read_table(spark, data_dir, "price_feed")
    return updates.merge_price_feed(prices, messages, scratch.new_path(spark, "prices"))


def refresh_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly statistics, then refresh and return the (ticker, year) rows affected by the feed."""
    prices = read_table(spark, data_dir, "prices")
    messages = read_table(spark, data_dir, "price_feed")
    return updates.refresh_yearly_stats(
        prices, messages, scratch.new_path(spark, "stats")
    )


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored closes that the feed would update, with each correction's size and delay."""
    return feed.get_feed_corrections(
        read_table(spark, data_dir, "prices"), read_table(spark, data_dir, "price_feed")
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (ticker, year) pairs whose yearly change differs after invalid rows are removed."""
    return quality.compute_cleaning_impact(read_table(spark, data_dir, "prices"))


def adjusted_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much splits and dividends distort each yearly change."""
    return quality.compute_adjusted_yearly_changes(
        read_table(spark, data_dir, "prices")
    )


def ticker_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of a ticker that the reports treat as different stocks."""
    return quality.find_ticker_variants(read_table(spark, data_dir, "quotes"))
