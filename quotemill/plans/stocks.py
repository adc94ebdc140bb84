"""Yearly metrics per stock."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import reports
from quotemill.operators import yearly
from quotemill.sources.tables import read_table, get_table_path
from quotemill.storage import catalog, scratch


def stock_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and export the stock report: percentage change, min/max price and average volume per stock and year."""
    table_path = scratch.new_path(spark, "table")
    export_path = scratch.new_path(spark, "export")
    with catalog.passing_table(spark, "stock_yearly_stats") as table:
        return reports.publish_stock_report(
            read_table(spark, data_dir, "quotes"), table, table_path, export_path
        )


def stock_report_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock report directly from the raw quote files."""
    return reports.stock_report_from_text(
        spark,
        get_table_path(data_dir, "quote_lines"),
        scratch.new_path(spark, "report"),
    )


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock with an array of its yearly metrics."""
    return yearly.build_stock_history(read_table(spark, data_dir, "quotes"))


def ticker_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save first/last values, min/max prices and totals per ticker and year as a table."""
    quotes = read_table(spark, data_dir, "quotes")
    table_path = scratch.new_path(spark, "table")
    with catalog.passing_table(spark, "ticker_year_summary") as table:
        return reports.store_ticker_year_summary(quotes, table, table_path)


def join_year_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid quote with its ticker's first and last close of the year and the year-to-date change."""
    return yearly.join_year_endpoints(read_table(spark, data_dir, "quotes"))


def with_yearly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid quote with its ticker's yearly min/max price and average volume."""
    return yearly.with_yearly_aggregates(read_table(spark, data_dir, "quotes"))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's total percentage change since 2000."""
    return yearly.compute_period_change(read_table(spark, data_dir, "quotes"))


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect closes into a date-ordered series per stock and year."""
    return yearly.build_ordered_series(read_table(spark, data_dir, "quotes"))
