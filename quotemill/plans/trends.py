"""Plans for finding stocks with similar price trends."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import reports
from quotemill.operators import correlation, peers, trends
from quotemill.sources.tables import read_table, get_table_path
from quotemill.storage import scratch


def trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's yearly price changes for every window of three consecutive years since 2000."""
    return trends.build_trend_windows(read_table(spark, data_dir, "quotes"))


def trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trend report: tickers with equal changes in the same three consecutive years."""
    return reports.publish_trend_groups(
        read_table(spark, data_dir, "quotes"), scratch.new_path(spark, "export")
    )


def range_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trend report based on each year's range from lowest to highest close."""
    groups_path = scratch.new_path(spark, "groups")
    export_path = scratch.new_path(spark, "export")
    return reports.publish_range_trend_groups(
        read_table(spark, data_dir, "quotes"), groups_path, export_path
    )


def trend_report_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trend report as text directly from the raw quote files."""
    return reports.trend_report_from_text(
        spark,
        get_table_path(data_dir, "quote_lines"),
        scratch.new_path(spark, "report"),
    )


def company_trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend report with company names and changes rounded to whole percentages."""
    return trends.build_company_trend_groups(read_table(spark, data_dir, "quotes"))


def company_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report of company names and their full shared trends directly from the raw quote files."""
    return reports.company_trend_report(
        spark,
        get_table_path(data_dir, "quote_lines"),
        scratch.new_path(spark, "report"),
    )


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal runs of three or more years in which the same group of tickers shared a trend."""
    return trends.build_trend_runs(
        trends.trend_groups(read_table(spark, data_dir, "quotes"))
    )


def trend_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend report with one row per member to support groups of any size."""
    return trends.build_trend_memberships(read_table(spark, data_dir, "quotes"))


def trend_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trend families: the connected components of stocks linked by shared trends."""
    return trends.trend_families(read_table(spark, data_dir, "quotes"))


def near_trend_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each three-year trend, find the stocks whose change is within one percentage point every year."""
    return peers.find_trend_peers(read_table(spark, data_dir, "quotes"))


def approx_similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each five-year trend, find the three most similar stocks. Despite the name, the search is exact."""
    return peers.find_similar_stocks(read_table(spark, data_dir, "quotes"))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stocks in the same industry with highly correlated daily returns."""
    return correlation.find_correlated_pairs(read_table(spark, data_dir, "quotes"))
