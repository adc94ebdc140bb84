"""Exact and approximate data profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import profiles
from quotemill.operators import profiling, sketches
from quotemill.sources.tables import read_table, get_table_path
from quotemill.storage import exports, scratch


def _read_input_tables(spark: SparkSession, data_dir: str) -> profiling.Tables:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("prices", "companies", "quotes")
    }


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the three raw sources, read as strings."""
    input_paths = (
        get_table_path(data_dir, name)
        for name in ("price_lines", "company_lines", "quote_lines")
    )
    return profiles.profile_raw_files(
        spark, *input_paths, scratch.new_path(spark, "profiles")
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, missing values and duplicate rows in the three input tables."""
    return profiling.profile_table(_read_input_tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing and distinct counts, string lengths and numeric ranges for each column."""
    return profiling.profile_columns(_read_input_tables(spark, data_dir))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each column."""
    return profiling.profile_top_values(_read_input_tables(spark, data_dir))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality alerts for each column, with word and character statistics."""
    return profiling.profile_alerts(_read_input_tables(spark, data_dir))


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for each quotes column and for (ticker, date) pairs."""
    return sketches.approx_column_distincts(read_table(spark, data_dir, "quotes"))


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of close and volume per sector and year."""
    return sketches.approx_yearly_quantiles(read_table(spark, data_dir, "quotes"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tickers, names, sectors and industries in the quotes."""
    return sketches.approx_frequent_values(read_table(spark, data_dir, "quotes"))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ticker sketch per sector and year, then estimate active ticker counts over year ranges."""
    ticker_sketches = sketches.build_active_ticker_sketches(
        read_table(spark, data_dir, "quotes")
    )
    return sketches.approx_active_tickers(
        exports.write_parquet(ticker_sketches, scratch.new_path(spark, "sketches"))
    )
