"""Statistical models and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import (
    anomalies,
    clustering,
    factors,
    forecasts,
    intervals,
    sectors,
)
from quotemill.sources.tables import read_table


def stock_and_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly growth into stock effects and market-wide year effects."""
    return factors.stock_and_year_effects(read_table(spark, data_dir, "quotes"))


def sector_return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors from daily sector returns."""
    return factors.sector_return_factors(read_table(spark, data_dir, "quotes"))


def industry_change_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% confidence interval for each industry's yearly change by resampling."""
    return intervals.industry_change_interval(read_table(spark, data_dir, "quotes"))


def cluster_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group three-year trends into eight clusters and return each window's cluster assignment."""
    return clustering.cluster_trends(read_table(spark, data_dir, "quotes"))


def predict_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's sector with a model trained on company names."""
    return sectors.predict_sector(read_table(spark, data_dir, "companies"))


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's volatility for the next year."""
    return forecasts.forecast_volatility(read_table(spark, data_dir, "quotes"))


def predict_year_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a stock rises in a year, given the previous two years."""
    return forecasts.predict_year_direction(read_table(spark, data_dir, "quotes"))


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each stock's volume for its next trading day."""
    return forecasts.forecast_volume(read_table(spark, data_dir, "quotes"))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each quote, relative to a typical day for similar stocks."""
    return anomalies.quote_anomaly_scores(read_table(spark, data_dir, "quotes"))
