"""Plans for daily and monthly time series."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import momentum, timeseries
from quotemill.sources.tables import read_table


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly open, high, low, close and volume (OHLCV) bars for each stock."""
    return timeseries.compute_monthly_bars(read_table(spark, data_dir, "quotes"))


def month_end_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest close as of each month end."""
    return timeseries.get_month_end_closes(read_table(spark, data_dir, "quotes"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return since its previous quote date and its cumulative return since listing."""
    return timeseries.compute_daily_returns(read_table(spark, data_dir, "quotes"))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50-day and 200-day moving averages and the trailing 52-week range."""
    return timeseries.compute_rolling_price_stats(read_table(spark, data_dir, "quotes"))


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of the close with spans of 12 and 26 days."""
    return timeseries.compute_smoothed_closes(read_table(spark, data_dir, "quotes"))


def yearly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility and maximum drawdown per stock and year."""
    return timeseries.compute_yearly_risk(read_table(spark, data_dir, "quotes"))


def industry_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, price-weighted daily index per industry."""
    return timeseries.compute_industry_daily_index(
        read_table(spark, data_dir, "quotes")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta against the rest of the market."""
    return timeseries.compute_market_beta(read_table(spark, data_dir, "quotes"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's drawdowns of 20% or more from an all-time high, with their recovery dates."""
    return timeseries.find_drawdown_episodes(read_table(spark, data_dir, "quotes"))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly momentum quintile portfolios and report their turnover, return and value."""
    return momentum.backtest_momentum(read_table(spark, data_dir, "prices"))
