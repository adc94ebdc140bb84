"""Backtest a momentum strategy to measure whether the past year's top performers keep gaining."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lag,
    lit,
    make_date,
    pmod,
    product,
    struct,
    year,
)

from quotemill.distributed.joins import join_lookup
from quotemill.distributed.ordering import with_position
from quotemill.functions.numbers import is_positive
from quotemill.operators.selection import filter_valid_keys
from quotemill.storage.scratch import stored


def _compute_monthly_momentum(prices: DataFrame, lookback_months: int) -> DataFrame:
    """Compute `momentum` without look-ahead and the gross return (`ratio`) per ticker and `month` since year 0."""
    valid_prices = filter_valid_keys(prices).filter(is_positive("adj_close"))
    by_month = valid_prices.groupBy(
        "ticker", (year("date") * 12 + F.month("date") - 1).alias("month")
    )
    month_end_closes = stored(
        by_month.agg(F.max(struct("date", "adj_close"))["adj_close"].alias("close"))
    )
    (latest_month,) = month_end_closes.select(F.max("month")).first()

    def get_close_at_offset(months: int) -> Column:
        return F.max("close").over(
            Window.partitionBy("ticker").orderBy("month").rangeBetween(months, months)
        )

    # A stock is bought at the month-end close and held for the following month.
    holdings = month_end_closes.select(
        "ticker",
        (col("month") + 1).alias("month"),
        (get_close_at_offset(-1) / get_close_at_offset(-lookback_months)).alias(
            "momentum"
        ),
        coalesce(get_close_at_offset(1) / col("close"), lit(1.0)).alias("ratio"),
    )
    return holdings.filter(isnotnull("momentum") & (col("month") <= latest_month))


def backtest_momentum(
    prices: DataFrame, num_portfolios: int = 5, lookback_months: int = 12
) -> DataFrame:
    """Rebalance stocks monthly into momentum quantile portfolios, lowest first, and track each from a base value of 100.

    Momentum is the return on month-end adjusted closes over the lookback period, excluding the most recent month.
    Holdings are equally weighted, and one with no price in a month has a zero return. `entered` counts the stocks
    that were not in the portfolio the previous month.
    """
    ranked = with_position(
        _compute_monthly_momentum(prices, lookback_months),
        "month",
        "momentum",
        "ticker",
    )
    month_stats = ranked.groupBy("month").agg(
        F.min("position").alias("first"), count("*").alias("eligible")
    )
    portfolio = expr(f"int((position - first) * {num_portfolios} div eligible) + 1")
    holdings = join_lookup(ranked, month_stats, ["month"]).withColumn(
        "portfolio", portfolio
    )

    month = col("month")
    ticker_window = Window.partitionBy("ticker").orderBy("month")
    is_retained = (lag("month").over(ticker_window) == month - 1) & (
        lag("portfolio").over(ticker_window) == col("portfolio")
    )
    results = (
        holdings.withColumn("stayed", is_retained)
        .groupBy("month", "portfolio")
        .agg(
            count("*").alias("stocks"),
            (count("*") - count_if("stayed")).alias("entered"),
            avg("ratio").alias("month_ratio"),
        )
    )
    portfolio_value = 100 * product("month_ratio").over(
        Window.partitionBy("portfolio").orderBy("month")
    )
    month_start = make_date(floor(month / 12), pmod(month, 12) + 1, lit(1))
    return results.withColumn("portfolio_value", portfolio_value).withColumn(
        "month", month_start
    )
