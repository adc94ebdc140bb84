"""Aggregate expressions over a group of daily quotes.

A date can have several reported closes, so "first" and "last" order by date and then by close.
This makes every measure independent of row order and allows partial aggregation before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, struct

from quotemill.functions.numbers import finite_or_null, pct_change, round_to

REPORT_DIGITS = 2


def first_quote() -> Column:
    """Return the group's earliest (date, close)."""
    return F.min(struct("date", "close"))


def last_quote() -> Column:
    """Return the group's latest (date, close)."""
    return F.max(struct("date", "close"))


def endpoints() -> list[Column]:
    """Return the `first` and `last` quotes with their dates, so that summaries can be merged later."""
    return [first_quote().alias("first"), last_quote().alias("last")]


def merge_endpoints(*sum_cols: str) -> list[Column]:
    """Merge a group of summaries into the overall `first` and `last` quotes and the sum of each of `sum_cols`."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]


def first_last_close() -> list[Column]:
    """Return the `first_close` and `last_close` aggregates."""
    return [
        first_quote()["close"].alias("first_close"),
        last_quote()["close"].alias("last_close"),
    ]


def close_change() -> Column:
    """Return the percentage change from the first close to the last."""
    return pct_change(first_quote()["close"], last_quote()["close"])


def close_range() -> Column:
    """Return the percentage spread from the lowest close to the highest."""
    return pct_change(F.min("close"), F.max("close"))


def price_extremes(
    min_alias: str = "min_price", max_alias: str = "max_price"
) -> list[Column]:
    """Return the minimum finite `low` and maximum finite `high`, with the given aliases."""
    return [
        F.min(finite_or_null("low")).alias(min_alias),
        F.max(finite_or_null("high")).alias(max_alias),
    ]


def company_name() -> Column:
    """Return the lexicographically smallest `name`, so a stock renamed within the group gets a single name."""
    return F.min("name").alias("name")


def date_span() -> list[Column]:
    """Return the `first_date` and `last_date` aggregates."""
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def stock_metrics() -> list[Column]:
    """Return the stock report metrics: percentage change, minimum price, maximum price and average volume."""
    return [
        round_to(close_change(), REPORT_DIGITS).alias("percentage_change"),
        *price_extremes(),
        round_to(avg("volume"), REPORT_DIGITS).alias("avg_volume"),
    ]
