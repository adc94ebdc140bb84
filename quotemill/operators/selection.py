"""Row selections shared by the reports. All filters are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    lag,
    lead,
    lit,
    make_date,
    when,
)

from quotemill.functions.numbers import is_finite, is_positive, log_return

# A return across a longer gap than this does not count as a daily return.
MAX_RETURN_GAP_DAYS = 7
# An absolute log return above this is treated as a split or a data error.
MAX_RETURN_SIZE = 0.3
# A close this many times above or below both adjacent closes is treated as a data error.
SPIKE_FACTOR = 3.0


def filter_valid_keys(daily: DataFrame) -> DataFrame:
    """Keep rows with a non-null ticker and date."""
    return daily.filter(isnotnull("ticker") & isnotnull("date"))


def filter_valid_closes(daily: DataFrame) -> DataFrame:
    """Keep rows with valid keys and a finite close, including duplicates, zeros and negative prices."""
    return filter_valid_keys(daily).filter(is_finite("close"))


def filter_classified(df: DataFrame) -> DataFrame:
    """Keep rows whose sector and industry are neither null nor empty."""
    return df.filter((col("sector") != "") & (col("industry") != ""))


def filter_since_year(daily: DataFrame, year: int) -> DataFrame:
    """Keep rows dated in `year` or later.

    Filtering on the date itself lets Parquet skip row groups. Tables partitioned by year also get partition pruning.
    """
    recent = daily.filter(col("date") >= make_date(lit(year), lit(1), lit(1)))
    return recent.filter(col("year") >= year) if "year" in daily.columns else recent


def get_daily_closes(daily: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate to the highest finite positive close per ticker, date and `group_cols`.

    However many venues report a stock, each series has at most one row per calendar day. This bounds
    the size of a window partitioned by ticker.
    """
    positive_closes = filter_valid_keys(daily).filter(is_positive("close"))
    return positive_closes.groupBy("ticker", *group_cols, "date").agg(
        F.max("close").alias("close")
    )


def with_previous_close(closes: DataFrame, *group_cols: str) -> DataFrame:
    """Add `previous_date` and `previous_close` to the result of `get_daily_closes`."""
    ticker_window = Window.partitionBy("ticker", *group_cols).orderBy("date")
    return closes.withColumns(
        {
            f"previous_{name}": lag(name).over(ticker_window)
            for name in ("date", "close")
        }
    )


def with_spike_direction(closes: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Add `previous_close`, `next_close` and, for spikes only, `direction` to the result of `get_daily_closes`."""
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    adjacent_closes = {
        "previous_close": lag("close").over(ticker_window),
        "next_close": lead("close").over(ticker_window),
    }
    close = col("close")
    previous_close = col("previous_close")
    next_close = col("next_close")
    is_up_spike = (close > previous_close * factor) & (close > next_close * factor)
    is_down_spike = (previous_close > close * factor) & (next_close > close * factor)
    return closes.withColumns(adjacent_closes).withColumn(
        "direction", when(is_up_spike, "up").when(is_down_spike, "down")
    )


def compute_filtered_log_returns(
    daily: DataFrame, *group_cols: str, max_gap_days: int | None = MAX_RETURN_GAP_DAYS
) -> DataFrame:
    """Compute each ticker's `log_return` from `previous_date` to `date`, excluding splits, errors and long gaps."""
    lagged_closes = with_previous_close(
        get_daily_closes(daily, *group_cols), *group_cols
    )
    if max_gap_days is not None:
        lagged_closes = lagged_closes.filter(
            datediff("date", "previous_date") <= max_gap_days
        )
    daily_return = log_return("previous_close", "close").alias("log_return")
    returns = lagged_closes.select(
        "ticker", *group_cols, "previous_date", "date", daily_return
    )
    return returns.filter(F.abs("log_return") <= MAX_RETURN_SIZE)
