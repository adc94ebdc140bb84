"""Daily and monthly time series per ticker and industry.

Every window here runs over data already aggregated to one row per day or month, so its partition
size is bounded by the date range, regardless of how many input rows a ticker has.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    explode,
    isnull,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    months_between,
    nth_value,
    product,
    sequence,
    sqrt,
    struct,
    trunc,
    var_pop,
    when,
)

from quotemill.distributed.series import map_series
from quotemill.functions import measures
from quotemill.functions.dates import count_distinct_days, year_of
from quotemill.functions.numbers import is_finite, is_positive, log_return, pct_change
from quotemill.operators.industry import INDUSTRY_KEY
from quotemill.operators.selection import (
    MAX_RETURN_GAP_DAYS,
    filter_classified,
    get_daily_closes,
    filter_valid_keys,
    compute_filtered_log_returns,
    filter_valid_closes,
    with_previous_close,
    with_spike_direction,
)

_DAYS_BEFORE_IN_52_WEEKS = 363
# A log return variance below this is floating-point noise, so the series is treated as constant.
_VARIANCE_EPSILON = 1e-30


def compute_monthly_bars(daily: DataFrame) -> DataFrame:
    """Compute OHLCV bars and trading day counts per ticker and month."""
    first_open_quote = F.min(when(is_finite("open"), struct("date", "close", "open")))
    low, high = measures.price_extremes("low", "high")
    return (
        filter_valid_closes(daily)
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(
            first_open_quote["open"].alias("open"),
            high,
            low,
            measures.last_quote()["close"].alias("close"),
            F.sum("volume").alias("volume"),
            count_distinct_days("date", span=31).alias("trading_days"),
        )
    )


def get_month_end_closes(daily: DataFrame) -> DataFrame:
    """Forward-fill each ticker's latest close to every month end, from its first to its last quoted month."""
    positive_closes = filter_valid_keys(daily).filter(is_positive("close"))
    by_month = positive_closes.groupBy("ticker", trunc("date", "month").alias("month"))
    last_quotes = by_month.agg(measures.last_quote().alias("last"))
    next_month = lead("month").over(Window.partitionBy("ticker").orderBy("month"))
    fill_ranges = last_quotes.withColumn(
        "months_held", coalesce(months_between(next_month, "month").cast("int"), lit(1))
    )
    forward_filled = fill_ranges.withColumn(
        "offset", explode(sequence(lit(0), col("months_held") - 1))
    )
    month_end = last_day(add_months("month", col("offset")))
    return forward_filled.select(
        "ticker",
        month_end.alias("month_end"),
        col("last.date").alias("quote_date"),
        "last.close",
        datediff(month_end, "last.date").alias("age_days"),
    )


def compute_daily_returns(daily: DataFrame) -> DataFrame:
    """Compute each close's percent change from the previous close and from the ticker's first close."""
    listing_close = nth_value("close", 1).over(
        Window.partitionBy("ticker")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_previous_close(get_daily_closes(daily))
        .withColumn("listing_close", listing_close)
        .select(
            "ticker",
            "date",
            "close",
            "previous_date",
            pct_change("previous_close", "close").alias("daily_change"),
            pct_change("listing_close", "close").alias("change_since_listing"),
        )
    )


def _rolling_reduce(
    operation: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce `values[starts[i] : i + 1]` for every i. Uses no running total, so outliers cannot affect later windows."""
    bounds = np.column_stack([starts, np.arange(1, len(values) + 1)]).ravel()
    return operation.reduceat(values, bounds[:-1])[::2]


def compute_rolling_price_stats(
    daily: DataFrame, window_sizes: tuple[int, ...] = (50, 200)
) -> DataFrame:
    """Compute moving averages of the close (null until the window is full) and the trailing 52-week low and high.

    Uses NumPy because Spark recomputes a sliding frame for each row, which roughly doubles the query time.
    """

    def kernel(
        series_ids: np.ndarray, day: np.ndarray, close: np.ndarray
    ) -> list[np.ndarray]:
        series_start = np.searchsorted(series_ids, series_ids)
        averages = []
        for window_size in window_sizes:
            start = np.arange(len(close)) - (window_size - 1)
            sums = _rolling_reduce(np.add, close, np.maximum(start, series_start))
            averages.append(np.where(start >= series_start, sums / window_size, np.nan))
        sort_key = (series_ids << 33) + day
        start_52w = np.searchsorted(sort_key, sort_key - _DAYS_BEFORE_IN_52_WEEKS)
        return [
            *averages,
            _rolling_reduce(np.minimum, close, start_52w),
            _rolling_reduce(np.maximum, close, start_52w),
        ]

    output_cols = [
        *(f"mean_{window_size}" for window_size in window_sizes),
        "low_52w",
        "high_52w",
    ]
    return map_series(get_daily_closes(daily), kernel, output_cols)


def _compute_ema(close: np.ndarray, decay: np.ndarray) -> np.ndarray:
    """Solve `ema[i] = decay[i] * ema[i - 1] + (1 - decay[i]) * close[i]` with a recursive-doubling prefix scan.

    The scan runs on the difference between the EMA and the close, so a constant series stays exactly constant.
    """
    deviation = -decay * np.diff(close, prepend=close[0])
    stride = 1
    while decay.any():
        deviation[stride:] += decay[stride:] * deviation[:-stride]
        decay[stride:] *= decay[:-stride]
        stride *= 2
    return close + deviation


def compute_smoothed_closes(
    daily: DataFrame, spans: tuple[int, ...] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages of the close over each ticker's full history, one step per quoted day."""

    def kernel(
        series_ids: np.ndarray, _day: np.ndarray, close: np.ndarray
    ) -> list[np.ndarray]:
        is_same_series = np.diff(series_ids, prepend=-1) == 0
        return [
            _compute_ema(close, is_same_series * (1 - 2 / (span + 1))) for span in spans
        ]

    return map_series(
        get_daily_closes(daily), kernel, [f"smooth_{span}" for span in spans]
    )


def compute_yearly_return_stats(daily: DataFrame) -> DataFrame:
    """Compute log `growth`, volatility and maximum drawdown from daily closes, per ticker and year."""
    lagged_closes = with_previous_close(
        get_daily_closes(daily).select("*", year_of()), "year"
    )
    ytd_window = (
        Window.partitionBy("ticker", "year")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak = col("peak")
    daily_return = log_return("previous_close", "close")
    drawdown = (peak - col("close")) / peak * 100
    trough = F.min(when(drawdown > 0, struct(-drawdown, "date")))
    return (
        lagged_closes.withColumn("peak", F.max("close").over(ytd_window))
        .groupBy("ticker", "year")
        .agg(
            count("*").alias("trading_days"),
            (sqrt(F.sum(daily_return * daily_return)) * 100).alias("volatility"),
            F.max(drawdown).alias("max_drawdown"),
            trough["date"].alias("trough_date"),
            log_return(min_by("close", "date"), max_by("close", "date")).alias(
                "growth"
            ),
        )
    )


def compute_yearly_risk(daily: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per ticker and year."""
    return compute_yearly_return_stats(daily).drop("growth")


def find_drawdown_episodes(daily: DataFrame, min_depth: float = 20.0) -> DataFrame:
    """Find drawdowns of at least `min_depth` percent from an all-time high, with their trough and recovery date.

    One-day spikes are excluded: a decimal point error would otherwise set a peak that is never recovered.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    cumulative_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    closes = (
        with_spike_direction(get_daily_closes(daily))
        .filter(isnull("direction"))
        .withColumns(
            {
                "peak": F.max(struct("close", "date")).over(cumulative_window),
                "next_date": lead("date").over(ticker_window),
            }
        )
    )
    trough = F.min(struct("close", "date"))
    peak_cols = col("peak.date").alias("peak_date"), col("peak.close").alias(
        "peak_close"
    )
    episodes = closes.groupBy("ticker", *peak_cols).agg(
        trough["date"].alias("trough_date"),
        trough["close"].alias("trough_close"),
        max_by("next_date", "date").alias("recovery_date"),
    )
    return episodes.withColumn(
        "depth", -pct_change("peak_close", "trough_close")
    ).filter(col("depth") >= min_depth)


def compute_yearly_growth(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute log `growth` for each ticker-year with at least `min_days` trading days, in a single aggregation."""
    first_quote = F.min(struct("date", (-col("close")).alias("negated")))
    yearly = (
        filter_valid_keys(daily)
        .filter(is_positive("close"))
        .groupBy("ticker", year_of())
        .agg(
            log_return(-first_quote["negated"], measures.last_quote()["close"]).alias(
                "growth"
            ),
            count_distinct_days("date", span=366).alias("days"),
        )
    )
    return yearly.filter(col("days") >= min_days).drop("days")


def compute_industry_daily_index(quotes: DataFrame) -> DataFrame:
    """Compute a price-weighted index per industry, chain-linked so that constituent changes do not affect its level."""
    lagged_closes = with_previous_close(
        get_daily_closes(filter_classified(quotes), *INDUSTRY_KEY), *INDUSTRY_KEY
    )
    constituents = lagged_closes.filter(
        datediff("date", "previous_date") <= MAX_RETURN_GAP_DAYS
    )
    daily_ratios = constituents.groupBy(*INDUSTRY_KEY, "date").agg(
        count("*").alias("stocks"),
        (F.sum("close") / F.sum("previous_close")).alias("day_ratio"),
    )
    cumulative_window = (
        Window.partitionBy(*INDUSTRY_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_ratios.withColumn(
        "index_level", product("day_ratio").over(cumulative_window) * 100
    )


def compute_market_beta(daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each stock's beta and correlation against the mean return of all other stocks.

    The leave-one-out market return is derived by subtracting the stock's return from the daily total.
    The totals have one row per calendar day, which bounds the broadcast.
    """
    returns = compute_filtered_log_returns(daily)
    totals = returns.groupBy("date").agg(
        F.sum("log_return").alias("total"), count("*").alias("stocks")
    )
    market_return = (col("total") - col("log_return")) / (col("stocks") - 1)
    paired_returns = returns.join(
        broadcast(totals.filter(col("stocks") > 1)), "date"
    ).withColumn("market", market_return)

    covariance = covar_pop("log_return", "market")
    stock_var, market_var = (
        when(var_pop(name) > _VARIANCE_EPSILON, var_pop(name))
        for name in ("log_return", "market")
    )
    ticker_stats = paired_returns.groupBy("ticker").agg(
        count("*").alias("days"),
        (covariance / market_var).alias("beta"),
        (covariance / sqrt(stock_var * market_var)).alias("correlation"),
    )
    return ticker_stats.filter(col("days") >= min_days)
