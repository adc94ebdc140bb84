"""Data quality checks for invalid, duplicate, missing and inconsistent daily data."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    trim,
    try_divide,
    upper,
    when,
    year,
    zeroifnull,
)

from quotemill.distributed.copies import number_duplicates
from quotemill.distributed.joins import join_lookup
from quotemill.functions import measures
from quotemill.functions.dates import year_of
from quotemill.functions.numbers import finite_or_null, is_positive, pct_change
from quotemill.operators.selection import (
    SPIKE_FACTOR,
    get_daily_closes,
    filter_valid_keys,
    filter_valid_closes,
    with_previous_close,
    with_spike_direction,
)
from quotemill.schemas import COMPANY_ATTRIBUTES
from quotemill.storage.scratch import materialize

VALID_YEARS = (1970, 2018)
_PRICES = ("open", "close", "low", "high")


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("date")


def get_rejection_reason(period: tuple[int, int], ticker: str = "ticker") -> Column:
    """Return the first row-level validation rule that fails, or null if the row is valid."""
    has_missing_value = reduce(
        operator.or_,
        (finite_or_null(name).isNull() for name in _PRICES),
        isnull("volume"),
    )
    outside_range = (least("open", "close") < col("low")) | (
        greatest("open", "close") > col("high")
    )
    return (
        when(isnull(ticker) | (col(ticker) == "") | isnull("date"), "missing_key")
        .when(~year("date").between(*period), "out_of_period")
        .when(has_missing_value, "missing_value")
        .when((least(*_PRICES) <= 0) | (col("volume") < 0), "not_positive")
        .when(outside_range, "bad_range")
    )


def validate_prices(
    prices: DataFrame,
    period: tuple[int, int] = VALID_YEARS,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a `status` to every row: its rejection reason, 'duplicate' for an extra copy, or 'ok'.

    Writing the result through `store` keeps the tasks that scan a large table small; see `number_duplicates`.
    """
    status = coalesce(
        get_rejection_reason(period),
        when(col("copy") == 0, "ok").otherwise("duplicate"),
    )
    return number_duplicates(
        prices,
        store=lambda df: store(df.select(*prices.columns, status.alias("status"))),
    )


def compute_cleaning_impact(
    prices: DataFrame, period: tuple[int, int] = VALID_YEARS
) -> DataFrame:
    """Return the raw and cleaned yearly change for ticker-years where dropping invalid rows alters it."""
    is_valid = isnull("fault")
    valid_quote = when(is_valid, struct("date", "close"))
    yearly = (
        filter_valid_closes(prices)
        .withColumn("fault", get_rejection_reason(period))
        .groupBy("ticker", year_of())
        .agg(
            count("*").alias("price_rows"),
            count("fault").alias("invalid_rows"),
            measures.close_change().alias("raw_change"),
            pct_change(F.min(valid_quote)["close"], F.max(valid_quote)["close"]).alias(
                "clean_change"
            ),
        )
    )
    return yearly.filter(~col("raw_change").eqNullSafe(col("clean_change")))


def find_ticker_variants(daily: DataFrame) -> DataFrame:
    """Find tickers that differ only in case or surrounding spaces, which splits a stock's history.

    `main_ticker` is the variant with the most rows, with ties broken by the smallest ticker.
    """
    by_ticker = daily.filter(isnotnull("ticker")).groupBy("ticker")
    variants = by_ticker.agg(count("*").alias("quote_rows"), *measures.date_span())
    variants = materialize(variants.withColumn("symbol", upper(trim("ticker"))))
    main_ticker = F.min(struct(-col("quote_rows"), "ticker"))["ticker"]
    symbols = variants.groupBy("symbol").agg(
        main_ticker.alias("main_ticker"), count("*").alias("spellings")
    )
    return join_lookup(variants, symbols.filter(col("spellings") > 1), ["symbol"]).drop(
        "symbol"
    )


def find_unmatched_tickers(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Find tickers present in only one of prices and companies, which an inner join would drop."""
    by_ticker = prices.filter(isnotnull("ticker")).groupBy("ticker")
    price_tickers = by_ticker.agg(count("*").alias("price_rows"), *measures.date_span())
    company_tickers = companies.select("ticker", "name", lit("companies").alias("side"))
    return (
        price_tickers.join(company_tickers, "ticker", "full")
        .filter(isnull("price_rows") | isnull("side"))
        .select(
            "ticker",
            coalesce("side", lit("prices")).alias("side"),
            "name",
            zeroifnull("price_rows").alias("price_rows"),
            "first_date",
            "last_date",
        )
    )


def find_duplicate_days(daily: DataFrame) -> DataFrame:
    """Find duplicate (ticker, date) keys, count their distinct row versions and flag conflicting closes."""
    key_cols = ["ticker", "date"]
    duplicate_keys = (
        filter_valid_keys(daily)
        .groupBy(*key_cols)
        .count()
        .filter(col("count") >= 2)
        .drop("count")
    )
    versions = (
        join_lookup(filter_valid_keys(daily), duplicate_keys, key_cols, "left_semi")
        .groupBy(*daily.columns)
        .count()
    )
    min_close = F.min(finite_or_null("close"))
    max_close = F.max(finite_or_null("close"))
    return versions.groupBy(*key_cols).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        min_close.alias("min_close"),
        max_close.alias("max_close"),
        (~min_close.eqNullSafe(max_close)).alias("conflicting"),
    )


def _get_distinct_ticker_dates(daily: DataFrame) -> DataFrame:
    """Return distinct (ticker, date) pairs, partitioned by ticker. Dates are shuffled as one bitmask per 64 days."""
    blocks = filter_valid_keys(daily).groupBy(
        "ticker", expr("unix_date(date) >> 6").alias("block")
    )
    masks = blocks.agg(
        expr("bit_or(1L << (unix_date(date) & 63))").alias("mask")
    ).repartition("ticker")
    days = masks.withColumn("bit", expr("explode(sequence(0, 63))")).filter(
        "bit_get(mask, bit) = 1"
    )
    return days.selectExpr("ticker", "date_from_unix_date(block * 64 + bit) AS date")


def find_trading_gaps(daily: DataFrame) -> DataFrame:
    """Count each ticker's missing market days and find its longest gap. A market day is any date with a quote.

    There is at most one market day per calendar day, which bounds the collected list and its broadcast.
    """
    calendar = (
        filter_valid_keys(daily)
        .select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("dates"))
    )
    market_days = calendar.select(posexplode("dates").alias("market_day", "date"))
    indexed_dates = _get_distinct_ticker_dates(daily).join(
        broadcast(market_days), "date"
    )

    gap = col("gap")
    gap_to_next = (
        lead("market_day").over(_ticker_date_window()) - col("market_day") - 1
    ).cast("long")
    return (
        indexed_dates.withColumn("gap", zeroifnull(gap_to_next))
        .groupBy("ticker")
        .agg(
            *measures.date_span(),
            count("*").alias("quoted_days"),
            F.sum(gap).alias("missed_days"),
            F.max(gap).alias("longest_gap"),
            F.min(when(gap > 0, struct(-gap, "date")))["date"].alias("gap_after"),
        )
    )


def detect_price_spikes(daily: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find closes more than `factor` times above or below both adjacent closes, such as decimal point errors."""
    return with_spike_direction(get_daily_closes(daily), factor).filter(
        isnotnull("direction")
    )


def _filter_adjustable_prices(prices: DataFrame) -> DataFrame:
    return filter_valid_keys(prices).filter(
        is_positive("close") & is_positive("adj_close")
    )


def detect_stock_splits(
    prices: DataFrame, upper_ratio: float = 1.4, lower_ratio: float = 0.7
) -> DataFrame:
    """Detect likely splits from jumps in `adj_close / close`. A 2-for-1 split has a `ratio` of 2."""
    deduped = (
        _filter_adjustable_prices(prices)
        .groupBy("ticker", "date")
        .agg(F.max(struct("close", "adj_close")).alias("highest"))
    )
    adj_factor = col("adj_close") / col("close")
    ratio = try_divide(adj_factor, lag(adj_factor).over(_ticker_date_window()))
    daily_ratios = with_previous_close(
        deduped.select("ticker", "date", "highest.*")
    ).select(
        "ticker",
        "date",
        "previous_date",
        "previous_close",
        "close",
        ratio.alias("ratio"),
    )
    return daily_ratios.filter(
        (col("ratio") >= upper_ratio) | (col("ratio") <= lower_ratio)
    )


def compute_adjusted_yearly_changes(prices: DataFrame) -> DataFrame:
    """Compare each ticker-year's change in close and adjusted close. Splits and dividends cause the `distortion`."""
    quote = struct("date", "close", "adj_close")
    first, last = F.min(quote), F.max(quote)
    unadjusted, adjusted = (
        pct_change(first[price_col], last[price_col])
        for price_col in ("close", "adj_close")
    )
    return (
        _filter_adjustable_prices(prices)
        .groupBy("ticker", year_of())
        .agg(
            unadjusted.alias("close_change"),
            adjusted.alias("adjusted_change"),
            (unadjusted - adjusted).alias("distortion"),
        )
    )


def build_company_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's exchange, name, sector and industry.

    Conflicting records on the same day resolve to the smallest, compared field by field with missing values last.
    """
    fields = []
    for name in COMPANY_ATTRIBUTES:
        value = nullif(name, lit(""))
        fields += [value.isNull().alias(f"no_{name}"), value.alias(name)]
    snapshots = (
        filter_valid_keys(quotes)
        .groupBy("ticker", "date")
        .agg(F.min(struct(*fields)).alias("description"))
    )

    is_unchanged = col("description").eqNullSafe(
        lag("description").over(_ticker_date_window())
    )
    return (
        snapshots.withColumn("unchanged", is_unchanged)
        .filter(~col("unchanged"))
        .select(
            "ticker",
            row_number().over(_ticker_date_window()).alias("version"),
            *(f"description.{name}" for name in COMPANY_ATTRIBUTES),
            col("date").alias("valid_from"),
            lead("date").over(_ticker_date_window()).alias("valid_to"),
        )
    )
