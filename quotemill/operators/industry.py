"""Yearly industry, sector and exchange metrics, aggregated from one summary row per stock and year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from quotemill.distributed.ordering import (
    exact_median,
    sort_within_groups,
    with_position,
    with_rank,
)
from quotemill.functions import measures
from quotemill.functions.dates import year_of
from quotemill.functions.numbers import finite_or_null, pct_change, round_to
from quotemill.operators.selection import filter_classified, filter_valid_closes

INDUSTRY_KEY = ("sector", "industry")
INDUSTRY_YEAR_KEY = (*INDUSTRY_KEY, "year")


def industry_stocks(quotes: DataFrame, *further: Column) -> DataFrame:
    """Compute the `first` and `last` quote, total `volume` and `further` aggregates per ticker, year and industry."""
    # Put the ticker first: it is the most selective key, so sort comparisons short-circuit sooner.
    return (
        filter_classified(filter_valid_closes(quotes))
        .groupBy("ticker", year_of(), *INDUSTRY_KEY)
        .agg(*measures.endpoints(), F.sum("volume").alias("volume"), *further)
    )


def stock_change() -> Column:
    """Return the yearly percent change for a row of `industry_stocks`."""
    return pct_change("first.close", "last.close")


def industry_change() -> Column:
    """Aggregate stocks into the percent change from the sum of first closes to the sum of last closes."""
    return pct_change(F.sum("first.close"), F.sum("last.close"))


def _leader(value: Column, sort_key: Column, labels: Sequence[str]) -> Column:
    candidate = struct(sort_key.alias("order"), *labels, value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))


def top_gainer(labels: Sequence[str] = ("ticker",)) -> Column:
    """Aggregate stocks into the `labels` and `value` of the largest change. Ties go to the smallest label."""
    change = stock_change()
    return _leader(change, -change, labels)


def volume_leader(labels: Sequence[str] = ("ticker",)) -> Column:
    """Aggregate stocks into the `labels` and `value` of the largest total volume. Ties go to the smallest label."""
    return _leader(col("volume"), bitwise_not("volume"), labels)


def aggregate_industry_metrics(
    stocks: DataFrame, change: Column, labels: Sequence[str] = ("ticker", "name")
) -> DataFrame:
    """Compute the aggregate `change`, top gainer and volume leader per industry and year. The result is unsorted."""
    gainer = top_gainer(labels)
    most_traded = volume_leader(labels)
    return stocks.groupBy(*INDUSTRY_YEAR_KEY).agg(
        round_to(change, measures.REPORT_DIGITS).alias("industry_change"),
        *(gainer[label].alias(f"gainer_{label}") for label in labels),
        round_to(gainer["value"], measures.REPORT_DIGITS).alias("gainer_change"),
        *(most_traded[label].alias(f"volume_{label}") for label in labels),
        most_traded["value"].alias("volume"),
    )


def industry_report_rows(quotes: DataFrame) -> DataFrame:
    """Return the unsorted rows of the industry report."""
    return aggregate_industry_metrics(
        industry_stocks(quotes, measures.company_name()), industry_change()
    )


def by_sector_and_change() -> list[Column | str]:
    """Return the industry report's sort keys: sector, then descending change."""
    return ["sector", desc_nulls_last("industry_change"), "industry", "year"]


def industry_yearly_report(quotes: DataFrame) -> DataFrame:
    """Report each industry's yearly change, top gainer and volume leader, numbered by sector and descending change."""
    return with_position(industry_report_rows(quotes), *by_sector_and_change())


def industry_open_close_report(quotes: DataFrame) -> DataFrame:
    """Build the industry report using the change from summed daily opens to summed daily closes, latest year first."""
    daily_sums = F.sum(finite_or_null("open")).alias("opens"), F.sum("close").alias(
        "closes"
    )
    stocks = industry_stocks(quotes, measures.company_name(), *daily_sums)
    metrics = aggregate_industry_metrics(
        stocks, pct_change(F.sum("opens"), F.sum("closes"))
    )
    return with_position(metrics, *INDUSTRY_KEY, desc("year"))


def industry_changes(quotes: DataFrame, *further: Column) -> DataFrame:
    """Compute the unrounded `industry_change` and any `further` aggregates over stocks, per industry and year."""
    return (
        industry_stocks(quotes)
        .groupBy(*INDUSTRY_YEAR_KEY)
        .agg(industry_change().alias("industry_change"), *further)
    )


def sort_industry_blocks(changes: DataFrame) -> DataFrame:
    """Number rows in display order: industries by their first year's change, then each industry's years by change."""
    first_year_change = min_by("industry_change", "year").over(
        Window.partitionBy(*INDUSTRY_KEY)
    )
    blocks = changes.withColumn("block_change", first_year_change)
    return with_position(
        blocks,
        desc_nulls_last("block_change"),
        *INDUSTRY_KEY,
        asc_nulls_last("industry_change"),
        "year",
    )


def sector_yearly_rollup(quotes: DataFrame) -> DataFrame:
    """Roll up the yearly stock count, change and volume to the industry, sector and market levels."""
    level = (
        when(isnull("sector"), "market")
        .when(isnull("industry"), "sector")
        .otherwise("industry")
    )
    grouping_sets = [INDUSTRY_YEAR_KEY, ("sector", "year"), ("year",)]
    totals = (
        industry_stocks(quotes)
        .groupingSets(grouping_sets, *INDUSTRY_YEAR_KEY)
        .agg(
            count("*").alias("stocks"),
            industry_change().alias("change"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return totals.select(level.alias("level"), "*")


def volume_leader_streaks(quotes: DataFrame) -> DataFrame:
    """Find streaks of consecutive years in which the same stock led its industry by volume."""
    leaders = (
        industry_stocks(quotes)
        .groupBy(*INDUSTRY_YEAR_KEY)
        .agg(volume_leader().alias("leader"))
    )
    leader_window = Window.partitionBy(*INDUSTRY_KEY, "ticker").orderBy("year")
    leader_years = leaders.filter(isnotnull("leader")).select(
        *INDUSTRY_YEAR_KEY, "leader.ticker", "leader.value"
    )
    runs = leader_years.withColumn(
        "run", col("year") - row_number().over(leader_window)
    )
    streaks = runs.groupBy(*INDUSTRY_KEY, "ticker", "run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("value").alias("volume"),
    )
    return streaks.drop("run")


def industry_concentration(quotes: DataFrame) -> DataFrame:
    """Compute trading volume concentration per industry and year, over stocks with positive volume.

    `herfindahl` is the sum of squared volume shares: 1 for a single stock, and 1/n for n stocks with equal volume.
    """
    volume = col("volume").cast("double")
    total = F.sum(volume)
    return (
        industry_stocks(quotes)
        .filter(volume > 0)
        .groupBy(*INDUSTRY_YEAR_KEY)
        .agg(
            count("*").alias("stocks"),
            (F.max(volume) / total).alias("leader_share"),
            (F.sum(volume * volume) / (total * total)).alias("herfindahl"),
        )
    )


def stock_vs_industry(quotes: DataFrame) -> DataFrame:
    """Compare each stock's yearly change with its industry's, including its rank and volume share."""
    stocks = industry_stocks(quotes).withColumn("stock_change", stock_change())
    industry_aggs = (
        industry_change().alias("industry_change"),
        count("*").alias("peers"),
        F.sum("volume").alias("traded"),
    )
    ordered = sort_within_groups(stocks, INDUSTRY_YEAR_KEY, "stock_change", "ticker")
    return with_rank(ordered, INDUSTRY_YEAR_KEY, "stock_change", *industry_aggs).select(
        *INDUSTRY_YEAR_KEY,
        "ticker",
        "stock_change",
        "industry_change",
        "peers",
        col("rank").alias("change_rank"),
        try_divide("volume", "traded").alias("volume_share"),
    )


def exchange_yearly_breadth(quotes: DataFrame) -> DataFrame:
    """Count advancers, decliners, entries and exits per exchange and year, and compute the exact median change."""
    exchange_year_key = ["exchange", "year"]
    year = col("year")
    first_close = col("first_close")
    last_close = col("last_close")
    listed = filter_valid_closes(quotes).filter(col("exchange") != "")
    yearly_closes = listed.groupBy("ticker", year_of(), "exchange").agg(
        *measures.first_last_close()
    )

    listing_window = Window.partitionBy("ticker", "exchange")
    changes = yearly_closes.select(
        *exchange_year_key,
        "ticker",
        (last_close > first_close).alias("rose"),
        (last_close < first_close).alias("fell"),
        pct_change(first_close, last_close).alias("change"),
        (year == F.min(year).over(listing_window)).alias("entered"),
        (year == F.max(year).over(listing_window)).alias("left"),
    )
    stocks = sort_within_groups(changes, exchange_year_key, "change", "ticker")
    counts = stocks.groupBy(*exchange_year_key).agg(
        count("*").alias("stocks"),
        count_if("rose").alias("advancers"),
        count_if("fell").alias("decliners"),
        count_if("entered").alias("entries"),
        count_if("left").alias("exits"),
    )
    is_latest_year = year == F.max(year).over(Window.partitionBy("exchange"))
    return counts.join(
        exact_median(stocks, exchange_year_key, "change"), exchange_year_key, "left"
    ).select(
        *exchange_year_key,
        "stocks",
        "advancers",
        "decliners",
        col("median").alias("median_change"),
        "entries",
        when(is_latest_year, 0).otherwise(col("exits")).alias("exits"),
    )
