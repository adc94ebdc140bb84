"""Find stocks with similar or identical trends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from quotemill.distributed.joins import join_lookup
from quotemill.distributed.lattice import with_neighbourhood_stats
from quotemill.distributed.neighbours import find_nearest_neighbours
from quotemill.functions.numbers import is_finite
from quotemill.operators.trends import TrendRule, build_trend_windows
from quotemill.storage.scratch import materialize


def find_trend_peers(
    quotes: DataFrame, radius_tenths: int = 10, since: int = 2000
) -> DataFrame:
    """For each stock's three-year window, count the peers within `radius_tenths` in every year and find the nearest.

    Changes are rounded to tenths of a percent. Stocks with identical windows are first deduplicated into one weighted
    point, so a large group of constant-price funds is compared once rather than once per fund.
    """
    rule = TrendRule(since=since, digits=None)
    change_columns = rule.change_columns
    point_key = rule.pattern
    windows = materialize(
        build_trend_windows(quotes, rule).withColumns(
            {name: F.round(col(name) * 10) for name in change_columns}
        )
    )
    points = materialize(
        windows.groupBy(*point_key).agg(
            count("*").alias("weight"), F.min("ticker").alias("label")
        )
    )
    points_with_peers = with_neighbourhood_stats(
        points, "start_year", change_columns, radius_tenths
    ).filter("weight_within > 1")

    # When stocks share a point, the nearest peer is its smallest ticker; that ticker itself gets the second smallest.
    other_tickers = join_lookup(windows, points.filter("weight > 1"), point_key).filter(
        "ticker != label"
    )
    second_tickers = other_tickers.groupBy(*point_key).agg(
        F.min("ticker").alias("second")
    )
    exact_match = when(col("ticker") == col("label"), col("second")).otherwise(
        col("label")
    )
    return join_lookup(
        windows, points_with_peers.join(second_tickers, point_key, "left"), point_key
    ).select(
        "ticker",
        "start_year",
        (col("weight_within") - 1).alias("peers"),
        coalesce(exact_match, "nearest").alias("nearest_ticker"),
        when(exact_match.isNull(), col("distance"))
        .otherwise(0)
        .alias("distance_tenths"),
    )


def find_similar_stocks(
    quotes: DataFrame, k: int = 3, rule: TrendRule = TrendRule(length=5, digits=None)
) -> DataFrame:
    """Find the `k` nearest stocks for each stock's window, by Euclidean distance between changes in the same years."""
    change_columns = rule.change_columns
    windows = build_trend_windows(quotes, rule).filter(
        is_finite(sum(map(F.abs, change_columns)))
    )
    points = materialize(
        windows.withColumnsRenamed({"ticker": "id", "start_year": "space"})
    )
    return find_nearest_neighbours(points, change_columns, k).select(
        col("id").alias("ticker"),
        col("space").alias("start_year"),
        "position",
        "neighbour",
        "distance",
    )
