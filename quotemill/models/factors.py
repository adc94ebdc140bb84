"""Factor models that decompose returns into common and stock- or sector-specific components."""

import math

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from quotemill.operators.selection import compute_filtered_log_returns
from quotemill.operators.timeseries import compute_yearly_growth
from quotemill.session import create_small_dataframe
from quotemill.storage.scratch import materialize

_LOADING_TOLERANCE = 1e-9
_EFFECTS_SCHEMA = "kind string, subject string, observations long, growth_factor double"
_FACTORS_SCHEMA = "component int, sector string, loading double, explained_share double"


def stock_and_year_effects(daily: DataFrame) -> DataFrame:
    """Decompose each stock-year's log growth into a stock effect, shrunk towards 0, and a year effect.

    Given the year effects, the optimal stock effect is its total residual growth divided by (year count + 1).
    Substituting this back leaves one linear equation per year, so the exact minimum needs no iteration.
    """
    observations = sort_array(collect_list(struct("year", "growth")))
    stocks = materialize(
        compute_yearly_growth(daily)
        .groupBy("ticker")
        .agg(observations.alias("observed"), F.sum("growth").alias("total"))
    ).withColumn("shrinkage", 1 / (size("observed") + 1))

    residual = col("growth") - col("total") * col("shrinkage")
    by_year = stocks.select("total", "shrinkage", inline("observed")).groupBy("year")
    year_sums = sorted(by_year.agg(count("*"), F.sum(residual)).collect())
    if not year_sums:
        return create_small_dataframe(daily.sparkSession, [], _EFFECTS_SCHEMA)
    years, counts, residuals = zip(*year_sums, strict=True)

    # Stocks listed in the same years contribute identical matrix entries, so aggregate them first.
    listings = stocks.groupBy(col("observed.year").alias("years")).agg(
        F.sum("shrinkage").alias("shrinkage")
    )
    overlap_sql = ", ".join(
        f"sum(if(array_contains(years, {year}), shrinkage, 0))" for year in years
    )
    matrix = (
        listings.withColumn("year", explode("years"))
        .groupBy("year")
        .agg(expr(f"array({overlap_sql})"))
        .collect()
    )
    effects = np.linalg.solve(
        np.diag(counts) - [row for _, row in sorted(matrix)], residuals
    ).tolist()

    effect_by_year = expr(
        f"map({', '.join(f'{year}, {effect!r}D' for year, effect in zip(years, effects, strict=True))})"
    )
    year_effect_sum = aggregate(
        "observed.year", lit(0.0), lambda acc, year: acc + effect_by_year[year]
    )
    stock_effect = (col("total") - year_effect_sum) * col("shrinkage")
    stock_rows = stocks.select(
        lit("stock"), "ticker", size("observed").cast("long"), exp(stock_effect)
    )
    year_rows = [
        ("year", str(year), n, math.exp(e))
        for year, n, e in zip(years, counts, effects, strict=True)
    ]
    return create_small_dataframe(daily.sparkSession, year_rows, _EFFECTS_SCHEMA).union(
        stock_rows
    )


def _normalize_sign(loadings: np.ndarray) -> np.ndarray:
    """Orient an eigenvector so its largest-magnitude entry is positive, using the first entry on ties."""
    magnitudes = np.abs(loadings)
    return (
        loadings
        * np.sign(
            loadings[np.argmax(magnitudes > magnitudes.max() - _LOADING_TOLERANCE)]
        )
        + 0.0
    )


def sector_return_factors(
    quotes: DataFrame, components: int = 3, max_sectors: int = 2_000
) -> DataFrame:
    """Run PCA on the sectors' mean daily returns and return the loadings and explained variance ratios.

    PCA uses a dense sector-by-sector matrix, so exceeding `max_sectors` raises ValueError.
    """
    returns = compute_filtered_log_returns(quotes.filter(col("sector") != ""), "sector")
    means = returns.groupBy("date", "sector").agg(avg("log_return").alias("mean"))
    mean_by_sector = map_from_entries(collect_list(struct("sector", "mean")))
    daily_means = materialize(means.groupBy("date").agg(mean_by_sector.alias("means")))

    sector_rows = (
        daily_means.select(explode(map_keys("means"))).distinct().take(max_sectors + 1)
    )
    sectors = sorted(sector for (sector,) in sector_rows)
    if len(sectors) > max_sectors:
        raise ValueError(
            f"the data has more than {max_sectors} sectors; clean that column or raise max_sectors"
        )
    components = min(components, len(sectors))

    loadings, variance_ratios = np.eye(len(sectors)), np.full(components, np.nan)
    if len(daily_means.take(2)) == 2:
        values = array(*(zeroifnull(col("means")[sector]) for sector in sectors))
        model = PCA(k=components, inputCol="values").fit(
            daily_means.select(array_to_vector(values).alias("values"))
        )
        loadings, variance_ratios = (
            model.pc.toArray(),
            model.explainedVariance.toArray(),
        )

    rows = [
        (component + 1, sector, loading, float(ratio) if np.isfinite(ratio) else None)
        for component, ratio in enumerate(variance_ratios)
        for sector, loading in zip(
            sectors, _normalize_sign(loadings[:, component]).tolist(), strict=True
        )
    ]
    return create_small_dataframe(quotes.sparkSession, rows, _FACTORS_SCHEMA)
