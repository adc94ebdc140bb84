"""Regression models that forecast a stock's volatility, direction and volume from its history."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    exp,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    regr_slope,
    when,
)

from quotemill.operators.selection import filter_valid_keys
from quotemill.operators.timeseries import (
    compute_yearly_growth,
    compute_yearly_return_stats,
)
from quotemill.storage.scratch import materialize

# Features are treated as collinear when less than this fraction of their variance is independent.
_COLLINEARITY_TOLERANCE = 1e-12
# Newton's method converges quadratically, so stopping at this step size leaves an error near 1e-12.
_NEWTON_TOLERANCE = 1e-6


def _value_at_year_offset(column: str, offset: int) -> Column:
    """Return the ticker's `column` value at an offset of `offset` calendar years, or null if that year is missing."""
    window = Window.partitionBy("ticker").orderBy("year")
    return when(
        lead("year", offset).over(window) == col("year") + offset,
        lead(column, offset).over(window),
    )


def _linear_predictor(weights: np.ndarray | None, features: Sequence[str]) -> Column:
    """Return the intercept (`weights[0]`) plus the weighted sum of features, or null if `weights` is `None`."""
    if weights is None:
        return lit(None).cast("double")
    terms = zip(weights.tolist(), ["1", *features], strict=True)
    return expr(" + ".join(f"{weight!r}D * {feature}" for weight, feature in terms))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> np.ndarray | None:
    """Fit ordinary least squares in one pass. Return the intercept and weights, or `None` if they are not unique."""
    variables = [*features, target]
    covariances = (
        covar_pop(feature, variable) for feature in features for variable in variables
    )
    count, means, cov_matrix = df.agg(
        F.count("*"), array(*map(avg, variables)), array(*covariances)
    ).first()
    if count <= len(features):
        return None
    means = np.array(means)
    cov_matrix = np.reshape(cov_matrix, (len(features), len(variables)))
    cov_xx = cov_matrix[:, :-1]
    cov_xy = cov_matrix[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (stddevs <= _COLLINEARITY_TOLERANCE * np.abs(means[:-1])).any():
        return None
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        <= _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(cov_xx, cov_xy)
    return np.append(means[-1] - slopes @ means[:-1], slopes)


def fit_logistic(
    df: DataFrame, features: Sequence[str], target: str
) -> np.ndarray | None:
    """Fit logistic regression with an L2 penalty and return the intercept and weights.

    The objective is the log loss plus half the sum of squared weights. Newton's method needs about five passes
    over `df`. Return `None` unless both classes are present, since there is no minimum otherwise.
    """
    inputs = ["1", *features]
    penalty = np.diag([0.0] + [1.0] * len(features))
    agg_exprs = [
        f"count_if({target}) > 0 AND count_if(NOT {target}) > 0",
        f"sum(greatest(z, 0) + log1p(exp(-abs(z))) - if({target}, z, 0))",
        f"array({', '.join(f'sum((p - int({target})) * {x})' for x in inputs)})",
        f"array({', '.join(f'sum(p * (1 - p) * {x} * {y})' for x in inputs for y in inputs)})",
    ]

    weights = np.zeros(len(inputs))
    step = np.zeros(len(inputs))
    best_loss = np.inf
    while True:
        candidate = weights + step
        scored = df.withColumn("z", _linear_predictor(candidate, features)).withColumn(
            "p", expr("1 / (1 + exp(-z))")
        )
        has_both_classes, loss, gradient, hessian = scored.selectExpr(
            *agg_exprs
        ).first()
        if not has_both_classes:
            return None
        loss += candidate @ penalty @ candidate / 2
        if loss > best_loss * (1 + 1e-12):
            step /= 2
        else:
            weights, best_loss = candidate, loss
            step = -np.linalg.solve(
                np.reshape(hessian, penalty.shape) + penalty,
                gradient + penalty @ weights,
            )
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            return weights + step


def forecast_volatility(
    daily: DataFrame, train_before: int = 2014, min_days: int = 6
) -> DataFrame:
    """Forecast next-year volatility from each stock-year's volatility and growth, alongside the observed values."""
    yearly_stats = compute_yearly_return_stats(daily).filter(
        (col("trading_days") >= min_days) & (col("volatility") > 0)
    )
    stock_years = materialize(
        yearly_stats.select(
            "ticker",
            "year",
            "volatility",
            "growth",
            _value_at_year_offset("volatility", 1).alias("next_volatility"),
        )
    ).withColumns({"level": log("volatility"), "next_level": log("next_volatility")})

    features = ["level", "growth"]
    training = stock_years.filter(
        (col("year") < train_before) & isnotnull("next_volatility")
    )
    forecast = exp(
        _linear_predictor(fit_least_squares(training, features, "next_level"), features)
    )
    return stock_years.select(
        "ticker", "year", "volatility", "next_volatility", forecast.alias("forecast")
    )


def predict_year_direction(daily: DataFrame, train_before: int = 2015) -> DataFrame:
    """Predict the `probability` that a stock rises in a year from the prior two years. `rose` is the true label."""
    lagged_growth = compute_yearly_growth(daily).select(
        "ticker",
        (col("year") + 1).alias("year"),
        _value_at_year_offset("growth", -1).alias("two_before"),
        col("growth").alias("one_before"),
        (_value_at_year_offset("growth", 1) > 0).alias("rose"),
    )
    stock_years = materialize(lagged_growth.filter(isnotnull("two_before")))

    features = ["two_before", "one_before"]
    weights = fit_logistic(
        stock_years.filter((col("year") < train_before) & isnotnull("rose")),
        features,
        "rose",
    )
    probability = 1 / (1 + exp(-_linear_predictor(weights, features)))
    return stock_years.select(
        "ticker", "year", "rose", probability.alias("probability")
    )


def forecast_volume(daily: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit an AR(1) model to each stock's log volume and forecast the next trading day's volume."""
    traded = filter_valid_keys(daily).filter(col("volume") > 0)
    log_volumes = traded.groupBy("ticker", "date").agg(log(F.max("volume")).alias("y"))
    pairs = log_volumes.withColumn(
        "x", lag("y").over(Window.partitionBy("ticker").orderBy("date"))
    ).filter(isnotnull("x"))
    slope = regr_slope("y", "x")
    fits = pairs.groupBy("ticker").agg(
        F.count("*").alias("pairs"),
        F.max("date").alias("last_date"),
        slope.alias("persistence"),
        exp(avg("y") + slope * (max_by("y", "date") - avg("x"))).alias("forecast"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    return fits.filter((col("pairs") >= min_pairs) & col("varies")).drop("varies")
