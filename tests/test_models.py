"""Validate models against direct NumPy solutions, their mathematical properties, or held-out accuracy."""

import datetime
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, isnotnull

from quotemill import schemas
from quotemill.models import (
    anomalies,
    clustering,
    factors,
    forecasts,
    intervals,
    sectors,
)
from quotemill.plans import common_sql as sql
from quotemill.plans import models, trends_sql
from quotemill.session import create_small_dataframe
from quotemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    parse_date,
    connect_duckdb,
    create_df,
    make_quote,
    collect_tuples,
    make_yearly_quotes,
)

GROWTH_SQL = f"""
    SELECT ticker, year, ln(arg_max(close, date) / arg_min(close, date)) AS g
    FROM {sql.daily_closes_with_previous("ticker, year")} GROUP BY ticker, year HAVING count(*) >= 3"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_stock_and_year_effects_match_full_least_squares_solution(spark, data_dir):
    growth = connect_duckdb(data_dir).sql(GROWTH_SQL).df()
    design = pd.concat(
        {
            "stock": pd.get_dummies(growth.ticker),
            "year": pd.get_dummies(growth.year.astype(str)),
        },
        axis=1,
    )
    x = design.to_numpy(float)
    penalty = np.diag([float(kind == "stock") for kind, _ in design.columns])
    effects = np.linalg.solve(x.T @ x + penalty, x.T @ growth.g)
    expected = [
        (*key, int(n), math.exp(e))
        for key, n, e in zip(design.columns, x.sum(axis=0), effects, strict=True)
    ]
    assert_same_rows(
        collect_tuples(models.stock_and_year_effects(spark, data_dir)), expected
    )


def test_sector_factors_are_the_leading_eigenvectors(spark, data_dir):
    returns = connect_duckdb(data_dir).sql(f"""
        SELECT date, sector, avg(log_return) AS mean FROM {sql.daily_closes_with_previous("ticker, sector", "sector <> ''")}
        WHERE date - previous_date <= 7 AND abs(log_return) <= 0.3 GROUP BY ALL""")
    pivoted = (
        returns.df().pivot(index="date", columns="sector", values="mean").fillna(0)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(pivoted.cov())
    expected = []
    for component in (1, 2, 3):
        loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        variance_ratio = eigenvalues[-component] / eigenvalues.sum()
        expected += [
            (component, *entry, variance_ratio)
            for entry in zip(pivoted.columns, loadings, strict=True)
        ]
    assert_same_rows(
        collect_tuples(models.sector_return_factors(spark, data_dir)), expected
    )


def test_single_sector_yields_one_factor_with_unit_loading(spark):
    rows = [
        make_quote("A", f"2010-01-0{day}", close)
        for day, close in enumerate([10.0, 11.0, 10.5], 1)
    ]
    assert collect_tuples(factors.sector_return_factors(create_df(spark, rows))) == [
        (1, "TECH", 1.0, 1.0)
    ]
    assert collect_tuples(
        factors.sector_return_factors(create_df(spark, rows[:2]))
    ) == [(1, "TECH", 1.0, None)]


def test_direction_model_minimises_its_loss(spark, data_dir):
    samples = connect_duckdb(data_dir).sql(f"""
        WITH g AS ({GROWTH_SQL})
        SELECT a.ticker, a.year + 2 AS year, a.g AS older, b.g AS newer, (c.g > 0)::DOUBLE AS outcome
        FROM g a JOIN g b ON b.ticker = a.ticker AND b.year = a.year + 1
        LEFT JOIN g c ON c.ticker = a.ticker AND c.year = a.year + 2""")
    predictions = models.predict_year_direction(spark, data_dir).toPandas()
    merged = samples.df().merge(predictions, how="outer", validate="1:1")
    np.testing.assert_array_equal(merged.rose.astype(float), merged.outcome)

    x = np.column_stack([np.ones(len(merged)), merged.older, merged.newer])
    logit = np.log(merged.probability / (1 - merged.probability))
    weights = np.linalg.lstsq(x, logit)[0]
    np.testing.assert_allclose(x @ weights, logit, atol=1e-9)
    train_mask = (merged.year < 2015) & merged.outcome.notna()
    gradient = x[train_mask].T @ (merged.probability - merged.outcome)[
        train_mask
    ] + weights * [0, 1, 1]
    np.testing.assert_allclose(gradient, 0, atol=1e-7)


def test_fits_without_unique_solution_return_none(spark):
    rows = [(n / 10, n / 5, 0.1, float(n % 3), True) for n in range(9)]
    df = create_small_dataframe(
        spark, rows, "x double, twice double, same double, y double, up boolean"
    )
    assert forecasts.fit_least_squares(df, ["x", "twice"], "y") is None
    assert forecasts.fit_least_squares(df, ["x", "same"], "y") is None
    assert forecasts.fit_least_squares(df.limit(1), ["x"], "y") is None
    assert forecasts.fit_logistic(df, ["x"], "up") is None


def test_logistic_fit_converges_on_separable_rows_with_an_outlier(spark):
    rows = [(-3.0, False)] * 200 + [(0.5, True), (600.0, True)]
    weights = forecasts.fit_logistic(
        create_small_dataframe(spark, rows, "x double, up boolean"), ["x"], "up"
    )
    x, labels = np.array(rows).T
    errors = 1 / (1 + np.exp(-weights[0] - weights[1] * x)) - labels
    np.testing.assert_allclose([errors.sum(), errors @ x + weights[1]], 0, atol=1e-7)


def test_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    windows = trends_sql.windows(change=sql.change(sql.FIRST_CLOSE, sql.LAST_CLOSE))
    clusters = models.cluster_trends(spark, data_dir)
    merged = (
        connect_duckdb(data_dir)
        .sql(f"FROM {windows}")
        .df()
        .merge(clusters.toPandas(), how="outer", validate="1:1")
    )
    points = merged.filter(like="change_").clip(-100, 100)
    centroids = points.groupby(merged.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(
        merged.distance, distances[merged.index, merged.cluster], atol=1e-9
    )
    assert (merged.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (merged.distance**2).sum() <= (
        (points - points.mean()) ** 2
    ).to_numpy().sum() / 2
    shuffled = read_table(spark, data_dir, "quotes").repartition(5, "volume")
    assert_same_rows(
        collect_tuples(clustering.cluster_trends(shuffled)), collect_tuples(clusters)
    )


@pytest.mark.parametrize("seed_passes", [0, 2])
def test_rare_trends_form_separate_clusters_even_if_missed_by_initialisation(
    spark, monkeypatch, seed_passes
):
    monkeypatch.setattr(clustering, "_SEED_PASSES", seed_passes)
    changes = [0.1] * 40 + [50.0, -50.0]
    constant_trends = (dict.fromkeys((2000, 2001, 2002), change) for change in changes)
    rows = [
        row
        for i, trend in enumerate(constant_trends)
        for row in make_yearly_quotes(f"T{i}", trend)
    ]
    clusters = clustering.cluster_trends(create_df(spark, rows)).toPandas()
    assert sorted(clusters.cluster.unique()) == [0, 1, 2]
    assert clusters.distance.max() < 1e-9


def test_cluster_assignment_uses_full_data_centroids_rather_than_seeds(
    spark, monkeypatch
):
    monkeypatch.setattr(
        clustering, "_seed_centres", lambda *_: np.array([[20.0] * 3, [90.0] * 3])
    )
    constant_trends = (
        dict.fromkeys((2000, 2001, 2002), change)
        for change in [50.0] + [0.0] * 40 + [90.0] * 40
    )
    rows = [
        row
        for i, trend in enumerate(constant_trends)
        for row in make_yearly_quotes(f"T{i}", trend)
    ]
    assert (
        clustering.cluster_trends(create_df(spark, rows), clusters=2)
        .where("ticker = 'T0'")
        .first()
        .cluster
        == 1
    )


@pytest.mark.parametrize("stocks_per_chunk", [3, intervals.STOCKS_PER_CHUNK])
def test_confidence_intervals_match_reference_bootstrap(
    spark, data_dir, stocks_per_chunk
):
    stocks = connect_duckdb(data_dir).sql(
        f"""
        SELECT sector, industry, year, {sql.FIRST_CLOSE} AS opening, {sql.LAST_CLOSE} AS closing
        FROM {sql.filter_valid_closes()} WHERE close > 0 AND {sql.IS_CLASSIFIED} GROUP BY sector, industry, year, ticker"""
    )
    groups = stocks.df().groupby(["sector", "industry", "year"])
    quotes = read_table(spark, data_dir, "quotes")
    rng = np.random.default_rng(0)
    within_limits = []
    estimates = collect_tuples(
        intervals.industry_change_interval(quotes, stocks_per_chunk=stocks_per_chunk)
    )
    for *key, count, change, lower, upper in estimates:
        first, last = groups.get_group(tuple(key))[["opening", "closing"]].to_numpy().T
        assert (count, change) == (
            len(first),
            pytest.approx((last.sum() / first.sum() - 1) * 100, abs=1e-9),
        )
        assert count > 1 or lower == upper == change
        resample_indices = rng.integers(count, size=(5000, count))
        changes = (
            last[resample_indices].sum(axis=1) / first[resample_indices].sum(axis=1) - 1
        ) * 100
        limits = (
            np.quantile(changes, [0.01, 0.12, 0.88, 0.99], method="inverted_cdf")
            + np.array([-1, 1, -1, 1]) * 1e-9
        )
        within_limits.append(
            limits[0] <= lower <= limits[1] and limits[2] <= upper <= limits[3]
        )
    assert len(estimates) == groups.ngroups
    assert np.mean(within_limits) >= 0.98
    recomputed = intervals.industry_change_interval(
        quotes.repartition(5, "volume"), stocks_per_chunk=stocks_per_chunk
    )
    assert sorted(collect_tuples(recomputed)) == sorted(estimates)


def test_large_sample_interval_matches_normal_approximation(spark):
    num_stocks = 30_000
    closes_expr = "stack(2, DATE '2010-01-04', 100D, DATE '2010-12-31', id % 2 * 100D + 50) AS (date, close)"
    quotes = spark.range(num_stocks).selectExpr(
        "string(id) ticker", "'S' sector", "'I' industry", "1 volume", closes_expr
    )
    (row,) = intervals.industry_change_interval(quotes).collect()
    half_width = 1.645 * 50 / math.sqrt(num_stocks)
    assert (row.stocks, row.industry_change) == (num_stocks, 0.0)
    assert (-row.lower_bound, row.upper_bound) == pytest.approx(
        (half_width, half_width), rel=0.25
    )


def test_sector_predictions_beat_majority_class_baseline_on_test_set(
    spark, large_sample_dir
):
    predictions = models.predict_sector(spark, large_sample_dir).toPandas()
    train = predictions[predictions.role == "train"]
    test = predictions[predictions.role == "test"]
    assert set(predictions.predicted_sector) <= set(train.known_sector)
    baseline = (test.known_sector == train.known_sector.mode()[0]).mean()
    assert (test.known_sector == test.predicted_sector).mean() > baseline + 0.15


def test_sector_predictions_depend_only_on_company_name(spark):
    companies = [
        ("B1", "North Bank", "MONEY"),
        ("B2", "South Bank", "MONEY"),
        ("C1", "Straße Oil", "FUEL"),
        ("A1", "STRASSE OIL", "HELD OUT"),
        ("A2", None, ""),
        ("C2", "", None),
    ]
    df = create_df(
        spark,
        [{"ticker": t, "name": n, "sector": s} for t, n, s in companies],
        schemas.COMPANIES,
    )
    assert sorted(collect_tuples(sectors.predict_sector(df))) == [
        ("A1", "test", "HELD OUT", "FUEL"),
        ("A2", "unlabelled", None, "MONEY"),
        ("B1", "train", "MONEY", "MONEY"),
        ("B2", "train", "MONEY", "MONEY"),
        ("C1", "train", "FUEL", "FUEL"),
        ("C2", "unlabelled", None, "MONEY"),
    ]
    assert {
        row.predicted_sector
        for row in sectors.predict_sector(df.where("ticker < 'B'")).collect()
    } == {None}


def test_injected_anomalies_are_detected_relative_to_volatility(spark):
    rng, rows = random.Random(2), {}
    for sector, volatility in (("CALM", 0.004), ("WILD", 0.06)):
        for i in range(4):
            close = 50.0
            for day_offset in range(250):
                open_price = close
                close = close * math.exp(rng.gauss(0, volatility))
                low = min(open_price, close) * (1 - rng.random() * volatility)
                high = max(open_price, close) * (1 + rng.random() * volatility)
                ticker = f"{sector}{i}"
                date = parse_date("2010-01-01") + datetime.timedelta(day_offset)
                volume = rng.randrange(1000, 3000)
                values = {
                    "open": open_price,
                    "low": low,
                    "high": high,
                    "volume": volume,
                    "sector": sector,
                }
                rows[ticker, day_offset] = make_quote(ticker, date, close, **values)
    price_columns = ("open", "close", "low", "high")
    # Every injected anomaly still passes the rule-based checks. The last is within a volatile stock's normal daily range.
    injected = {
        ("CALM0", 40): (price_columns, 10),
        ("CALM1", 90): (["volume"], 10_000),
        ("CALM2", 9): (["high"], 1.1),
    }
    for key, (columns, factor) in (injected | {("WILD2", 9): (["high"], 1.1)}).items():
        rows[key] |= {column: rows[key][column] * factor for column in columns}

    flagged = anomalies.quote_anomaly_scores(
        create_df(spark, list(rows.values()))
    ).where("anomalous")
    signals = ("close_level", "volume_level", "above_body")
    expected = [
        (key[0], rows[key]["date"], signal)
        for key, signal in zip(injected, signals, strict=True)
    ]
    assert (
        sorted(collect_tuples(flagged.select("ticker", "date", "signal"))) == expected
    )


def test_outlier_venue_does_not_cause_false_positives_for_other_venues(spark):
    closes = [1000.0] + [10 + venue / 1000 for venue in range(199)]
    rows = [
        make_quote("HOT", f"2010-01-{day:02d}", close)
        for day in range(1, 11)
        for close in closes
    ]
    flagged = anomalies.quote_anomaly_scores(create_df(spark, rows)).where("anomalous")
    assert collect_tuples(flagged.select("close")) == [(1000.0,)] * 10
    assert all(row.score < float("inf") for row in flagged.collect())


def test_every_quote_gets_a_score(spark, data_dir):
    scored = models.quote_anomaly_scores(spark, data_dir)
    quotes = read_table(spark, data_dir, "quotes")
    input_columns = ["ticker", "date", "volume"]
    assert Counter(collect_tuples(scored.select(input_columns))) == Counter(
        collect_tuples(quotes.select(input_columns))
    )
    is_scored = (col("score") >= 0) & isnotnull("signal")
    assert scored.where(is_scored).count() == quotes.count()
    assert scored.where("close <= 0 AND NOT anomalous").isEmpty()
