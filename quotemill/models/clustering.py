"""K-means clustering of trend shapes.

MLlib seeds k-means per partition, so its results depend on partitioning. This module samples initial centres
from all points with k-means|| (Bahmani et al., 2012), using hashes in place of random numbers, so the same rows
give the same clusters under any partitioning. The centres used for assignment are means over the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    sqrt,
    xxhash64,
)

from quotemill.operators.sampling import DEFAULT_SEED
from quotemill.operators.trends import TrendRule, build_trend_windows
from quotemill.storage.scratch import materialize

_CHANGE_LIMIT = 100.0
_SEED_PASSES = 2
_DRAWS_PER_CLUSTER = 4
_SEED_TRIALS = 16
_SEED_STEPS = 10
# Clustering has converged when an iteration reassigns at most this fraction of the points.
_CONVERGENCE_TOLERANCE = 0.02
# Centres are rounded so that floating-point summation order cannot change a cluster assignment.
_CENTRE_DIGITS = 8


def _nearest_candidate(features: list[str], candidates: np.ndarray) -> Column:
    """Return a struct with the squared distance (`square`) to a point's nearest candidate and its `index`."""
    arrays_sql = ", ".join(
        f"array({', '.join(f'{coord!r}D' for coord in row)})"
        for row in candidates.tolist()
    )
    sq_dist_sql = " + ".join(
        f"({col} - c[{index}]) * ({col} - c[{index}])"
        for index, col in enumerate(features)
    )
    return expr(
        f"array_min(transform(array({arrays_sql}), (c, i) -> named_struct('square', {sq_dist_sql}, 'index', i)))"
    )


def _sample_candidate_centres(
    points: DataFrame, features: list[str], clusters: int, seed: int
) -> np.ndarray:
    """Sample a few dozen candidates, weighting points in each pass by squared distance to the nearest candidate."""

    def uniform_hash(step: int) -> Column:
        return xxhash64("ticker", "start_year", lit(seed), lit(step)) / 2.0**64 + 0.5

    candidates = np.array(points.orderBy(uniform_hash(-1)).select(*features).take(1))
    for step in range(_SEED_PASSES):
        sq_dist = _nearest_candidate(features, candidates)["square"]
        # Sum as decimals so the result does not depend on summation order.
        (cost,) = points.select(
            F.sum(sq_dist.cast("decimal(28,12)")).cast("double")
        ).first()
        sampled = (
            points.filter(
                uniform_hash(step) * cost < sq_dist * clusters * _DRAWS_PER_CLUSTER
            )
            .select(*features)
            .distinct()
        )
        candidates = np.unique(
            [*candidates, *(sampled.collect() if cost else [])], axis=0
        )
    return candidates


def _seed_centres(
    points: DataFrame, features: list[str], clusters: int, seed: int
) -> np.ndarray:
    """Aggregate points by nearest candidate, then cluster the weighted means on the driver with k-means++."""
    by_candidate = points.groupBy(
        _nearest_candidate(
            features, _sample_candidate_centres(points, features, clusters, seed)
        )["index"]
    )
    stats = np.array(
        sorted(by_candidate.agg(count("*"), *map(avg, features)).collect())
    )
    weights = stats[:, 1]
    means = stats[:, 2:].round(_CENTRE_DIGITS)
    rng = np.random.default_rng(seed)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(means - centres[:, None]).sum(axis=2)

    def run_trial() -> np.ndarray:
        centres = rng.choice(means, 1, p=weights / weights.sum())
        while (
            len(centres) < clusters
            and (costs := weights * sq_distances(centres).min(axis=0)).any()
        ):
            centres = np.vstack([centres, rng.choice(means, p=costs / costs.sum())])
        for _ in range(_SEED_STEPS):
            labels = sq_distances(centres).argmin(axis=0)
            centres = np.array(
                [
                    np.average(means, 0, weights * (labels == label))
                    for label in np.unique(labels)
                ]
            )
        return centres

    best = min(
        (run_trial() for _ in range(_SEED_TRIALS)),
        key=lambda centres: weights @ sq_distances(centres).min(axis=0),
    )
    return best[np.argsort(best.sum(axis=1))]


def _squared_distances(features: list[str], centres: np.ndarray) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"({col} - {coord!r}D) * ({col} - {coord!r}D)"
            for col, coord in zip(features, centre, strict=True)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centres.tolist()))})")


def _nearest_centre_index(features: list[str], centres: np.ndarray) -> Column:
    sq_distances = _squared_distances(features, centres.round(_CENTRE_DIGITS))
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")


def _compute_cluster_means(
    points: DataFrame, features: list[str], centres: np.ndarray, former: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute the means of the non-empty clusters and the fraction of reassigned points in one pass."""
    labelled = points.withColumns(
        {
            "cluster": _nearest_centre_index(features, centres),
            "former": _nearest_centre_index(features, former),
        }
    )
    aggregated = labelled.groupBy("cluster").agg(
        count("*"), count_if(expr("cluster != former")), *map(avg, features)
    )
    stats = np.array(sorted(aggregated.collect()))
    return stats[:, 3:], stats[:, 2].sum() / stats[:, 1].sum()


def _reseed_empty_clusters(
    points: DataFrame, features: list[str], centres: np.ndarray, clusters: int
) -> np.ndarray:
    """Reseed empty clusters with the points farthest from their nearest centre, while distinct points remain."""
    while len(centres) < clusters:
        distances = points.select(
            sqrt(array_min(_squared_distances(features, centres))).alias("gap"),
            *features,
        )
        max_distance, *farthest = distances.orderBy(desc("gap"), *features).first()
        if max_distance < 10.0 ** (2 - _CENTRE_DIGITS):
            break
        centres = np.vstack([centres, farthest])
    return centres


def _run_lloyd_iterations(
    points: DataFrame, features: list[str], centres: np.ndarray, clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points and return the final assignment centres and their clusters' means.

    The last pass only verifies that no cluster is empty and that few points would be reassigned.
    """
    centres, _ = _compute_cluster_means(points, features, centres, centres)
    means, _ = _compute_cluster_means(points, features, centres, centres)
    while True:
        next_centres = _reseed_empty_clusters(points, features, means, clusters)
        next_means, reassigned_fraction = _compute_cluster_means(
            points, features, next_centres, centres
        )
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE and len(centres) == len(
            means
        ) == len(next_centres):
            return centres, means
        centres, means = next_centres, next_means


def cluster_trends(
    quotes: DataFrame,
    clusters: int = 8,
    seed: int = DEFAULT_SEED,
    rule: TrendRule = TrendRule(digits=None),
) -> DataFrame:
    """Return each stock's trend windows with their `cluster` and `distance` to the cluster mean.

    Cluster IDs are ordered from falling to rising trends.
    """
    features = rule.change_columns
    clipped = {
        col: greatest(least(col, lit(_CHANGE_LIMIT)), lit(-_CHANGE_LIMIT))
        for col in features
    }
    points = materialize(build_trend_windows(quotes, rule).withColumns(clipped))

    centres = means = np.zeros((1, len(features)))
    if not points.isEmpty():
        centres, means = _run_lloyd_iterations(
            points, features, _seed_centres(points, features, clusters, seed), clusters
        )

    distance = sqrt(get(_squared_distances(features, means), F.col("cluster")))
    labelled = points.withColumn("cluster", _nearest_centre_index(features, centres))
    return labelled.select(
        "ticker", "start_year", "cluster", distance.alias("distance")
    )
