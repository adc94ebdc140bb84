"""Compare skew-safe primitives with brute-force results, using thresholds low enough for test data to exceed."""

import datetime
import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from quotemill.distributed import (
    batches,
    components,
    copies,
    joins,
    lattice,
    neighbours,
    ordering,
)
from quotemill.operators import correlation, peers, selection, timeseries, trends
from quotemill.plans import timeseries_sql, trends_sql
from quotemill.session import create_small_dataframe
from quotemill.sources.tables import read_table
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_daily_quotes,
    parse_date,
    create_df,
    make_quote,
    settings,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    key = expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id % 50 END")
    df = spark.range(0, 6000, numPartitions=20).select(
        key.alias("key"), (col("id") % 2).alias("value")
    )
    tags = [(7, "hot"), (7, "twice"), (8, "cold"), (None, "null"), (99, "unused")]
    lookup = create_small_dataframe(spark, tags, "key long, tag string")
    joined = joins.join_lookup(df, lookup, ["key"], how, rows_per_slice=100)
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(df.join(lookup, ["key"], how))
    )


def test_join_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=40).select((col("id") * 0).alias("key"))
    joined = joins.join_lookup(
        df, spark.range(9).toDF("key"), ["key"], rows_per_slice=100
    )
    assert max_partition_size(joined) < 8000 / 3


@pytest.mark.parametrize(("keys", "broadcast"), [(10, True), (50_000, False)])
def test_aggregate_is_broadcast_only_below_size_threshold(
    spark, capsys, keys, broadcast
):
    df = spark.range(100_000).select((col("id") % keys).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joins.join_lookup(df, df.groupBy("key").count(), ["key"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_duplicates_are_numbered_across_partitions(spark):
    df = create_small_dataframe(
        spark,
        [("hot", None)] * 4001 + [("pair", 1)] * 2 + [(None, None)],
        "key string, value int",
    )
    numbered = copies.number_duplicates(df, copies_per_slice=100)
    expected = [
        *(("hot", None, index) for index in range(4001)),
        ("pair", 1, 0),
        ("pair", 1, 1),
        (None, None, 0),
    ]
    assert_same_rows(collect_tuples(numbered), expected)
    assert max_partition_size(numbered) < 4001 / 3


def test_number_duplicates_bounds_partition_size_as_input_grows(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(copies, "BYTES_PER_TASK", 48_000)
    for row_count in (40_000, 120_000):
        numbered = copies.number_duplicates(
            spark.range(0, row_count, 1, 1).select(expr("id div 2").alias("key"))
        )
        assert sorted(collect_tuples(numbered)) == [
            divmod(i, 2) for i in range(row_count)
        ]
        assert max_partition_size(numbered) < 3_000
    numbered.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_positions_are_consecutive_across_partitions(spark):
    numbered = ordering.with_position(spark.range(0, 1000, numPartitions=5), desc("id"))
    assert collect_tuples(numbered) == [
        (1000 - position, position) for position in range(1, 1001)
    ]
    assert max_partition_size(numbered) < 1000 / 3


def test_single_group_of_equal_values_is_split_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=5).selectExpr(
        "id * 0 AS g", "id * 0 AS v", "id"
    )
    assert (
        max_partition_size(ordering.sort_within_groups(df, ["g"], "v", "id")) < 1000 / 3
    )


@pytest.fixture
def grouped_values():
    rng = random.Random(3)
    samplers = [
        lambda: None,
        lambda: 0.0,
        lambda: 2.5,
        lambda: rng.gauss(0, 50),
        lambda: 1 + rng.random() * 1e-9,
    ]
    rows = [
        (size, i, rng.choice(samplers)())
        for size in (*range(1, 30), 500, 501)
        for i in range(size)
    ]
    return [*rows, (-1, 0, None), (-2, 0, -3.0), (-2, 1, 900.0)]


def test_exact_median(spark, grouped_values):
    df = create_small_dataframe(spark, grouped_values, "g int, n int, v double")
    medians = ordering.exact_median(
        ordering.sort_within_groups(df, ["g"], "v", "n"), ["g"], "v"
    )
    values = {
        g: [v for other, _, v in grouped_values if other == g and v is not None]
        for g, _, _ in grouped_values
    }
    assert_same_rows(
        collect_tuples(medians),
        [
            (g, statistics.median(non_null))
            for g, non_null in values.items()
            if non_null
        ],
    )


def test_ranks_and_totals(spark, grouped_values):
    df = create_small_dataframe(spark, grouped_values, "g int, n int, v double")
    totals = count("*").alias("group_rows"), F.sum("n").alias("group_n")
    ranked = ordering.with_rank(
        ordering.sort_within_groups(df, ["g"], "v", "n"), ["g"], "v", *totals
    )
    expected = []
    for g, n, v in grouped_values:
        group = [row for row in grouped_values if row[0] == g]
        rank = (
            None
            if v is None
            else 1 + sum(other is not None and other > v for _, _, other in group)
        )
        expected.append((g, n, rank, len(group), sum(row[1] for row in group)))
    assert_same_rows(
        collect_tuples(ranked.select("g", "n", "rank", "group_rows", "group_n")),
        expected,
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((399, leaf) for leaf in range(200, 399)),
    ]
    edges += [tuple(rng.sample(range(400, 700), 2)) for _ in range(160)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    expected = [(node, min(component)) for node, component in component_by_node.items()]
    assert_same_rows(
        collect_tuples(components.connected_components(edges_df)), expected
    )


def assert_exact_neighbours(actual: list[tuple], points: list[tuple], k: int) -> None:
    vectors = {
        (space, point_id): np.array(vector) for space, point_id, *vector in points
    }
    expected = []
    for (space, point_id), vector in vectors.items():
        candidates = np.reshape(
            [v for key, v in vectors.items() if key[0] == space and key[1] != point_id],
            (-1, len(vector)),
        )
        nearest = np.sort(np.linalg.norm(candidates - vector, axis=1))[:k]
        expected += [
            (space, point_id, rank, float(distance))
            for rank, distance in enumerate(nearest, 1)
        ]
    assert_same_rows(
        [
            (space, point_id, rank, distance)
            for space, point_id, rank, _, distance in actual
        ],
        expected,
    )
    for space, point_id, _, neighbour, distance in actual:
        assert neighbour != point_id
        assert distance == pytest.approx(
            np.linalg.norm(vectors[space, point_id] - vectors[space, neighbour])
        )
    assert len(
        {(space, point_id, neighbour) for space, point_id, _, neighbour, _ in actual}
    ) == len(actual)
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row[0], row[1], row[4], row[3])
    )


@pytest.mark.parametrize("points_per_cell", [60, neighbours.POINTS_PER_CELL])
def test_nearest_neighbours(spark, points_per_cell):
    rng = np.random.default_rng(1)
    scattered = rng.standard_cauchy((700, 3))
    clustered = rng.normal(5, 1e-6, (200, 3))
    vectors = np.vstack([scattered, clustered, np.zeros((400, 3)), np.ones((2, 3))])
    points = [(1, f"P{i}", *vector) for i, vector in enumerate(vectors.tolist())]
    points += [
        (2, "ALONE", 0.0, 0.0, 0.0),
        (3, "A", 0.0, 0.0, 0.0),
        (3, "B", 3.0, 4.0, 0.0),
    ]
    df = create_small_dataframe(
        spark, points, "space int, id string, x double, y double, z double"
    )
    actual = neighbours.find_nearest_neighbours(df, ["x", "y", "z"], 3, points_per_cell)
    assert_exact_neighbours(collect_tuples(actual), points, 3)


@pytest.mark.parametrize("points_per_cell", [5, 1000])
def test_neighbour_ties_are_broken_by_id_at_any_cell_size(spark, points_per_cell):
    point_ids = random.Random(0).sample(range(1000), 150)
    points = [
        (0, f"P{point_id}", float(i % 12), float(i // 12 % 12))
        for i, point_id in enumerate(point_ids)
    ]
    expected = []
    for _, point_id, x, y in points:
        candidates = sorted(
            (((x - a) ** 2 + (y - b) ** 2) ** 0.5, other)
            for _, other, a, b in points
            if other != point_id
        )
        expected += [
            (0, point_id, rank, other, distance)
            for rank, (distance, other) in enumerate(candidates[:3], 1)
        ]
    df = create_small_dataframe(
        spark, points, "space int, id string, x double, y double"
    )
    assert_same_rows(
        collect_tuples(
            neighbours.find_nearest_neighbours(df, ["x", "y"], 3, points_per_cell)
        ),
        expected,
    )


@pytest.mark.parametrize("reach", [0, 3, 10])
def test_neighbourhood_stats_in_dense_and_sparse_regions_across_tile_corners(
    spark, reach
):
    rng = np.random.default_rng(4)
    samples = [
        rng.integers(-8, 8, (1500, 3)),
        rng.integers(20, 140, (900, 3)),
        [[10**15, 0, 0], [10**15 + 3, 1, 0]],
    ]
    vectors = np.unique(np.vstack(samples), axis=0)
    spaces = rng.integers(2, size=len(vectors))
    weights = rng.integers(1, 5, len(vectors))
    labels = np.char.add("L", rng.permutation(len(vectors)).astype(str))

    points, expected = [], []
    for space, vector, weight, label in zip(
        spaces.tolist(), vectors, weights.tolist(), labels.tolist(), strict=True
    ):
        distances = np.abs(vectors - vector).max(axis=1)
        within_radius = (distances <= reach) & (spaces == space)
        candidates = sorted(
            zip(
                distances[within_radius].tolist(),
                labels[within_radius].tolist(),
                strict=True,
            )
        )[1:]
        points.append((space, *map(float, vector), weight, label))
        expected.append(
            (
                *points[-1],
                int(weights[within_radius].sum()),
                *(candidates[0] if candidates else (None, None)),
            )
        )
    df = create_small_dataframe(
        spark,
        points,
        "space int, x double, y double, z double, weight long, label string",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert sorted(
            collect_tuples(
                lattice.with_neighbourhood_stats(df, "space", ["x", "y", "z"], reach)
            )
        ) == sorted(expected)


def test_rebatch_splits_at_group_boundaries():
    input_batches = [
        pa.record_batch({"key": pa.array(list(keys), pa.string())})
        for keys in ("aab", "bb", "", "cc", "cde")
    ]
    rebatched = list(batches.rebatch_by_group(iter(input_batches), "key"))
    assert ["".join(batch["key"].to_pylist()) for batch, _ in rebatched] == [
        "aa",
        "bbb",
        "cccd",
        "e",
    ]
    assert rebatched[2][1].tolist() == [0, 0, 0, 1]


def test_similar_stocks(spark, awkward_dir):
    quotes = read_table(spark, awkward_dir, "quotes")
    windows = collect_tuples(
        trends.build_trend_windows(quotes, trends.TrendRule(length=5, digits=None))
    )
    actual = [
        (year, ticker, *rest)
        for ticker, year, *rest in collect_tuples(peers.find_similar_stocks(quotes))
    ]
    assert actual
    assert_exact_neighbours(
        actual, [(year, ticker, *changes) for ticker, year, *changes in windows], 3
    )


def test_correlations_do_not_depend_on_the_block_size(spark, sample_dir):
    pairs = correlation.find_correlated_pairs(
        read_table(spark, sample_dir, "quotes"), stocks_per_block=3
    )
    assert assert_matches_sql(pairs, trends_sql.CORRELATED_PAIRS, sample_dir) > 0


def test_blocks_with_disjoint_dates_or_different_frequencies_are_not_paired(spark):
    schedules = [("1990-01-01", 1), ("2010-01-01", 1), ("2010-01-01", 7)] * 4
    rows = [
        make_quote(
            f"T{i}",
            parse_date(start) + datetime.timedelta(step * interval_days),
            10.0 + step % 3,
        )
        for i, (start, interval_days) in enumerate(schedules)
        for step in range(31)
    ]
    blocks = correlation.assign_blocks(
        correlation.build_return_series(create_df(spark, rows), 30), stocks_per_block=4
    )
    assert sorted(
        collect_tuples(
            correlation.find_block_pairs(blocks, 30).select("block", "partner")
        )
    ) == [(0, 0), (1, 1), (2, 2)]
    assert (
        correlation.find_correlated_pairs(
            create_df(spark, rows), stocks_per_block=4
        ).count()
        == 3 * 6
    )


def make_correlated_quotes(num_stocks: int) -> list[dict]:
    """Generate daily quote series of varying length for one industry, with every tenth stock correlated."""
    rng = np.random.default_rng(4)
    log_returns = rng.normal(0, 0.02, (10, 60))[
        np.arange(num_stocks) % 10
    ] + rng.normal(0, 0.008, (num_stocks, 60))
    closes = np.exp(log_returns.cumsum(axis=1))
    return [
        row
        for i in range(num_stocks)
        for row in make_daily_quotes(f"T{i}", closes[i, : 35 + i % 25])
    ]


@pytest.mark.parametrize("stocks", [60, 180])
def test_series_replication_is_bounded_as_industry_grows(spark, tmp_path, stocks):
    rows = make_correlated_quotes(stocks)
    blocks = correlation.assign_blocks(
        correlation.build_return_series(create_df(spark, rows), 30), stocks_per_block=2
    )
    assert (
        blocks.join(correlation.find_block_pairs(blocks, 30), "block").count()
        <= 16 * stocks
    )
    pairs = correlation.find_correlated_pairs(
        create_df(spark, rows), stocks_per_block=2
    )
    data_dir = awkward_data.write_tables(tmp_path, {"quotes": rows})
    assert assert_matches_sql(pairs, trends_sql.CORRELATED_PAIRS, data_dir) > stocks


def test_block_size_is_capped_at_max_block_weight(spark, monkeypatch):
    monkeypatch.setattr(correlation, "_MAX_BLOCK_WEIGHT", 400)
    blocks = correlation.assign_blocks(
        correlation.build_return_series(
            create_df(spark, make_correlated_quotes(180)), 30
        ),
        2,
    )
    sizes = collect_tuples(
        blocks.groupBy("block").agg(count("*"), F.sum(F.size("returns")))
    )
    assert sum(num_stocks for _, num_stocks, _ in sizes) == 180
    assert max(num_returns for _, _, num_returns in sizes) <= 400


def test_running_totals_continue_across_partitions(spark):
    totals = ordering.with_running_total(spark.range(1000).repartition(3), "id", "id")
    assert sorted(collect_tuples(totals)) == [
        (i, i * (i + 1) // 2) for i in range(1000)
    ]


def test_constant_returns_produce_no_correlated_pairs(spark):
    dates = [f"2010-01-{day:02d}" for day in range(1, 21)]
    rows = [
        make_quote(ticker, date, 1.25**step)
        for ticker in "AB"
        for step, date in enumerate(dates)
    ]
    assert correlation.find_correlated_pairs(
        create_df(spark, rows), min_returns=10
    ).isEmpty()


def test_correlation_when_one_series_has_near_zero_variance_in_overlap(spark, tmp_path):
    rng = np.random.default_rng(6)
    noise = rng.normal(0, 1, 40)
    later_returns = rng.normal(0.01, 0.01, 90)
    returns = {
        "SHORT": noise / 100,
        "HALTED": np.append(np.zeros(40), later_returns),
        "STEADY": np.append(0.2 + noise / 1e6, later_returns[::-1]),
    }
    rows = [
        make_quote(
            ticker, parse_date("2010-01-01") + datetime.timedelta(day_offset), close
        )
        for ticker, log_returns in returns.items()
        for day_offset, close in enumerate(np.exp(np.cumsum(log_returns)).tolist())
    ]
    data_dir = awkward_data.write_tables(tmp_path, {"quotes": rows})
    pairs = correlation.find_correlated_pairs(create_df(spark, rows))
    assert assert_matches_sql(pairs, trends_sql.CORRELATED_PAIRS, data_dir) == 1


def test_series_continue_across_arrow_batches(spark, awkward_dir):
    quotes = read_table(spark, awkward_dir, "quotes")
    expected = []
    for _, series in pd.DataFrame(
        sorted(collect_tuples(selection.get_daily_closes(quotes)))
    ).groupby(0):
        fast_ema = slow_ema = series[2].iloc[0]
        for ticker, date, close in series.itertuples(index=False):
            fast_ema = 2 / 13 * close + 11 / 13 * fast_ema
            slow_ema = 2 / 27 * close + 25 / 27 * slow_ema
            expected.append((ticker, date, close, float(fast_ema), float(slow_ema)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_same_rows(
            collect_tuples(timeseries.compute_smoothed_closes(quotes)), expected
        )
        assert_matches_sql(
            timeseries.compute_rolling_price_stats(quotes),
            timeseries_sql.ROLLING_PRICE_STATS,
            awkward_dir,
        )
