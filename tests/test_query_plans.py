"""Tests for physical plan properties that determine whether queries scale to large datasets."""

import re

import pytest
from quotemill.operators import industry, quality, trends, yearly
from quotemill.plans.registry import get_queries_by_name
from quotemill.sources.tables import read_table
from tests.support import assert_same_rows, collect_tuples

QUERIES = get_queries_by_name()
# These queries return summary rows for each input table or column, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "profile_table": 3,
    "profile_columns": 24,
    "profile_alerts": 24,
    "profile_raw_files": 24,
    "approx_column_distincts": 12,
    "reports_at_input_sizes": 12,
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def extract_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input_and_avoids_slow_operators(
    spark, empty_dir, capsys, name
):
    result_df = QUERIES[name](spark, empty_dir)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        extract_plan_nodes(get_query_plan(result_df, capsys))
    )
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    "summarise",
    [yearly.stock_yearly_stats, yearly.ticker_year_summary, industry.industry_stocks],
)
def test_partial_aggregation_precedes_single_shuffle(
    spark, sample_dir, capsys, summarise
):
    plan_nodes = extract_plan_nodes(
        get_query_plan(summarise(read_table(spark, sample_dir, "quotes")), capsys)
    )
    assert plan_nodes.count("Exchange") == 1
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_trend_groups_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        trends.trend_groups(read_table(spark, sample_dir, "quotes")), capsys
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<ticker:string,close:double,date:date>"
    ]
    assert "GreaterThanOrEqual(date,2000-01-01)" in plan


@pytest.mark.parametrize("name", ["downsample", "bootstrap"])
def test_sampling_does_not_shuffle(spark, sample_dir, capsys, name):
    assert "Exchange" not in extract_plan_nodes(
        get_query_plan(QUERIES[name](spark, sample_dir), capsys)
    )


def test_validation_scans_prices_once(spark, sample_dir, capsys):
    result_df = quality.validate_prices(read_table(spark, sample_dir, "prices"))
    result_df.collect()
    assert (
        get_query_plan(result_df, capsys)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


@pytest.mark.parametrize("name", ["trend_families", "validate_prices"])
@pytest.mark.usefixtures("as_if_large")
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    expected_rows = collect_tuples(result_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(collect_tuples(result_df), expected_rows)
