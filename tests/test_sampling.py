"""Tests for exact sample sizes, uniformity and reproducibility."""

import gzip
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, spark_partition_id

from quotemill import schemas
from quotemill.distributed import copies
from quotemill.jobs import scaling
from quotemill.operators import sampling
from quotemill.operators.selection import filter_valid_closes
from quotemill.plans import studies
from quotemill.sources.tables import read_table, get_table_path
from quotemill.storage import exports
from tests import awkward_data
from tests.support import (
    make_daily_quotes,
    create_df,
    make_quote,
    settings,
    collect_tuples,
)


def collect_row_multiset(df) -> Counter:
    return Counter(map(repr, collect_tuples(df)))


def create_row_id_df(spark, row_count):
    return spark.range(row_count).withColumn("row_id", col("id"))


def test_downsample_keeps_half_of_rows_and_samples_duplicates_proportionally(
    spark, awkward_dir
):
    source_counts = collect_row_multiset(read_table(spark, awkward_dir, "quotes"))
    sample_counts = collect_row_multiset(studies.downsample(spark, awkward_dir))
    assert sample_counts.total() == source_counts.total() // 2
    assert sample_counts <= source_counts
    ((most_common_row, duplicate_count),) = source_counts.most_common(1)
    assert abs(sample_counts[most_common_row] - duplicate_count / 2) < 3 * math.sqrt(
        duplicate_count
    )


def test_bootstrap_keeps_rows_unchanged(spark, awkward_dir):
    source_counts = collect_row_multiset(read_table(spark, awkward_dir, "quotes"))
    sample_counts = collect_row_multiset(studies.bootstrap(spark, awkward_dir))
    assert sample_counts.total() == source_counts.total() * 3 // 2
    assert set(sample_counts) < set(source_counts)


def test_bootstrap_draws_are_independent(spark):
    row_count = 200_000
    draw_counts_df = (
        sampling.resample(create_row_id_df(spark, row_count), 150).groupBy("id").count()
    )
    histogram = dict(draw_counts_df.groupBy("count").agg(count("*")).collect())
    histogram[0] = row_count - sum(histogram.values())
    for draw_count in range(7):
        expected = (
            row_count * math.exp(-1.5) * 1.5**draw_count / math.factorial(draw_count)
        )
        assert abs(histogram[draw_count] - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize(
    ("rows", "percent"),
    [(0, 50), (0, 200), (1, 50), (1, 150), (3, 50), (3, 100), (7, 5000)],
)
def test_resample_returns_exact_row_count_for_small_inputs(spark, rows, percent):
    assert (
        sampling.resample(create_row_id_df(spark, rows), percent).count()
        == rows * percent // 100
    )


def test_multi_pass_cutoff_search_matches_direct_sort(spark):
    df = create_row_id_df(spark, 300_000)
    multi_pass_df, direct_sort_df = (
        sampling.downsample(df, 123_457, max_sorted=limit) for limit in (0, 10_000)
    )
    assert collect_tuples(multi_pass_df.agg(count("*"), F.sum("id"))) == [
        (123_457, direct_sort_df.agg(F.sum("id")).first()[0])
    ]


def test_downsample_rejects_sample_larger_than_input(spark):
    with pytest.raises(ValueError, match="too few"):
        sampling.downsample(create_row_id_df(spark, 5), 6)


@pytest.mark.parametrize("draw", [studies.downsample, studies.bootstrap])
def test_sample_is_independent_of_row_order_and_file_layout(
    spark, awkward_dir, tmp_path, draw
):
    reordered_tables = {"quotes": awkward_data.build_tables()["quotes"][::-1]}
    assert collect_row_multiset(
        draw(spark, awkward_data.write_tables(tmp_path, reordered_tables, files=5))
    ) == collect_row_multiset(draw(spark, awkward_dir))


@pytest.mark.parametrize("draw", [studies.downsample, studies.bootstrap])
def test_sample_is_independent_of_task_size(spark, tmp_path, monkeypatch, draw):
    rows = make_daily_quotes("A", range(20_000)) + make_daily_quotes("A", range(1_000))
    data_dir = awkward_data.write_tables(tmp_path, {"quotes": rows})
    baseline_sample = collect_row_multiset(draw(spark, data_dir))
    monkeypatch.setattr(copies, "BYTES_PER_TASK", 50_000)
    small_task_sample_df = draw(spark, data_dir)
    assert len(small_task_sample_df.inputFiles()) > 30
    assert collect_row_multiset(small_task_sample_df) == baseline_sample


@pytest.mark.parametrize("files", [20, 60])
def test_row_id_scan_scales_task_count_and_keeps_task_size_constant(
    spark, tmp_path, monkeypatch, files
):
    data_dir = awkward_data.write_tables(
        tmp_path, {"quotes": make_daily_quotes("A", range(files * 1_000))}, files
    )
    quotes_df = read_table(spark, data_dir, "quotes").withColumn(
        "task", spark_partition_id()
    )
    monkeypatch.setattr(copies, "BYTES_PER_TASK", 50_000)
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        rows_per_task = Counter(
            row.task
            for row in sampling.with_row_ids(quotes_df).select("task").collect()
        )
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "2"
    assert list(rows_per_task.values()) == [1_000] * files


def test_positional_sample_is_independent_of_file_location_and_split_size(
    spark, awkward_dir, tmp_path
):
    def collect_half_sample(data_dir: str, seed: int = 42) -> Counter:
        quotes_df = scaling.read_for_sampling(
            spark, get_table_path(data_dir, "quotes"), by_position=True
        )
        return collect_row_multiset(sampling.resample(quotes_df, 50, seed))

    (tmp_path / "moved é").mkdir()
    relocated_dir = awkward_data.write_tables(
        tmp_path / "moved é", awkward_data.build_tables()
    )
    baseline_sample = collect_half_sample(awkward_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        assert collect_half_sample(relocated_dir) == baseline_sample
    assert collect_half_sample(relocated_dir, seed=1) != baseline_sample


def test_content_based_row_ids_are_unique_and_order_independent(spark):
    rows = [make_quote("A", None, 1.0)] * 50 + [
        make_quote("A", None, None, open=1.0),
        make_quote("A", None, None, low=1.0),
    ]
    original_df, reversed_df = (
        sampling.with_row_ids(create_df(spark, input_rows))
        for input_rows in (rows, rows[::-1])
    )
    assert collect_row_multiset(original_df) == collect_row_multiset(reversed_df)
    assert original_df.select("row_id").distinct().count() == 52


@pytest.mark.parametrize("from_text", [False, True])
def test_scaled_datasets_match_reported_row_counts(
    spark, awkward_dir, tmp_path, from_text
):
    quotes_df = read_table(spark, awkward_dir, "quotes")
    source_path = get_table_path(awkward_dir, "quotes")
    if from_text:
        source_path = str(tmp_path / "source")
        exports.write_csv(quotes_df, source_path)
    output_paths = {percent: str(tmp_path / str(percent)) for percent in (50, 150, 200)}
    summary_rows = scaling.scaled_datasets(
        spark, source_path, *output_paths.values(), multi_line=True
    ).collect()
    source_counts_by_year = dict(quotes_df.groupBy(F.year("date")).count().collect())
    for percent, path in output_paths.items():
        written_df = exports.read_csv(spark, path, schemas.QUOTES, multi_line=True)
        written_counts_by_year = dict(
            written_df.groupBy(F.year("date")).count().collect()
        )
        assert (
            sum(written_counts_by_year.values())
            == sum(source_counts_by_year.values()) * percent // 100
        )
        reported_counts_by_year = {
            row.year: (row.source_rows, row.drawn_rows)
            for row in summary_rows
            if row.percent == percent
        }
        assert reported_counts_by_year == {
            year: (source_count, written_counts_by_year.get(year, 0))
            for year, source_count in source_counts_by_year.items()
        }
        for source_count, sample_count in reported_counts_by_year.values():
            assert (
                abs(sample_count - source_count * percent / 100)
                <= 6 * math.sqrt(source_count * percent / 100) + 3
            )


def test_benchmark_materializes_separate_dataset_per_input_size(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def read_input_files(df):
        return spark.read.parquet(*df.inputFiles())

    monkeypatch.setattr(scaling, "REPORTS", {"rows on disk": read_input_files})
    runs_df = scaling.reports_at_input_sizes(
        spark, get_table_path(awkward_dir, "quotes"), str(tmp_path), (50, 200)
    )
    assert runs_df.filter("report_rows = input_rows").count() == 2


def test_benchmark_input_is_clustered_by_ticker_and_read_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    def get_ticker_file_pairs(df):
        return df.select("ticker", input_file_name()).distinct()

    def get_partition_ids(df):
        return df.select(spark_partition_id()).distinct()

    rows = [
        row
        for ticker_index in range(400)
        for row in make_daily_quotes(f"T{ticker_index}", range(50))
    ]
    quotes_path = get_table_path(
        awkward_data.write_tables(tmp_path, {"quotes": rows}), "quotes"
    )
    monkeypatch.setattr(
        scaling,
        "REPORTS",
        {"pieces": get_ticker_file_pairs, "tasks": get_partition_ids},
    )
    monkeypatch.setattr(scaling, "_ROWS_PER_REPORT_TASK", 500)
    monkeypatch.setattr(copies, "BYTES_PER_TASK", 80_000)
    runs = scaling.reports_at_input_sizes(
        spark, quotes_path, str(tmp_path / "study"), (100, 200)
    ).collect()
    assert max(run.report_rows for run in runs if run.report == "pieces") < 600, runs
    assert min(run.report_rows for run in runs if run.report == "tasks") >= 20, runs
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
