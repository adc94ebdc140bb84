"""Plans for sampling quotes and running all three reports together."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import reports, scaling
from quotemill.operators import sampling
from quotemill.sources.tables import read_table, get_table_path
from quotemill.storage import scratch


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first ten rows of each report."""
    return reports.write_report_previews(
        read_table(spark, data_dir, "quotes"), scratch.new_path(spark, "previews")
    )


def all_reports_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare quotes from the raw files and write all three reports in one restartable run."""
    prices_path = get_table_path(data_dir, "price_lines")
    companies_path = get_table_path(data_dir, "company_lines")
    return reports.all_reports_from_raw(
        spark, prices_path, companies_path, scratch.new_path(spark, "reports")
    )


def downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 50% of the quotes without replacement."""
    return sampling.resample(
        scaling.read_for_sampling(spark, get_table_path(data_dir, "quotes")), percent=50
    )


def bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 150% of the quotes with replacement."""
    return sampling.resample(
        scaling.read_for_sampling(spark, get_table_path(data_dir, "quotes")),
        percent=150,
    )


def scaled_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quotes resampled to 50%, 150% and 200% of their original size."""
    output_paths = (
        scratch.new_path(spark, f"quotes_{percent}") for percent in (50, 150, 200)
    )
    return scaling.scaled_datasets(
        spark, get_table_path(data_dir, "quotes"), *output_paths
    )


def reports_at_input_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark all three reports on 50%, 100%, 150% and 200% of the quotes. The result omits the timings."""
    runs = scaling.reports_at_input_sizes(
        spark, get_table_path(data_dir, "quotes"), scratch.new_path(spark, "study")
    )
    return runs.drop("seconds")
