"""Profile raw input files before any cleaning."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import profiling
from quotemill.sources import delimited
from quotemill.sources.lines import read_lines
from quotemill.storage import exports


def profile_raw_files(
    spark: SparkSession,
    prices_path: str,
    companies_path: str,
    quotes_path: str,
    output_path: str,
) -> DataFrame:
    """Profile every column of the three raw datasets as strings and write the result partitioned by `source`."""
    sources = {
        "price_lines": (prices_path, delimited.PRICE_LAYOUT),
        "company_lines": (companies_path, delimited.COMPANY_LAYOUT),
        "quote_lines": (quotes_path, delimited.QUOTE_LAYOUT),
    }
    tables = {
        name: delimited.parse_untyped_rows(read_lines(spark, path), layout)
        for name, (path, layout) in sources.items()
    }
    return exports.write_parquet(
        profiling.profile_text_columns(tables),
        output_path,
        replace=True,
        folder_per="source",
    )
