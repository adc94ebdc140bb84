"""Text and Parquet exports. Row order is preserved when output files are read in file name order."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    right,
    when,
    year,
)
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from quotemill.functions.parsing import DOUBLED_QUOTES
from quotemill.storage import folders
from quotemill.storage.scratch import materialize

# Preserve leading and trailing whitespace, and write nulls and empty strings as empty fields.
_CSV_OPTIONS = {
    **DOUBLED_QUOTES,
    "encoding": "UTF-8",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}

# Multiline CSV files are not splittable and are each read by a single task, so keep them small.
_ROWS_PER_DATASET_FILE = 2**20
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _format_csv_field(field: StructField, separator: str) -> Column:
    """Format a column as a CSV field. Whitespace-padded values are also quoted because readers strip lines."""
    text = coalesce(col(field.name).cast("string"), lit(""))
    if isinstance(field.dataType, NumericType | DateType):
        return text
    is_padded = (left(text, lit(1)) <= " ") | (right(text, lit(1)) <= " ")
    has_padding_or_comment_prefix = is_padded & (text != "") | text.startswith("#")
    needs_quotes = reduce(
        operator.or_,
        map(text.contains, (separator, '"', "\n", "\r")),
        has_padding_or_comment_prefix,
    )
    quoted = concat(lit('"'), F.replace(text, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted).otherwise(text)


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = ";",
    replace: bool = False,
    gzipped: bool = False,
) -> None:
    """Write delimited text with a header in each file. Values round-trip, except that empty strings become null."""
    spark = df.sparkSession
    header = separator.join(df.columns)
    line = concat_ws(
        separator, *(_format_csv_field(field, separator) for field in df.schema)
    )
    # Row IDs in each partition start at a multiple of 2^33, which is also a multiple of the rows per file.
    # The one-row generator stops Spark from assigning IDs to a local relation before it is split across tasks.
    is_first_row_in_file = monotonically_increasing_id() % _ROWS_PER_DATASET_FILE == 0
    lines = df.select(explode(array(line))).select(
        concat_ws("\n", when(is_first_row_in_file, header), "col")
    )
    with folders.publishing(spark, path, replace) as staging_path:
        writer = lines.write.options(**_FAST_GZIP_OPTIONS) if gzipped else lines.write
        writer.option("maxRecordsPerFile", _ROWS_PER_DATASET_FILE).text(
            staging_path, lineSep="\n"
        )
        # Spark writes a file for the first partition even if it is empty, and that file still needs a header.
        for name in folders.list_names(spark, staging_path, "part-00000-*"):
            if not folders.read_first_bytes(
                spark, file := folders.join(staging_path, name), 1
            ):
                folders.write_text(spark, file, header + "\n")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ";",
    multi_line: bool = False,
) -> DataFrame:
    """Read `write_csv` or `write_tsv` output that has a header. For malformed input, see `sources.delimited`.

    By default each line is a record, so files are splittable and an unbalanced quote affects only its own line.
    With `multi_line`, quoted fields may contain line breaks; use it only on well-formed files of moderate size.
    """
    return spark.read.options(multiLine=multi_line, **_CSV_OPTIONS).csv(
        path, schema, sep=separator, header=True
    )


def _to_single_partition(report: DataFrame) -> DataFrame:
    """Coalesce a report to one partition, materializing it first so that computation and sorting stay parallel."""
    return materialize(report).coalesce(1)


def write_tsv(
    report: DataFrame,
    path: str,
    header: bool = False,
    replace: bool = False,
    single_file: bool = False,
) -> None:
    """Write a report as tab-separated text. `single_file` is intended for human-readable reports."""
    with folders.publishing(report.sparkSession, path, replace) as staging_path:
        output_df = _to_single_partition(report) if single_file else report
        output_df.write.options(**_CSV_OPTIONS).csv(
            staging_path, sep="\t", header=header
        )


def write_report_text(
    report: DataFrame,
    line: Column | str,
    path: str,
    replace: bool = False,
    single_file: bool = False,
    header: str | None = None,
) -> None:
    """Write one formatted line per report row, preceded by an optional `header` line."""
    lines = report.select(line)
    if header:
        lines = (
            report.sparkSession.range(1, numPartitions=1)
            .select(lit(header))
            .union(lines)
        )
    with folders.publishing(report.sparkSession, path, replace) as staging_path:
        (_to_single_partition(lines) if single_file else lines).write.text(staging_path)


def write_parquet(
    df: DataFrame, path: str, replace: bool = False, folder_per: str | None = None
) -> DataFrame:
    """Write Parquet, optionally partitioned by the `folder_per` column, and return the written data."""
    with folders.publishing(df.sparkSession, path, replace) as staging_path:
        df.write.parquet(staging_path, partitionBy=folder_per)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_parquet_by_year(daily: DataFrame, path: str) -> DataFrame:
    """Write daily rows partitioned by year and return the full dataset at `path`.

    Only the year partitions present in `daily` are overwritten.
    Rebalancing writes small years as a single file and splits large years across tasks.
    """
    spark = daily.sparkSession
    folders.recover_swaps(spark, path)
    daily_with_year = daily.withColumn("year", year("date"))
    with folders.staging(spark, folders.join(path, "years")) as staging_path:
        daily_with_year.hint("rebalance", "year").write.parquet(
            staging_path, partitionBy="year"
        )
        for partition_dir in folders.list_names(spark, staging_path, "year=*"):
            folders.swap_in(
                spark,
                folders.join(staging_path, partition_dir),
                folders.join(path, partition_dir),
            )
    return spark.read.schema(daily_with_year.schema).parquet(path)
