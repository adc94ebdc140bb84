"""Downsample and upsample the quotes dataset, and benchmark how report run times scale with input size."""

import time
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, explode, isnull, lit

from quotemill import schemas
from quotemill.functions.dates import year_of
from quotemill.jobs.reports import REPORTS
from quotemill.operators import sampling
from quotemill.session import run_concurrently, scanning_in, create_small_dataframe
from quotemill.sources import formats
from quotemill.sources.tables import read_parquet, read_with_row_ids
from quotemill.storage import exports, folders, scratch

# This order keeps each stock-year in one task, so reports can sort it cheaply and pre-aggregate before the shuffle.
_ROW_ORDER = ("ticker", "date")
_ROWS_PER_REPORT_TASK = 1_000_000


def read_for_sampling(
    spark: SparkSession, path: str, multi_line: bool = False, by_position: bool = False
) -> DataFrame:
    """Read all quotes from Parquet or CSV with headers, and add the `row_id` required for sampling.

    IDs are derived from row content, so the sample is independent of the file layout. For Parquet, `by_position`
    derives them from file and row position instead, which avoids a shuffle but ties the sample to those files.
    CSV input has one row per line, unless `multi_line` allows line breaks in quoted fields.
    """
    columns = formats.get_parquet_columns(spark, path, schemas.QUOTES)
    if columns is None:
        formats.require_header(spark, path, schemas.QUOTES.names, ";")
        return sampling.with_row_ids(
            exports.read_csv(spark, path, schemas.QUOTES, multi_line=multi_line),
            _ROW_ORDER,
        )
    formats.require_columns(columns, schemas.QUOTES, path)
    if by_position:
        return read_with_row_ids(spark, path, schemas.QUOTES)
    return sampling.with_row_ids(
        read_parquet(spark, path, schemas.QUOTES).select(*schemas.QUOTES.names),
        _ROW_ORDER,
    )


def write_resampled(
    quotes: DataFrame,
    output_paths: Mapping[int, str],
    seed: int = sampling.DEFAULT_SEED,
    uncompressed: bool = False,
) -> DataFrame:
    """Write one sample per percentage and return source and output row counts by year. Requires a `row_id` column."""
    spark = quotes.sparkSession
    row_count = quotes.count()

    def write_sample(percent: int) -> DataFrame:
        dataset = sampling.resample(quotes, percent, seed, row_count)
        exports.write_csv(
            dataset, output_paths[percent], replace=True, gzipped=not uncompressed
        )
        written = exports.read_csv(
            spark, output_paths[percent], schemas.QUOTES, multi_line=True
        )
        return written.select(year_of(), lit(percent).alias("percent"))

    samples = run_concurrently(
        spark, [partial(write_sample, percent) for percent in output_paths]
    )
    tagged_rows = reduce(
        DataFrame.union,
        samples,
        quotes.select(year_of(), lit(None).cast("int").alias("percent")),
    )
    count_map_args = [
        expr
        for percent in output_paths
        for expr in (lit(percent), count_if(col("percent") == percent))
    ]
    yearly_counts = tagged_rows.groupBy("year").agg(
        count_if(isnull("percent")).alias("source_rows"),
        create_map(*count_map_args).alias("drawn"),
    )
    sample_sizes = yearly_counts.select(
        "year", "source_rows", explode("drawn").alias("percent", "drawn_rows")
    )
    return sample_sizes.select("percent", "year", "source_rows", "drawn_rows")


def scaled_datasets(
    spark: SparkSession,
    input_path: str,
    path_50: str,
    path_150: str,
    path_200: str,
    seed: int = sampling.DEFAULT_SEED,
    multi_line: bool = False,
    by_position: bool = False,
    uncompressed: bool = False,
) -> DataFrame:
    """Write the 50%, 150% and 200% versions of a quotes dataset as semicolon-separated text.

    As plain text, the three outputs total about 40 times the size of a Parquet input, so they are gzipped unless
    `uncompressed` is set. The readers support both formats.
    """
    quotes = read_for_sampling(spark, input_path, multi_line, by_position)
    return write_resampled(
        quotes, {50: path_50, 150: path_150, 200: path_200}, seed, uncompressed
    )


def reports_at_input_sizes(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    percents: Sequence[int] = (50, 100, 150, 200),
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Write every report at every input size, and record each run's row counts and `seconds` under `runs`.

    Each sample is first written to scratch storage, so timings include reading the rows but not sampling them.
    Reports run sequentially, because contention for cluster resources would invalidate the timings.
    """
    quotes = read_for_sampling(spark, input_path)
    row_count = quotes.count()

    def materialize_sample(percent: int) -> tuple[DataFrame, int]:
        sample = sampling.resample(quotes, percent, seed, row_count)
        # The full dataset was already materialized when row IDs were assigned.
        dataset = sample if percent == 100 else scratch.stored(sample)
        return dataset, dataset.count()

    # Report tasks read whole row groups, so write the datasets with tasks of the same size.
    with scanning_in(
        spark, row_count * max(percents, default=0) // 100 // _ROWS_PER_REPORT_TASK + 1
    ):
        datasets = run_concurrently(
            spark, [partial(materialize_sample, percent) for percent in percents]
        )
    runs, outputs = [], []
    for percent, (dataset, input_rows) in zip(percents, datasets, strict=True):
        with scanning_in(spark, input_rows // _ROWS_PER_REPORT_TASK + 1):
            for name, report in REPORTS.items():
                start_time = time.perf_counter()
                path = folders.join(output_path, str(percent), name)
                outputs.append(
                    exports.write_parquet(report(dataset), path, replace=True)
                )
                runs.append(
                    (percent, name, time.perf_counter() - start_time, input_rows)
                )

    output_counts = run_concurrently(spark, [output.count for output in outputs])
    rows = [
        (*run, output_count)
        for run, output_count in zip(runs, output_counts, strict=True)
    ]
    run_metrics = create_small_dataframe(
        spark,
        rows,
        "percent int, report string, seconds double, input_rows long, report_rows long",
    )
    return exports.write_parquet(
        run_metrics.coalesce(1), folders.join(output_path, "runs"), replace=True
    )
