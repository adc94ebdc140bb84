"""Incrementally load quote files into a catalog table, appending each file exactly once.

Each load first commits its rows and file manifest together to the hidden `_loads` directory under the table
location. Its data files are then moved into the table. A load that fails before the commit leaves nothing
behind, and one that fails after it is completed by the next run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    substring_index,
    when,
)

from quotemill import schemas
from quotemill.functions import measures
from quotemill.session import create_small_dataframe
from quotemill.sources import delimited
from quotemill.sources.datasets import text_layout
from quotemill.sources.formats import FormatError
from quotemill.sources.lines import delivered_files, read_lines
from quotemill.storage import catalog, folders, scratch

_QUOTES_WITH_FILE_NAME_SCHEMA = schemas.build_schema(*schemas.QUOTES.names, "file_name")
_FILE_SCHEMA = "source string, file_name string"
_LOADED_FILE_SCHEMA = (
    f"{_FILE_SCHEMA}, loaded_rows long, tickers long, first_date date, last_date date"
)
_LOAD_PREFIX = "load-"


class _TableLoader:
    """Loads files into an existing table, using the location and layout from the catalog."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        self.columns = {
            field.name.lower(): field.dataType for field in spark.table(table).schema
        }
        supported_schemas = (
            {field.name: field.dataType for field in schema}
            for schema in (schemas.QUOTES, _QUOTES_WITH_FILE_NAME_SCHEMA)
        )
        if self.columns not in supported_schemas:
            raise FormatError(
                f"{table} does not have the columns {schemas.QUOTES.simpleString()}"
            )
        self.location = catalog.get_table_location(spark, table)
        self.log = folders.join(self.location, "_loads")

    def _loads(self) -> list[str]:
        return folders.list_names(self.spark, self.log, f"{_LOAD_PREFIX}*")

    def loaded_files(self) -> DataFrame:
        """Return one row per loaded file, with statistics on the rows it added."""
        manifest_paths = [
            folders.join(self.log, load_name, "files") for load_name in self._loads()
        ]
        if not manifest_paths:
            return create_small_dataframe(self.spark, [], _LOADED_FILE_SCHEMA)
        return self.spark.read.schema(_LOADED_FILE_SCHEMA).parquet(*manifest_paths)

    def load(
        self, input_paths: Sequence[str], separator: str, files_per_load: int
    ) -> None:
        """Validate the headers of all inputs, then append the files that have not been loaded yet."""
        layouts = {
            path: text_layout(self.spark, path, "quotes", separator)
            for path in input_paths
        }
        self._move_in_latest()
        for path, layout in layouts.items():
            while True:
                pending_files = delivered_files(self.spark, path).join(
                    self.loaded_files(), "source", "left_anti"
                )
                if files := pending_files.take(files_per_load):
                    self._publish(read_lines(self.spark, path), layout, files)
                    self._move_in_latest()
                if len(files) < files_per_load:
                    break

    def _publish(
        self,
        lines: DataFrame,
        layout: delimited.FileLayout,
        files: list[tuple[str, str]],
    ) -> None:
        batch_lines = lines.select("source", "file_name", "line").filter(
            col("source").isin([path for path, _ in files])
        )
        load_path = folders.join(self.log, f"{_LOAD_PREFIX}{len(self._loads()):09d}")
        with (
            folders.publishing(self.spark, load_path) as staging_path,
            scratch.cached(
                delimited.parse_typed_rows(
                    batch_lines, layout, keep=("source", "file_name")
                )
            ) as rows,
        ):
            catalog.write_with_table_layout(
                rows.select(*self.columns),
                self.table,
                folders.join(staging_path, "rows"),
            )
            file_stats = rows.groupBy("source").agg(
                count("*").alias("loaded_rows"),
                count_distinct("ticker").alias("tickers"),
                *measures.date_span(),
            )
            manifest = (
                create_small_dataframe(self.spark, files, _FILE_SCHEMA)
                .join(file_stats, "source", "left")
                .fillna(0)
            )
            manifest.repartition(1).write.parquet(folders.join(staging_path, "files"))

    def _move_in_latest(self) -> None:
        """Move the latest load's data files into the table. Each earlier load was completed before the next began."""
        for load_name in self._loads()[-1:]:
            folders.move_files(
                self.spark,
                folders.join(self.log, load_name, "rows"),
                self.location,
                prefix=f"{load_name}-",
            )
            catalog.refresh_table(self.spark, self.table)


def load_table(
    spark: SparkSession,
    input_path: str,
    table: str,
    location: str,
    files_per_load: int = 10_000,
    separator: str = ";",
) -> DataFrame:
    """Append new quote files to a table and return statistics for every file loaded so far.

    A missing table is created at `location`, with the quote columns and `file_name`. An existing table keeps its
    location and layout. Files with duplicate names are reported by their full paths.
    """
    if not spark.catalog.tableExists(table):
        folders.create(spark, location)
        spark.catalog.createTable(
            table,
            folders.qualify_path(spark, location),
            "parquet",
            _QUOTES_WITH_FILE_NAME_SCHEMA,
        )
    loader = _TableLoader(spark, table)
    loader.load([input_path], separator, files_per_load)
    same_name_count = count("*").over(Window.partitionBy("file_name"))
    display_name = when(same_name_count > 1, col("source")).otherwise(col("file_name"))
    return loader.loaded_files().withColumn("file_name", display_name).drop("source")


def append_to_table(
    spark: SparkSession,
    table: str,
    input_paths: Sequence[str],
    files_per_load: int = 10_000,
    separator: str = ";",
) -> DataFrame:
    """Append quote files to an existing table and return each ticker's row counts before and after loading.

    The table may have any file format and partitioning. On a schema mismatch, FormatError is raised and
    nothing is written. `rows_before` excludes rows added by any load, including earlier runs.
    """
    _TableLoader(spark, table).load(input_paths, separator, files_per_load)
    is_preexisting = ~substring_index(input_file_name(), "/", -1).startswith(
        _LOAD_PREFIX
    )
    return (
        spark.table(table)
        .withColumn("was_there", is_preexisting)
        .groupBy("ticker")
        .agg(
            count_if("was_there").alias("rows_before"),
            count("*").alias("rows_after"),
            *measures.date_span(),
            F.sum("volume").alias("total_volume"),
        )
    )
