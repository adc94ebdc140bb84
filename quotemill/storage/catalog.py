"""Helpers for catalog tables and temporary views."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.storage import folders
from quotemill.storage.exports import write_parquet
from quotemill.storage.scratch import unique_name


def materialize_table(df: DataFrame, table: str, location: str) -> DataFrame:
    """Save a DataFrame as an external Parquet table, replacing any existing version, and return the table."""
    spark = df.sparkSession
    written_df = write_parquet(df, location, replace=True)
    drop_table(spark, table)
    return spark.catalog.createTable(
        table, folders.qualify_path(spark, location), "parquet", written_df.schema
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog if it exists, leaving its data files in place.

    Raise `ValueError` for managed tables: this library does not create them, and dropping one deletes its data.
    """
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} is not an external table and will not be dropped")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": table})


@contextmanager
def passing_table(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. DataFrames read from it remain usable."""
    name = unique_name(label)
    try:
        yield name
    finally:
        drop_table(spark, name)


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the storage location of a table."""
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table}
    ).collect()
    locations = [value for label, value, _ in metadata_rows if label == "Location"]
    if not locations:
        raise ValueError(f"{table} is not a table of files")
    return locations[-1]


def write_with_table_layout(df: DataFrame, table: str, path: str) -> None:
    """Write a DataFrame to a new directory using the format, column order, options and partitioning of `table`."""
    spark = df.sparkSession
    folders.create(spark, path)
    location = (
        folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with passing_table(spark, "staged") as staging_table:
        spark.sql(
            f"CREATE TABLE {staging_table} LIKE IDENTIFIER(:name) LOCATION '{location}'",
            args={"name": table},
        )
        df.select(*spark.table(staging_table).columns).write.insertInto(staging_table)


def refresh_table(spark: SparkSession, table: str) -> None:
    """Refresh table metadata to pick up files and partitions moved into its location."""
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def sql_over_views(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Run SQL with each DataFrame registered as a temporary view under its keyword name during the call.

    The query is resolved before the views are dropped, so the result remains usable. Any existing
    temporary view with the same name is restored afterwards.
    """
    with ExitStack() as cleanup:
        for name, df in views.items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                cleanup.callback(spark.table(name).createTempView, name)
            df.createOrReplaceTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        return spark.sql(sql)
