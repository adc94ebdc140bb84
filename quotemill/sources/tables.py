"""Parquet table readers. Each table is a `<name>.parquet` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from quotemill import schemas
from quotemill.storage import folders

_MAX_BYTES_PER_BATCH = 256 * 2**30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return folders.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, get_table_path(data_dir, name), schemas.TABLES[name])


def read_with_row_ids(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet and add `row_id`, a hash of each row's relative file path and row index.

    The ID requires no shuffle, distinguishes duplicate rows, and is stable across task retries,
    different file splits and table relocation.
    """
    root_uri = folders.as_uri(spark, path)
    relative_path = substr(col("_metadata.file_path"), lit(len(root_uri) + 1))
    row_id = xxhash64(relative_path, "_metadata.row_index")
    return read_parquet(spark, path, schema).select(
        *schema.names, row_id.alias("row_id")
    )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that limits micro-batch size so that a large backlog is committed incrementally."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if folders.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema."""
    return stream_parquet(spark, get_table_path(data_dir, name), schemas.TABLES[name])
