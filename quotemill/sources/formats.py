"""Detect input formats from file content, since reading with the wrong format can silently drop every row."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quotemill.storage import folders

PARQUET_MAGIC = "PAR1"
_HEAD_BYTES = 1024


class FormatError(ValueError):
    """An input or table does not have the columns that a job needs."""


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line (up to `_HEAD_BYTES`) of the first data file at a path or glob, or `None` if no file exists."""
    file = next(folders.iter_data_files(spark, path), None)
    return (
        file
        and folders.read_first_bytes(spark, file, _HEAD_BYTES)
        .decode(errors="replace")
        .split("\n")[0]
        .strip()
    )


def get_parquet_columns(
    spark: SparkSession, path: str, default_schema: StructType
) -> list[str] | None:
    """Return the column names of the Parquet data at a path, or `None` if it is not Parquet.

    If there are no files yet, fall back to the extension: a `.parquet` path is assumed to have `default_schema`.
    """
    first_line = read_first_line(spark, path)
    if first_line is None:
        return default_schema.names if path.rstrip("/").endswith(".parquet") else None
    return (
        [name.lower() for name in spark.read.parquet(path).columns]
        if first_line.startswith(PARQUET_MAGIC)
        else None
    )


def require_columns(
    actual_columns: list[str], expected_schema: StructType, path: str
) -> None:
    """Raise `FormatError` if an expected column is missing, since Spark would silently fill it with nulls."""
    if missing := [
        name for name in expected_schema.names if name not in actual_columns
    ]:
        raise FormatError(f"{path} lacks the columns {', '.join(missing)}")


def require_header(
    spark: SparkSession, path: str, columns: list[str], separator: str
) -> None:
    """Raise `FormatError` if the header's fields or separator differ. A missing or truncated header is allowed."""
    first_line = read_first_line(spark, path) or ""
    expected_header = separator.join(columns)
    if first_line.startswith(columns[0]) and not expected_header.startswith(first_line):
        raise FormatError(
            f"{path} has the header {first_line!r} and not {expected_header!r}"
        )
