"""Helpers for building small inputs and comparing results."""

import datetime
import math
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from quotemill import schemas
from quotemill.storage import folders

parse_date = datetime.date.fromisoformat


def make_quote(ticker, date, close, **overrides) -> dict:
    """Build a quote row, using defaults for unspecified fields."""
    price_defaults = {"open": close, "low": close, "high": close, "volume": 100}
    company_defaults = {
        "exchange": "NYSE",
        "name": f"{ticker} Inc.",
        "sector": "TECH",
        "industry": "CHIPS",
    }
    date = parse_date(date) if isinstance(date, str) else date
    return (
        {"ticker": ticker, "date": date, "close": close}
        | price_defaults
        | company_defaults
        | overrides
    )


def make_daily_quotes(ticker: str, closes, start: str = "2010-01-01") -> list[dict]:
    """Build one quote per closing price, on consecutive days."""
    return [
        make_quote(ticker, parse_date(start) + datetime.timedelta(offset), float(close))
        for offset, close in enumerate(closes)
    ]


def make_yearly_quotes(
    ticker: str, changes: dict[int, float], **overrides
) -> list[dict]:
    """Build three quotes per year, with the close moving from 100 to 100 plus that year's change."""
    return [
        make_quote(ticker, f"{year}-{month:02d}-15", close, **overrides)
        for year, change in changes.items()
        for month, close in ((1, 100.0), (6, 90.0), (12, 100.0 + change))
    ]


def create_arrow_table(rows: list[dict], schema=schemas.QUOTES) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark, rows: list[dict], schema=schemas.QUOTES) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_output_lines(output_dir) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_before_publishing(pattern: str):
    """Simulate a job failure between staging and publishing an output whose path matches `pattern`."""
    original_publishing = folders.publishing

    @contextmanager
    def fail_before_publishing(spark, path, replace=False):
        with original_publishing(spark, path, replace) as staging_path:
            yield staging_path
            if re.search(pattern, path):
                raise InterruptedError(path)

    with mock.patch.object(folders, "publishing", fail_before_publishing):
        yield


def load(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` loaded under their own names."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.from_arrow(load(data_dir, name)).create(name)
    return connection


def _sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7e}"))
    if isinstance(value, dict | list | tuple):
        return (
            1,
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, dict) else value)
            ],
        )
    return (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_match(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    assert_same_rows(collect_tuples(df), list(expected))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that a DataFrame matches the columns, types and rows of a DuckDB query; return the row count."""
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    expected_types = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    assert df.dtypes == expected_types, f"{df.dtypes} != {expected_types}"
    assert_same_rows(df.toArrow().to_pylist(), expected.to_pylist())
    return expected.num_rows
