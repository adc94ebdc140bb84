"""Explicit schemas for the input tables. Only dedicated inference jobs infer schemas."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_COLUMN_TYPES = {
    "ticker": StringType(),
    "open": DoubleType(),
    "close": DoubleType(),
    "adj_close": DoubleType(),
    "low": DoubleType(),
    "high": DoubleType(),
    "volume": LongType(),
    "date": DateType(),
    "exchange": StringType(),
    "name": StringType(),
    "sector": StringType(),
    "industry": StringType(),
    "feed_id": LongType(),
    "sent_at": TimestampNTZType(),
    "line_id": LongType(),
    "file_name": StringType(),
    "line": StringType(),
}


def build_schema(*columns: str) -> StructType:
    """Build a schema from input column names. A column has the same type in every table."""
    return StructType(
        [StructField(column, _COLUMN_TYPES[column]) for column in columns]
    )


COMPANY_ATTRIBUTES = ("exchange", "name", "sector", "industry")

PRICES = build_schema(
    "ticker", "open", "close", "adj_close", "low", "high", "volume", "date"
)
COMPANIES = build_schema("ticker", *COMPANY_ATTRIBUTES)
QUOTES = build_schema(
    "ticker", "open", "close", "low", "high", "volume", "date", *COMPANY_ATTRIBUTES
)
PRICE_FEED = build_schema("feed_id", "sent_at", *PRICES.names)
LINES = build_schema("line_id", "file_name", "line")

TABLES = {
    "prices": PRICES,
    "companies": COMPANIES,
    "quotes": QUOTES,
    "price_feed": PRICE_FEED,
    "price_lines": LINES,
    "company_lines": LINES,
    "quote_lines": LINES,
}
