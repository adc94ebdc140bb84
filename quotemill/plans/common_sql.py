"""Shared SQL fragments for the DuckDB reference queries in the `_sql` modules. They favour readability over speed."""

import re


def change(first: str, last: str) -> str:
    return f"((({last}) - ({first})) / nullif({first}, 0) * 100 + 0.0)"


def rounded(expr: str, digits: int) -> str:
    return f"(round({expr} * {10**digits}) / {10**digits} + 0.0)"


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def filter_valid_closes(table: str = "quotes") -> str:
    return f"""(
        SELECT *, year(date)::INT AS year FROM {table}
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND isfinite(close))"""


FIRST_CLOSE = "first(close ORDER BY date, close)"
LAST_CLOSE = "last(close ORDER BY date, close)"
IS_CLASSIFIED = "sector <> '' AND industry <> ''"

STOCK_METRICS = f"""
    {rounded(change(FIRST_CLOSE, LAST_CLOSE), 2)} AS percentage_change,
    min({finite_or_null("low")}) AS min_price, max({finite_or_null("high")}) AS max_price,
    {rounded("avg(volume)", 2)} AS avg_volume"""

LATEST_MESSAGES = f"""(
    SELECT * EXCLUDE (year) FROM {filter_valid_closes("price_feed")}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY sent_at DESC, feed_id DESC) = 1)"""


def daily_closes_with_previous(
    partition_by: str = "ticker", predicate: str = "true"
) -> str:
    """Return SQL for the highest positive close per partition and date, with the previous close and log return."""
    return f"""(
        SELECT *, lag(date) OVER days AS previous_date, lag(close) OVER days AS previous_close,
               ln(close / lag(close) OVER days) AS log_return
        FROM (SELECT {partition_by}, date, max(close) AS close FROM {filter_valid_closes()} WHERE close > 0 AND {predicate} GROUP BY ALL)
        WINDOW days AS (PARTITION BY {partition_by} ORDER BY date))"""


QUOTE_FIELDS = [
    "ticker",
    "open",
    "close",
    "low",
    "high",
    "volume",
    "date",
    "exchange",
    "name",
    "sector",
    "industry",
]
PRICE_FIELDS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
COMPANY_FIELDS = ["ticker", "exchange", "name", "sector", "industry"]
PRICE_COLUMNS = ("open", "close", "adj_close", "low", "high")
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def split_lines(table: str, separator: str, columns: list[str]) -> str:
    """Return SQL that splits delimited lines into string columns, adding the trimmed `text` and `field_count`."""
    field_pattern = f'{re.escape(separator)}("(?:[^"]|"")*"|[^{separator}]*)'
    select_list = ", ".join(
        f"fields[{position}] AS {name}" for position, name in enumerate(columns, 1)
    )
    return rf"""(
        SELECT * EXCLUDE (fields), len(fields) AS field_count, {select_list}
        FROM (
            SELECT *, list_transform(
                regexp_extract_all('{separator}' || text, '{field_pattern}', 1),
                lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS fields
            FROM (SELECT *, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS text FROM {table})))"""


def parse_field(column: str, expr: str) -> str:
    """Return SQL that casts a string expression to the type of `column`, or null if it fails strict validation."""
    if column in PRICE_COLUMNS:
        cast_expr = finite_or_null(f"try_cast({expr} AS DOUBLE)")
        return f"(CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN {cast_expr} END)"
    if column == "volume":
        return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END)"
    if column == "date":
        well_formed = (
            rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'"
        )
        return f"(CASE WHEN {well_formed} THEN try_cast({expr} AS DATE) END)"
    return expr


def parse_valid_lines(
    table: str, separator: str, columns: list[str], keep: str = ""
) -> str:
    return f"""(
        SELECT {keep} {", ".join(f"{parse_field(name, f't.{name}')} AS {name}" for name in columns)}
        FROM {split_lines(table, separator, columns)} t
        WHERE field_count = {len(columns)} AND t.ticker IS NOT NULL AND t.close IS NOT NULL AND t.date IS NOT NULL
          AND {" AND ".join(f"(t.{name} IS NULL OR {parse_field(name, f't.{name}')} IS NOT NULL)" for name in columns)})"""


PARSED_QUOTES = parse_valid_lines("quote_lines", ";", QUOTE_FIELDS)
PARSED_QUOTE_LINES = parse_valid_lines(
    "quote_lines", ";", QUOTE_FIELDS, keep="line_id, file_name,"
)
PARSED_PRICES = parse_valid_lines("price_lines", ",", PRICE_FIELDS)
PARSED_COMPANIES = f"""(
    SELECT ticker, {", ".join(f"nullif({name}, 'N/A') AS {name}" for name in COMPANY_FIELDS[1:])}
    FROM {split_lines("company_lines", ",", COMPANY_FIELDS)}
    WHERE field_count = 5 AND ticker IS NOT NULL AND text NOT LIKE 'ticker,%')"""
QUOTES_FROM_RAW = f"(SELECT * EXCLUDE (adj_close) FROM {PARSED_PRICES} JOIN {PARSED_COMPANIES} USING (ticker))"
