"""DuckDB reference queries for `ingest`."""

from quotemill.plans import common_sql as sql

_SPLIT_QUOTES = sql.split_lines("quote_lines", ";", sql.QUOTE_FIELDS)

RAW_PRICES = f"SELECT * FROM {sql.PARSED_PRICES}"
RAW_COMPANIES = f"SELECT * FROM {sql.PARSED_COMPANIES}"
RAW_QUOTES = f"SELECT * FROM {sql.PARSED_QUOTES}"
PREPARED_QUOTES = (
    "SELECT * EXCLUDE (adj_close) FROM prices JOIN companies USING (ticker)"
)
PREPARED_QUOTES_FROM_CSV = f"SELECT * FROM {sql.QUOTES_FROM_RAW}"

UNTYPED_QUOTES = f"""
SELECT {", ".join(sql.QUOTE_FIELDS)} FROM {_SPLIT_QUOTES} WHERE text <> '' AND text NOT LIKE 'ticker;%'
"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"({c} IS NOT NULL AND {sql.parse_field(c, c)} IS NULL)"
    for c in sql.QUOTE_FIELDS[1:6]
)
REJECTED_QUOTE_LINES = f"""
SELECT * FROM (
    SELECT line_id, file_name, line,
           CASE WHEN text = '' THEN 'blank'
                WHEN text LIKE 'ticker;%' THEN 'header'
                WHEN field_count <> 11 THEN 'field_count'
                WHEN ticker IS NULL OR close IS NULL OR date IS NULL THEN 'missing_value'
                WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
                WHEN {sql.parse_field("date", "date")} IS NULL THEN 'bad_date' END AS reason
    FROM {_SPLIT_QUOTES})
WHERE reason IS NOT NULL
"""

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT file_name, unnest({sql.QUOTE_FIELDS}) AS column_name, unnest([{", ".join(sql.QUOTE_FIELDS)}]) AS v
    FROM {_SPLIT_QUOTES} WHERE field_count = 11 AND text NOT LIKE 'ticker;%')
SELECT file_name, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(v, '[+-]?0*[0-9]{{1,38}}')) THEN
                CASE WHEN count(try_cast(v AS INT)) = count(v) THEN 'int'
                     WHEN count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint' ELSE 'decimal' END
            WHEN bool_and(regexp_full_match(v, '{sql.DECIMAL_PATTERN}|NaN|[+-]?Infinity')) THEN 'double'
            WHEN count({sql.parse_field("date", "v")}) = count(v) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(v) AS value_count
FROM cells GROUP BY file_name, column_name
"""

LOADED_FILES = f"""
SELECT file_name, count(ticker) AS loaded_rows, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT file_name FROM quote_lines) LEFT JOIN {sql.PARSED_QUOTE_LINES} USING (file_name)
GROUP BY file_name
"""

QUOTES_WITH_YEAR = """
SELECT * RENAME (date AS stock_date), year(date)::INT AS year, epoch(date)::BIGINT AS epoch_seconds
FROM quotes WHERE date >= DATE '2000-01-01'
"""

QUOTES_AFTER_TEXT_EXPORT = f"""
SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in sql.COMPANY_FIELDS)}) FROM quotes
"""

STORED_YEARS = """
SELECT year(date)::INT AS year, count(*) AS row_count, count(DISTINCT ticker) AS tickers,
       min(date) AS first_date, max(date) AS last_date, sum(volume)::BIGINT AS total_volume
FROM quotes GROUP BY ALL
"""

TRADING_BY_DECADE = """
SELECT exchange, (year(date) // 10 * 10)::INT AS decade, count(DISTINCT ticker) AS stocks,
       count(*) AS quote_rows, sum(volume)::BIGINT AS total_volume
FROM prices JOIN companies USING (ticker) WHERE date IS NOT NULL GROUP BY ALL
"""
