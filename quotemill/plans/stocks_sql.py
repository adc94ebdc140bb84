"""DuckDB reference queries for `stocks`."""

from quotemill.plans import common_sql as sql


def stock_report(table: str) -> str:
    return f"SELECT ticker, name, year, {sql.STOCK_METRICS} FROM {sql.filter_valid_closes(table)} GROUP BY ticker, name, year"


STOCK_YEARLY_STATS = stock_report("quotes")
STOCK_REPORT_FROM_TEXT = stock_report(sql.PARSED_QUOTES)

STOCK_HISTORY = f"""
SELECT ticker, name,
       list(struct_pack(year, percentage_change, min_price, max_price, avg_volume) ORDER BY year) AS history
FROM ({STOCK_YEARLY_STATS}) GROUP BY ticker, name
"""

TICKER_YEAR_SUMMARY = f"""
SELECT ticker, year, min(date) AS first_date, max(date) AS last_date,
       {sql.FIRST_CLOSE} AS first_close, {sql.LAST_CLOSE} AS last_close,
       min(close) AS min_close, max(close) AS max_close,
       min({sql.finite_or_null("low")}) AS min_low, max({sql.finite_or_null("high")}) AS max_high,
       sum(volume)::BIGINT AS total_volume, count(*) AS quote_rows, count(DISTINCT date) AS trading_days
FROM {sql.filter_valid_closes()} GROUP BY ticker, year
"""

YEAR_ENDPOINTS = f"""
SELECT *, {sql.change("first_close", "close")} AS year_to_date
FROM (
    SELECT ticker, date, close, year, first_value(close) OVER w AS first_close, last_value(close) OVER w AS last_close
    FROM {sql.filter_valid_closes()}
    WINDOW w AS (PARTITION BY ticker, year ORDER BY date, close
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
"""

YEARLY_AGGREGATES = f"""
SELECT ticker, date, close, volume, year,
       min({sql.finite_or_null("low")}) OVER w AS min_price, max({sql.finite_or_null("high")}) OVER w AS max_price,
       avg(volume) OVER w AS avg_volume, volume / nullif(avg(volume) OVER w, 0) AS relative_volume
FROM {sql.filter_valid_closes()} WINDOW w AS (PARTITION BY ticker, year)
"""

PERIOD_CHANGE = f"""
SELECT ticker, first(name ORDER BY date, close, name NULLS LAST) AS name,
       min(year) AS first_year, max(year) AS last_year,
       {sql.change(sql.FIRST_CLOSE, sql.LAST_CLOSE)} AS percentage_change, count(*) AS quote_rows
FROM {sql.filter_valid_closes()} WHERE year >= 2000 GROUP BY ticker HAVING count(*) >= 2
"""

ORDERED_SERIES = f"""
SELECT ticker, year, count(*) AS quote_rows,
       list(date ORDER BY date, close) AS dates, list(close ORDER BY date, close) AS closes
FROM {sql.filter_valid_closes()} GROUP BY ticker, year
"""
