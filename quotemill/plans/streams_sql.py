"""DuckDB reference queries for the output of the jobs in `streams` after all available input is processed."""

from quotemill.plans import common_sql as sql
from quotemill.plans import industries_sql

LOADED_QUOTES = f"SELECT * FROM {sql.PARSED_QUOTE_LINES}"

PREPARED_MESSAGES = "SELECT DISTINCT * EXCLUDE (sent_at, adj_close) FROM price_feed JOIN companies USING (ticker)"

LATEST_PRICES = f"""
SELECT ticker, date, feed_id, close, volume, lead(close) OVER w AS previous_close,
       {sql.change("lead(close) OVER w", "close")} AS daily_change
FROM {sql.LATEST_MESSAGES} WINDOW w AS (PARTITION BY ticker ORDER BY date DESC) QUALIFY row_number() OVER w = 1
"""

FEED_YEARLY_STATS = f"""
SELECT ticker, year, {sql.STOCK_METRICS} FROM {sql.filter_valid_closes(sql.LATEST_MESSAGES)} GROUP BY ticker, year
"""

RECORD_HIGHS = f"""
SELECT feed_id, ticker, date, close,
       max(close) OVER (PARTITION BY ticker ORDER BY sent_at, feed_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high
FROM (SELECT DISTINCT * FROM {sql.filter_valid_closes("price_feed")}) QUALIFY close > previous_high
"""

FEED_LATENESS = """
SELECT sent_at::DATE AS sent_day, count(*) AS deliveries, count(DISTINCT feed_id) AS messages,
       count(DISTINCT feed_id) FILTER (ticker IS NULL OR date IS NULL OR isfinite(close) IS NOT TRUE) AS unusable,
       count(DISTINCT feed_id) FILTER (sent_at::DATE - date > 1) AS late,
       max(sent_at::DATE - date)::INT AS max_delay_days
FROM price_feed GROUP BY sent_day
"""

INDUSTRY_METRICS = f"SELECT * EXCLUDE (gainer_name, volume_name) FROM {industries_sql.industry_metrics()}"
