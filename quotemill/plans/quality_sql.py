"""DuckDB reference queries for `quality`."""

import string

from quotemill.plans import common_sql as sql

_QUOTES_WITH_VALID_KEYS = (
    "(SELECT * FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL)"
)

VALIDATED_PRICES = """
SELECT *, CASE
    WHEN coalesce(ticker, '') = '' OR date IS NULL THEN 'missing_key'
    WHEN year(date) NOT BETWEEN 1970 AND 2018 THEN 'out_of_period'
    WHEN (isfinite(open) AND isfinite(close) AND isfinite(low) AND isfinite(high)) IS NOT TRUE OR volume IS NULL
        THEN 'missing_value'
    WHEN open <= 0 OR close <= 0 OR low <= 0 OR high <= 0 OR volume < 0 THEN 'not_positive'
    WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
    WHEN row_number() OVER (PARTITION BY ticker, open, close, adj_close, low, high, volume, date) > 1 THEN 'duplicate'
    ELSE 'ok' END AS status
FROM prices
"""

UNMATCHED_TICKERS = """
SELECT ticker, 'prices' AS side, NULL::VARCHAR AS name, count(*) AS price_rows,
       min(date) AS first_date, max(date) AS last_date
FROM prices ANTI JOIN companies USING (ticker) WHERE ticker IS NOT NULL GROUP BY ticker
UNION ALL
SELECT ticker, 'companies', name, 0, NULL, NULL FROM companies ANTI JOIN prices USING (ticker)
"""

REPEATED_DAYS = f"""
SELECT ticker, date, count(*) AS row_count,
       count(DISTINCT (open, close, low, high, volume, exchange, name, sector, industry)) AS versions,
       min({sql.finite_or_null("close")}) AS min_close, max({sql.finite_or_null("close")}) AS max_close,
       count(DISTINCT {sql.finite_or_null("close")}) > 1 AS conflicting
FROM {_QUOTES_WITH_VALID_KEYS} GROUP BY ticker, date HAVING count(*) >= 2
"""

TRADING_GAPS = f"""
WITH days AS (SELECT DISTINCT ticker, date, dense_rank() OVER (ORDER BY date) AS market_day FROM {_QUOTES_WITH_VALID_KEYS}),
gaps AS (SELECT *, lead(market_day) OVER (PARTITION BY ticker ORDER BY date) - market_day - 1 AS gap FROM days)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS quoted_days,
       max(market_day) - min(market_day) + 1 - count(*) AS missed_days, coalesce(max(gap), 0) AS longest_gap,
       first(date ORDER BY gap DESC, date) FILTER (gap > 0) AS gap_after
FROM gaps GROUP BY ticker
"""

PRICE_SPIKES = f"""
SELECT *, CASE WHEN close > 3 * previous_close THEN 'up' ELSE 'down' END AS direction
FROM (
    SELECT ticker, date, close, previous_close, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close
    FROM {sql.daily_closes_with_previous()})
WHERE (close > 3 * previous_close AND close > 3 * next_close) OR (previous_close > 3 * close AND next_close > 3 * close)
"""

SPLIT_EVENTS = f"""
WITH days AS (
    SELECT ticker, date, close, adj_close / close AS factor FROM {sql.filter_valid_closes("prices")}
    WHERE close > 0 AND adj_close > 0 AND isfinite(adj_close)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY close DESC, adj_close DESC) = 1)
SELECT ticker, date, lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close, close,
       factor / lag(factor) OVER w AS ratio
FROM days WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY ratio >= 1.4 OR ratio <= 0.7
"""

COMPANY_HISTORY = f"""
WITH days AS (
    SELECT *
    FROM (SELECT ticker, date, nullif(COLUMNS(['exchange', 'name', 'sector', 'industry']), '') FROM {_QUOTES_WITH_VALID_KEYS})
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY exchange, name, sector, industry) = 1),
starts AS (
    SELECT * FROM days
    QUALIFY lag([exchange, name, sector, industry]) OVER (PARTITION BY ticker ORDER BY date)
            IS DISTINCT FROM [exchange, name, sector, industry])
SELECT ticker, (row_number() OVER w)::INT AS version, exchange, name, sector, industry,
       date AS valid_from, lead(date) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

MERGED_PRICES = f"""
WITH winners AS {sql.LATEST_MESSAGES}
SELECT *, 'kept' AS action FROM prices ANTI JOIN winners USING (ticker, date)
UNION ALL
SELECT * EXCLUDE (feed_id, sent_at), 'updated' FROM winners SEMI JOIN prices USING (ticker, date)
UNION ALL
SELECT * EXCLUDE (feed_id, sent_at), 'inserted' FROM winners ANTI JOIN prices USING (ticker, date)
"""

REFRESHED_YEARLY_STATS = f"""
WITH before AS (SELECT ticker, year, {sql.STOCK_METRICS} FROM {sql.filter_valid_closes("prices")} GROUP BY ticker, year),
after AS (
    SELECT ticker, year, {sql.STOCK_METRICS} FROM {sql.filter_valid_closes(f"({MERGED_PRICES})")}
    GROUP BY ticker, year HAVING bool_or(action <> 'kept'))
SELECT ticker, year, before.percentage_change AS old_change, after.* EXCLUDE (ticker, year)
FROM after LEFT JOIN before USING (ticker, year)
"""

FEED_CORRECTIONS = f"""
SELECT ticker, date, feed_id, (sent_at::DATE - date)::INT AS delay_days, old_close, close AS new_close,
       {sql.change("old_close", "close")} AS correction
FROM (
    SELECT ticker, date, feed_id, sent_at, winners.close, max({sql.finite_or_null("prices.close")}) AS old_close
    FROM {sql.LATEST_MESSAGES} winners JOIN prices USING (ticker, date)
    WHERE prices.close IS DISTINCT FROM winners.close GROUP BY ALL)
"""

_NORMALISED_QUOTES = f"""(
    SELECT * REPLACE (translate(trim(ticker, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS ticker),
           NULL AS adj_close
    FROM quotes)"""

CONSOLIDATED_QUOTES = f"""
WITH prices AS {_NORMALISED_QUOTES}
SELECT *, count(*) OVER (PARTITION BY ticker, date) AS versions
FROM (SELECT DISTINCT * EXCLUDE (adj_close, status) FROM ({VALIDATED_PRICES}) WHERE status IN ('ok', 'duplicate'))
QUALIFY ceil(versions / 2) = row_number() OVER (
    PARTITION BY ticker, date ORDER BY close, volume, open, low, high, exchange, name, sector, industry)
"""

_YEARLY_CHANGE = sql.change(sql.FIRST_CLOSE, sql.LAST_CLOSE)

CLEANING_IMPACT = f"""
WITH checked AS {sql.filter_valid_closes(f"({VALIDATED_PRICES})")}
SELECT * FROM (
    SELECT ticker, year, count(*) AS price_rows, count(*) FILTER (status NOT IN ('ok', 'duplicate')) AS invalid_rows,
           {_YEARLY_CHANGE} AS raw_change
    FROM checked GROUP BY ticker, year)
LEFT JOIN (
    SELECT ticker, year, {_YEARLY_CHANGE} AS clean_change FROM checked WHERE status = 'ok' GROUP BY ticker, year)
USING (ticker, year)
WHERE raw_change IS DISTINCT FROM clean_change
"""

ADJUSTED_YEARLY_CHANGES = f"""
SELECT ticker, year, close_change, {sql.change("adjusted[1]", "adjusted[-1]")} AS adjusted_change,
       close_change - adjusted_change AS distortion
FROM (
    SELECT ticker, year, {_YEARLY_CHANGE} AS close_change, list(adj_close ORDER BY date, close, adj_close) AS adjusted
    FROM {sql.filter_valid_closes("prices")} WHERE close > 0 AND adj_close > 0 AND isfinite(adj_close) GROUP BY ticker, year)
"""

TICKER_VARIANTS = """
SELECT *, first_value(ticker) OVER (w ORDER BY quote_rows DESC, ticker) AS main_ticker, count(*) OVER w AS spellings
FROM (
    SELECT ticker, count(*) AS quote_rows, min(date) AS first_date, max(date) AS last_date
    FROM quotes WHERE ticker IS NOT NULL GROUP BY ticker)
WINDOW w AS (PARTITION BY upper(trim(ticker, ' '))) QUALIFY spellings > 1
"""
