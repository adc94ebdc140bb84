"""DuckDB reference queries for `industries`."""

from quotemill.plans import common_sql as sql

_CLOSE_TO_CLOSE = sql.change("sum(first_close)", "sum(last_close)")
_OPEN_TO_CLOSE = sql.change("sum(opens)", "sum(closes)")


def _aggregate_stock_years(table: str = "quotes") -> str:
    return f"""(
        SELECT sector, industry, year, ticker, min(name) AS name,
               {sql.FIRST_CLOSE} AS first_close, {sql.LAST_CLOSE} AS last_close,
               {sql.change(sql.FIRST_CLOSE, sql.LAST_CLOSE)} AS stock_change, sum(volume)::BIGINT AS traded,
               sum({sql.finite_or_null("open")}) AS opens, sum(close) AS closes
        FROM {sql.filter_valid_closes(table)} WHERE {sql.IS_CLASSIFIED} GROUP BY sector, industry, year, ticker)"""


def _max_by(column: str, metric: str) -> str:
    return f"(first({column} ORDER BY {metric} DESC, ticker) FILTER (WHERE {metric} IS NOT NULL))"


def industry_metrics(table: str = "quotes", change: str = _CLOSE_TO_CLOSE) -> str:
    return f"""(
        SELECT sector, industry, year, {sql.rounded(change, 2)} AS industry_change,
               {_max_by("ticker", "stock_change")} AS gainer_ticker,
               {_max_by("name", "stock_change")} AS gainer_name,
               {sql.rounded(_max_by("stock_change", "stock_change"), 2)} AS gainer_change,
               {_max_by("ticker", "traded")} AS volume_ticker, {_max_by("name", "traded")} AS volume_name,
               max(traded) AS volume
        FROM {_aggregate_stock_years(table)} GROUP BY sector, industry, year)"""


INDUSTRY_YEARLY_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY sector, industry_change DESC NULLS LAST, industry, year) AS position
FROM {industry_metrics()}
"""

INDUSTRY_OPEN_CLOSE_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY sector, industry, year DESC) AS position
FROM {industry_metrics(change=_OPEN_TO_CLOSE)}
"""

INDUSTRY_REPORT_LINES = f"""
SELECT sector, industry, year,
       concat_ws(chr(9), sector, industry, year, concat(printf('%.2f', industry_change), '%'),
                 concat('(', gainer_ticker, ',', printf('%.2f', gainer_change), ')%'),
                 concat('(', volume_ticker, ',', volume, ')')) AS line
FROM {industry_metrics(sql.PARSED_QUOTES)}
"""

INDUSTRY_BLOCKS = f"""
SELECT *, row_number() OVER (
           ORDER BY block_change DESC NULLS LAST, sector, industry, industry_change NULLS LAST, year) AS position
FROM (
    SELECT *, first_value(industry_change) OVER (PARTITION BY sector, industry ORDER BY year) AS block_change
    FROM (SELECT sector, industry, year, {_CLOSE_TO_CLOSE} AS industry_change FROM {_aggregate_stock_years()} GROUP BY ALL))
"""

SECTOR_YEARLY_ROLLUP = f"""
SELECT CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END AS level,
       sector, industry, year, count(*) AS stocks, {_CLOSE_TO_CLOSE} AS change, sum(traded)::BIGINT AS total_volume
FROM {_aggregate_stock_years()} GROUP BY year, ROLLUP (sector, industry)
"""

STOCK_VS_INDUSTRY = f"""
SELECT sector, industry, year, ticker, stock_change,
       {sql.change("sum(first_close) OVER w", "sum(last_close) OVER w")} AS industry_change, count(*) OVER w AS peers,
       CASE WHEN stock_change IS NOT NULL THEN rank() OVER (w ORDER BY stock_change DESC NULLS LAST) END AS change_rank,
       traded / nullif(sum(traded) OVER w, 0) AS volume_share
FROM {_aggregate_stock_years()} WINDOW w AS (PARTITION BY sector, industry, year)
"""

EXCHANGE_YEARLY_BREADTH = f"""
WITH stocks AS (
    SELECT exchange, year, ticker, {sql.FIRST_CLOSE} AS first_close, {sql.LAST_CLOSE} AS last_close,
           min(year) OVER (PARTITION BY exchange, ticker) AS first_year,
           max(year) OVER (PARTITION BY exchange, ticker) AS last_year,
           max(year) OVER (PARTITION BY exchange) AS latest_year
    FROM {sql.filter_valid_closes()} WHERE exchange <> '' GROUP BY exchange, year, ticker)
SELECT exchange, year, count(*) AS stocks,
       count(*) FILTER (last_close > first_close) AS advancers, count(*) FILTER (last_close < first_close) AS decliners,
       median({sql.change("first_close", "last_close")}) AS median_change,
       count(*) FILTER (year = first_year) AS entries,
       count(*) FILTER (year = last_year AND year < latest_year) AS exits
FROM stocks GROUP BY exchange, year
"""

VOLUME_LEADER_STREAKS = f"""
SELECT sector, industry, volume_ticker AS ticker, min(year) AS first_year, max(year) AS last_year,
       sum(volume)::BIGINT AS volume
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY sector, industry, volume_ticker ORDER BY year) AS run
    FROM {industry_metrics()} WHERE volume_ticker IS NOT NULL)
GROUP BY sector, industry, volume_ticker, run
"""

INDUSTRY_CONCENTRATION = f"""
SELECT sector, industry, year, count(*) AS stocks, max(part) AS leader_share, sum(part * part) AS herfindahl
FROM (
    SELECT *, traded / sum(traded) OVER (PARTITION BY sector, industry, year) AS part FROM {_aggregate_stock_years()} WHERE traded > 0)
GROUP BY sector, industry, year
"""
