"""DuckDB reference queries for the plans in `studies` that do not use random sampling."""

from quotemill.plans import common_sql as sql
from quotemill.plans import industries_sql, stocks_sql, trends_sql

REPORT_PREVIEWS = f"""
SELECT * FROM (
    SELECT 'stock_yearly_stats' AS report,
           (row_number() OVER (ORDER BY ticker, year, name NULLS FIRST))::INT AS position,
           ticker AS subject, name AS detail, year, percentage_change AS change
    FROM ({stocks_sql.STOCK_YEARLY_STATS})
    UNION ALL
    SELECT 'industry_yearly_report', position::INT, sector, industry, year, industry_change
    FROM ({industries_sql.INDUSTRY_YEARLY_REPORT})
    UNION ALL
    SELECT 'trend_groups', (row_number() OVER (ORDER BY start_year, first_member))::INT,
           first_member, array_to_string(members, ','), start_year, changes[1]
    FROM ({trends_sql.TREND_GROUPS}))
WHERE position <= 10
"""

REPORT_SIZES_BY_YEAR = f"""
WITH prepared AS {sql.QUOTES_FROM_RAW}
SELECT year, quote_rows, stock_rows, coalesce(industry_rows, 0) AS industry_rows, coalesce(trend_rows, 0) AS trend_rows,
       best_stock_change, best_industry_change
FROM (SELECT year(date)::INT AS year, count(*) AS quote_rows FROM prepared GROUP BY ALL)
LEFT JOIN (
    SELECT year, count(*) AS stock_rows, max(percentage_change) AS best_stock_change
    FROM ({stocks_sql.stock_report("prepared")}) GROUP BY year) USING (year)
LEFT JOIN (
    SELECT year, count(*) AS industry_rows, max(industry_change) AS best_industry_change
    FROM {industries_sql.industry_metrics("prepared")} GROUP BY year) USING (year)
LEFT JOIN (
    SELECT start_year AS year, count(*) AS trend_rows
    FROM ({trends_sql.groups(trends_sql.windows("prepared"))}) GROUP BY start_year) USING (year)
"""
