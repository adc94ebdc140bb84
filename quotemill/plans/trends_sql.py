"""DuckDB reference queries for the plans in `trends`. Several use all-pairs comparisons suitable only for tests."""

from quotemill.plans import common_sql as sql

_CHANGE = sql.change(sql.FIRST_CLOSE, sql.LAST_CLOSE)


def windows(
    table: str = "quotes", change: str = sql.rounded(_CHANGE, 1), min_rows: int = 3
) -> str:
    return f"""(
        WITH years AS (
            SELECT ticker, year, {change} AS change, min(name) AS name
            FROM {sql.filter_valid_closes(table)} WHERE year >= 2000
            GROUP BY ticker, year HAVING count(*) >= {min_rows} AND change IS NOT NULL)
        SELECT a.ticker, a.name, a.year AS start_year, a.change AS change_1, b.change AS change_2, c.change AS change_3
        FROM years a
        JOIN years b ON b.ticker = a.ticker AND b.year = a.year + 1
        JOIN years c ON c.ticker = a.ticker AND c.year = a.year + 2)"""


def groups(source: str) -> str:
    return f"""
        SELECT list(ticker ORDER BY ticker) AS members, start_year,
               [start_year, start_year + 1, start_year + 2] AS years,
               [change_1, change_2, change_3] AS changes, min(ticker) AS first_member
        FROM {source} GROUP BY start_year, change_1, change_2, change_3 HAVING count(*) >= 2"""


TREND_WINDOWS = f"SELECT * EXCLUDE (name) FROM {windows()}"
TREND_GROUPS = groups(windows())
RANGE_TREND_GROUPS = groups(
    windows(change=sql.change("min(close)", "max(close)"), min_rows=1)
)

TREND_REPORT_LINES = f"""
SELECT start_year, first_member,
       printf('[''%s''] [%.1f, %.1f, %.1f] [%d, %d, %d]', array_to_string(members, ''', '''),
              changes[1], changes[2], changes[3], years[1], years[2], years[3]) AS line
FROM ({groups(windows(sql.PARSED_QUOTES))})
"""

COMPANY_TREND_GROUPS = f"""
SELECT start_year, min(ticker) AS first_member, list_sort(list(coalesce(name, ticker))) AS names,
       [change_1, change_2, change_3] AS changes
FROM {windows(change=sql.rounded(_CHANGE, 0))} GROUP BY start_year, change_1, change_2, change_3 HAVING count(*) >= 2
"""

COMPANY_TREND_LINES = f"""
WITH years AS (
    SELECT ticker, year, {sql.rounded(_CHANGE, 0)} AS change, coalesce(min(name), ticker) AS name
    FROM {sql.filter_valid_closes(sql.PARSED_QUOTES)} WHERE year >= 2000
    GROUP BY ticker, year HAVING count(*) >= 3 AND change IS NOT NULL),
spans AS (
    SELECT a.ticker, a.name, a.year AS start_year, b.year AS end_year,
           string_agg(printf('%d:%s%.0f%%', b.year, if(b.change > 0, '+', ''), b.change), ', ') OVER so_far AS trend
    FROM years a JOIN years b ON a.ticker = b.ticker AND a.year <= b.year
    WINDOW so_far AS (PARTITION BY a.ticker, a.year ORDER BY b.year)
    QUALIFY count(*) OVER so_far = b.year - a.year + 1 AND b.year - a.year >= 2),
shared AS (
    SELECT start_year, end_year, trend, list(ticker ORDER BY ticker) AS members,
           string_agg(name, ', ' ORDER BY name) AS names
    FROM spans GROUP BY start_year, end_year, trend HAVING count(*) >= 2)
SELECT start_year, end_year, members[1] AS first_member, '{{' || names || '}}: ' || trend AS line
FROM shared WHERE NOT EXISTS (
    FROM shared longer
    WHERE longer.members = shared.members AND longer.trend <> shared.trend AND contains(longer.trend, shared.trend))
"""

TREND_RUNS = f"""
WITH chained AS (
    SELECT *, start_year - row_number() OVER (PARTITION BY members ORDER BY start_year) AS run FROM ({TREND_GROUPS})),
covered AS (SELECT DISTINCT members, run, unnest(years) AS year, unnest(changes) AS change FROM chained)
SELECT members, min(year) AS start_year, list(year ORDER BY year) AS years, list(change ORDER BY year) AS changes,
       members[1] AS first_member
FROM covered GROUP BY members, run
"""

TREND_MEMBERSHIPS = f"""
SELECT ticker, start_year, min(ticker) OVER w AS first_member, count(*) OVER w AS members, change_1, change_2, change_3
FROM {windows()} WINDOW w AS (PARTITION BY start_year, change_1, change_2, change_3) QUALIFY members >= 2
"""

TREND_FAMILIES = f"""
WITH RECURSIVE w AS {windows()},
links AS (
    SELECT DISTINCT a.ticker, b.ticker AS other
    FROM w a JOIN w b USING (start_year, change_1, change_2, change_3) WHERE a.ticker <> b.ticker),
reach AS (
    SELECT ticker, other FROM links
    UNION SELECT reach.ticker, links.other FROM reach JOIN links ON links.ticker = reach.other)
SELECT ticker, min(other) AS family, count(*) AS family_size FROM reach GROUP BY ticker
"""

NEAR_TREND_PEERS = f"""
WITH w AS {windows(change=f"round({_CHANGE} * 10)")},
pairs AS (
    SELECT a.ticker, start_year, b.ticker AS other,
           greatest(abs(a.change_1 - b.change_1), abs(a.change_2 - b.change_2), abs(a.change_3 - b.change_3)) AS apart
    FROM w a JOIN w b USING (start_year) WHERE a.ticker <> b.ticker)
SELECT ticker, start_year, count(*) AS peers, first(other ORDER BY apart, other) AS nearest_ticker,
       min(apart)::INT AS distance_tenths
FROM pairs WHERE apart <= 10 GROUP BY ticker, start_year
"""

CORRELATED_PAIRS = f"""
WITH returns AS (
    SELECT * FROM {sql.daily_closes_with_previous("ticker, sector, industry", sql.IS_CLASSIFIED)} WHERE abs(log_return) <= 0.3)
SELECT sector, industry, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS paired_returns,
       corr(a.log_return, b.log_return) AS correlation
FROM returns a JOIN returns b USING (sector, industry, previous_date, date)
WHERE a.ticker < b.ticker
GROUP BY sector, industry, a.ticker, b.ticker
HAVING count(*) >= 30 AND correlation >= 0.8
   AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
"""
