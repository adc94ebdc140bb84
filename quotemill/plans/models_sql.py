"""DuckDB reference queries for the results in `models` that have a closed-form solution."""

from quotemill.plans import common_sql as sql

VOLUME_FORECASTS = """
WITH days AS (
    SELECT ticker, date, ln(max(volume)) AS y, lag(ln(max(volume))) OVER (PARTITION BY ticker ORDER BY date) AS x
    FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL AND volume > 0 GROUP BY ticker, date)
SELECT ticker, count(x) AS pairs, max(date) AS last_date, regr_slope(y, x) AS persistence,
       exp(regr_intercept(y, x) + regr_slope(y, x) * arg_max(y, date)) AS forecast
FROM days GROUP BY ticker HAVING count(x) >= 30 AND min(x) < max(x)
"""

VOLATILITY_FORECASTS = f"""
WITH years AS (
    SELECT ticker, year, 100 * sqrt(sum(log_return * log_return)) AS volatility,
           ln(arg_max(close, date) / arg_min(close, date)) AS g
    FROM {sql.daily_closes_with_previous("ticker, year")} GROUP BY ticker, year HAVING count(*) >= 6 AND volatility > 0),
paired AS (
    SELECT a.*, b.volatility AS next_volatility, ln(a.volatility) AS x,
           CASE WHEN a.year < 2014 THEN ln(b.volatility) END AS y
    FROM years a LEFT JOIN years b ON b.ticker = a.ticker AND b.year = a.year + 1),
moments AS (
    SELECT avg(x) AS mean_x, avg(g) AS mean_g, avg(y) AS mean_y, var_pop(x) AS xx, var_pop(g) AS gg,
           covar_pop(x, g) AS xg, covar_pop(x, y) AS xy, covar_pop(g, y) AS gy
    FROM paired WHERE y IS NOT NULL)
SELECT ticker, year, volatility, next_volatility,
       CASE WHEN xx * gg - xg * xg > 1e-12 * xx * gg THEN exp(
           mean_y + ((gg * xy - xg * gy) * (x - mean_x) + (xx * gy - xg * xy) * (g - mean_g)) / (xx * gg - xg * xg))
       END AS forecast
FROM paired, moments
"""
