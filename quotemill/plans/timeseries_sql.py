"""DuckDB reference queries for the plans in `timeseries`."""

from quotemill.plans import common_sql as sql
from quotemill.plans.quality_sql import PRICE_SPIKES

MONTHLY_BARS = f"""
SELECT ticker, date_trunc('month', date)::DATE AS month,
       first(open ORDER BY date, close, open) FILTER (isfinite(open)) AS open,
       max({sql.finite_or_null("high")}) AS high, min({sql.finite_or_null("low")}) AS low, {sql.LAST_CLOSE} AS close,
       sum(volume)::BIGINT AS volume, count(DISTINCT date) AS trading_days
FROM {sql.filter_valid_closes()} GROUP BY ALL
"""

MONTH_END_CLOSES = f"""
WITH closes AS {sql.daily_closes_with_previous()},
months AS (
    SELECT ticker, last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)))
           AS month_end
    FROM closes GROUP BY ticker)
SELECT months.ticker, month_end, date AS quote_date, close, (month_end - date)::INT AS age_days
FROM months ASOF JOIN closes ON months.ticker = closes.ticker AND month_end >= date
"""

DAILY_RETURNS = f"""
SELECT ticker, date, close, previous_date, {sql.change("previous_close", "close")} AS daily_change,
       {sql.change("first_value(close) OVER (PARTITION BY ticker ORDER BY date)", "close")} AS change_since_listing
FROM {sql.daily_closes_with_previous()}
"""

ROLLING_PRICE_STATS = f"""
SELECT ticker, date, close,
       CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS mean_50,
       CASE WHEN row_number() OVER w >= 200 THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS mean_200,
       min(close) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS low_52w,
       max(close) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS high_52w
FROM {sql.daily_closes_with_previous()} WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

YEARLY_RISK = f"""
WITH peaks AS (
    SELECT *, max(close) OVER (PARTITION BY ticker, year ORDER BY date) AS peak FROM {sql.daily_closes_with_previous("ticker, year")}),
falls AS (SELECT *, (peak - close) / peak * 100 AS fall FROM peaks)
SELECT ticker, year, count(*) AS trading_days, 100 * sqrt(sum(log_return * log_return)) AS volatility,
       max(fall) AS max_drawdown, first(date ORDER BY fall DESC, date) FILTER (fall > 0) AS trough_date
FROM falls GROUP BY ticker, year
"""

INDUSTRY_DAILY_INDEX = f"""
SELECT *, 100 * exp(sum(ln(day_ratio)) OVER (PARTITION BY sector, industry ORDER BY date)) AS index_level
FROM (
    SELECT sector, industry, date, count(*) AS stocks, sum(close) / sum(previous_close) AS day_ratio
    FROM {sql.daily_closes_with_previous("ticker, sector, industry", sql.IS_CLASSIFIED)} WHERE date - previous_date <= 7 GROUP BY ALL)
"""

MARKET_BETA = f"""
WITH paired AS (
    SELECT ticker, log_return AS own,
           avg(log_return) OVER (
               PARTITION BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS market
    FROM {sql.daily_closes_with_previous()} WHERE date - previous_date <= 7 AND abs(log_return) <= 0.3)
SELECT ticker, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation
FROM paired WHERE market IS NOT NULL GROUP BY ticker HAVING count(*) >= 30
"""

DRAWDOWN_EPISODES = f"""
WITH closes AS (SELECT * FROM {sql.daily_closes_with_previous()} ANTI JOIN ({PRICE_SPIKES}) USING (ticker, date)),
peaks AS (
    SELECT ticker, date AS peak_date, close AS peak_close,
           lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_peak
    FROM (SELECT * FROM closes QUALIFY close = max(close) OVER (PARTITION BY ticker ORDER BY date)))
SELECT peaks.ticker, peak_date, peak_close, first(date ORDER BY close, date) AS trough_date, min(close) AS trough_close,
       next_peak AS recovery_date, (peak_close - min(close)) / peak_close * 100 AS depth
FROM closes ASOF JOIN peaks ON closes.ticker = peaks.ticker AND date >= peak_date
GROUP BY peaks.ticker, peak_date, peak_close, next_peak HAVING depth >= 20
"""

MOMENTUM_PORTFOLIOS = """
WITH ends AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month, last(adj_close ORDER BY date, adj_close) AS price
    FROM prices WHERE ticker IS NOT NULL AND date IS NOT NULL AND isfinite(adj_close) AND adj_close > 0 GROUP BY ALL),
holdings AS (
    SELECT a.ticker, (a.month + INTERVAL 1 MONTH)::DATE AS month, coalesce(held.price / a.price, 1) AS ratio,
           ((row_number() OVER (PARTITION BY a.month ORDER BY b.price / c.price, a.ticker) - 1) * 5
               // count(*) OVER (PARTITION BY a.month) + 1)::INT AS portfolio
    FROM ends a
    JOIN ends b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 1 MONTH
    JOIN ends c ON c.ticker = a.ticker AND c.month = a.month - INTERVAL 12 MONTH
    LEFT JOIN ends held ON held.ticker = a.ticker AND held.month = a.month + INTERVAL 1 MONTH
    WHERE a.month < (SELECT max(month) FROM ends)),
months AS (
    SELECT h.month, h.portfolio, count(*) AS stocks, count(*) - count(earlier.ticker) AS entered,
           avg(h.ratio) AS month_ratio
    FROM holdings h LEFT JOIN holdings earlier
        ON earlier.ticker = h.ticker AND earlier.portfolio = h.portfolio AND earlier.month = h.month - INTERVAL 1 MONTH
    GROUP BY h.month, h.portfolio)
SELECT *, 100 * product(month_ratio) OVER (PARTITION BY portfolio ORDER BY month) AS portfolio_value FROM months
"""
