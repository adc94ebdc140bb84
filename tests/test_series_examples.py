"""Tests for daily and monthly time series and their forecasts against hand-computed results."""

import datetime
from itertools import accumulate
from math import exp, hypot, log

from quotemill import schemas
from quotemill.models import forecasts
from quotemill.operators import momentum, timeseries
from tests.support import (
    assert_rows,
    make_daily_quotes,
    parse_date,
    create_df,
    make_quote,
)

# The first date has two records, February has no positive close, and March has no quotes.
SERIES_QUOTES = [
    make_quote("A", "2012-01-30", 8.0, open=None),
    make_quote("A", "2012-01-30", 10.0, open=9.0, volume=None),
    make_quote("A", "2012-01-31", 20.0),
    make_quote("A", "2012-02-01", 0.0, low=None, volume=None),
    make_quote("A", "2012-04-02", 5.0),
]


def test_monthly_bars(spark):
    assert_rows(
        timeseries.compute_monthly_bars(create_df(spark, SERIES_QUOTES)),
        ("A", parse_date("2012-01-01"), 9.0, 20.0, 8.0, 20.0, 200, 2),
        ("A", parse_date("2012-02-01"), 0.0, 0.0, None, 0.0, None, 1),
        ("A", parse_date("2012-04-01"), 5.0, 5.0, 5.0, 5.0, 100, 1),
    )


def test_month_end_closes_are_forward_filled(spark):
    assert_rows(
        timeseries.get_month_end_closes(create_df(spark, SERIES_QUOTES)),
        ("A", parse_date("2012-01-31"), parse_date("2012-01-31"), 20.0, 0),
        ("A", parse_date("2012-02-29"), parse_date("2012-01-31"), 20.0, 29),
        ("A", parse_date("2012-03-31"), parse_date("2012-01-31"), 20.0, 60),
        ("A", parse_date("2012-04-30"), parse_date("2012-04-02"), 5.0, 28),
    )


def test_daily_returns_span_date_gaps(spark):
    assert_rows(
        timeseries.compute_daily_returns(create_df(spark, SERIES_QUOTES)),
        ("A", parse_date("2012-01-30"), 10.0, None, None, 0.0),
        ("A", parse_date("2012-01-31"), 20.0, parse_date("2012-01-30"), 100.0, 100.0),
        ("A", parse_date("2012-04-02"), 5.0, parse_date("2012-01-31"), -75.0, -50.0),
    )


def test_moving_averages_require_full_window_and_price_range_looks_back_363_days(spark):
    rows = make_daily_quotes("A", range(1, 50)) + [
        make_quote("A", "2010-12-30", 50.0),
        make_quote("A", "2010-12-31", 51.0),
    ]
    assert_rows(
        timeseries.compute_rolling_price_stats(create_df(spark, rows))
        .filter("close >= 49")
        .drop("ticker", "date"),
        (49.0, None, None, 1.0, 49.0),
        (50.0, 25.5, None, 1.0, 50.0),
        (51.0, 26.5, None, 2.0, 51.0),
    )


def test_max_drawdown_ties_use_earliest_trough(spark):
    assert_rows(
        timeseries.compute_yearly_risk(
            create_df(
                spark,
                make_daily_quotes("A", [8, 4, 16, 8])
                + make_daily_quotes("A", [1], "2011-01-01"),
            )
        ),
        (
            "A",
            2010,
            4,
            100 * hypot(log(2), log(4), log(2)),
            50.0,
            parse_date("2010-01-02"),
        ),
        ("A", 2011, 1, None, 0.0, None),
    )


def test_drawdown_peaks_ignore_decimal_point_errors(spark):
    assert_rows(
        timeseries.find_drawdown_episodes(
            create_df(spark, make_daily_quotes("A", [9, 900, 10, 8, 12, 11, 6]))
        ),
        (
            "A",
            parse_date("2010-01-03"),
            10.0,
            parse_date("2010-01-04"),
            8.0,
            parse_date("2010-01-05"),
            20.0,
        ),
        (
            "A",
            parse_date("2010-01-05"),
            12.0,
            parse_date("2010-01-07"),
            6.0,
            None,
            50.0,
        ),
    )


def test_industry_index_chain_links_stocks_quoted_within_seven_days(spark):
    later_quotes = [
        make_quote("A", "2010-01-09", 10.0),
        make_quote("B", "2010-01-10", 99.0),
        make_quote("NEW", "2010-01-09", 500.0),
    ]
    rows = (
        make_daily_quotes("A", [10, 20])
        + make_daily_quotes("B", [30, 40])
        + later_quotes
    )
    index_df = timeseries.compute_industry_daily_index(create_df(spark, rows)).drop(
        "sector", "industry"
    )
    assert_rows(
        index_df,
        (parse_date("2010-01-02"), 2, 1.5, 150.0),
        (parse_date("2010-01-09"), 1, 0.5, 75.0),
    )


def test_beta_uses_leave_one_out_market_and_requires_30_days(spark):
    def make_alternating_quotes(
        ticker: str, log_return: float, days: int, start_date: str = "2010-01-01"
    ) -> list[dict]:
        return make_daily_quotes(
            ticker,
            [exp(log_return * (day_index % 2)) for day_index in range(days + 1)],
            start_date,
        )

    short_history_rows = make_alternating_quotes(
        "C", 0.1, 29, "2011-01-01"
    ) + make_alternating_quotes("D", 0.1, 29, "2011-01-01")
    betas_df = timeseries.compute_market_beta(
        create_df(
            spark,
            make_alternating_quotes("A", 0.2, 30)
            + make_alternating_quotes("B", -0.1, 40)
            + short_history_rows,
        )
    )
    assert_rows(betas_df, ("A", 30, -2.0, -1.0), ("B", 30, -0.5, -1.0))


def test_volume_forecast_extrapolates_daily_doubling(spark):
    rows = [
        row | {"volume": 2**day_index}
        for day_index, row in enumerate(make_daily_quotes("A", [1] * 31))
    ]
    short_history_rows = [row | {"ticker": "SHORT"} for row in rows[1:]]
    constant_volume_rows = make_daily_quotes("STEADY", [1] * 40)
    forecast_df = forecasts.forecast_volume(
        create_df(spark, rows + short_history_rows + constant_volume_rows)
    )
    assert_rows(forecast_df, ("A", 30, parse_date("2010-01-31"), 1.0, 2.0**31))


def test_volatility_forecast_is_trained_on_years_before_2014(spark):
    def make_price_jump_quotes(ticker: str, year: int, log_return: float) -> list[dict]:
        return make_daily_quotes(
            ticker, map(exp, accumulate([0, log_return, 0, 0, 0, 0])), f"{year}-01-01"
        )

    log_returns = {"A": 0.1, "B": -0.2, "C": 0.4}
    rows = [
        row
        for ticker, log_return in log_returns.items()
        for row in make_price_jump_quotes(ticker, 2013, log_return)
        + make_price_jump_quotes(ticker, 2014, 2 * log_return)
    ]
    assert_rows(
        forecasts.forecast_volatility(
            create_df(spark, rows + make_price_jump_quotes("A", 2015, 0.01))
        ).filter("ticker = 'A'"),
        ("A", 2013, 10.0, 20.0, 20.0),
        ("A", 2014, 20.0, 1.0, 40.0),
        ("A", 2015, 1.0, None, 2.0),
    )


def test_momentum_backtest_has_no_lookahead_bias(spark):
    # Keys are month offsets from January 2010. A and B tie for February 2011, and B has no price in March.
    prices = {
        "A": {0: 1, 1: 1, 11: 2, 12: 8, 13: 4, 14: 12},
        "B": {0: 5, 1: 5, 11: 10, 12: 10, 13: 20},
    }
    rows = [
        make_quote(
            ticker,
            datetime.date(2010 + month_offset // 12, month_offset % 12 + 1, day),
            1.0,
            adj_close=price * factor,
        )
        for ticker, monthly_prices in prices.items()
        for month_offset, price in monthly_prices.items()
        for day, factor in (
            (1, month_offset + 2.0),
            (28, 1.0),
            (28, 0.5 / (month_offset + 1)),
        )
    ]
    assert_rows(
        momentum.backtest_momentum(create_df(spark, rows, schemas.PRICES)),
        (parse_date("2011-02-01"), 1, 1, 1, 0.5, 50.0),
        (parse_date("2011-02-01"), 3, 1, 1, 2.0, 200.0),
        (parse_date("2011-03-01"), 1, 1, 1, 1.0, 50.0),
        (parse_date("2011-03-01"), 3, 1, 1, 3.0, 600.0),
    )
