"""Tests for yearly stock, industry and exchange metrics, with hand-computed tie, null and boundary cases."""

from math import inf, nan

import pytest

from quotemill.operators import industry, prepare, yearly
from tests.support import (
    assert_rows,
    parse_date,
    create_df,
    make_quote,
    make_yearly_quotes,
)

# A has two records on both its first and last dates of 2010, and Z's first close is zero. The last three rows are invalid and always excluded.
QUOTES = [
    make_quote("A", "2010-12-31", 15.0, low=nan, volume=None),
    make_quote("A", "2010-12-31", 12.0, high=inf, volume=300),
    make_quote("A", "2010-01-01", 20.0, volume=100),
    make_quote("A", "2010-01-01", 10.0, volume=200),
    make_quote("A", "1999-12-31", 4.0, volume=0),
    make_quote("Z", "2000-01-01", 0.0, name=None, low=None, high=None, volume=None),
    make_quote("A", "2010-06-01", nan),
    make_quote("A", None, 1.0),
    make_quote(None, "2010-06-01", 1.0),
]
FIRST = parse_date("2010-01-01")
LAST = parse_date("2010-12-31")

STOCKS = [
    *make_yearly_quotes("UP", {2010: 20}),
    *make_yearly_quotes("TIED", {2010: 20, 2011: 0}),
    *make_yearly_quotes("DOWN", {2010: -10}, volume=200),
    make_quote("ZERO", "2010-01-01", 0.0, volume=None),
    make_quote("ZERO", "2010-02-01", 30.0, volume=None),
    *make_yearly_quotes("OTHER", {2010: 40}, industry="SOFTWARE", volume=None),
    *make_yearly_quotes("LOOSE", {2010: 99}, sector="", exchange=""),
]


def test_history_lists_years_in_order_without_filling_gaps(spark):
    assert_rows(
        yearly.build_stock_history(create_df(spark, QUOTES)),
        ("A", "A Inc.", [(1999, 0.0, 4.0, 4.0, 0.0), (2010, 50.0, 10.0, 20.0, 200.0)]),
        ("Z", None, [(2000, None, None, None, None)]),
    )


def test_joins_first_and_last_close_of_year_to_each_row(spark):
    assert_rows(
        yearly.join_year_endpoints(create_df(spark, QUOTES)),
        ("A", FIRST, 10.0, 2010, 10.0, 15.0, 0.0),
        ("A", FIRST, 20.0, 2010, 10.0, 15.0, 100.0),
        ("A", LAST, 12.0, 2010, 10.0, 15.0, 20.0),
        ("A", LAST, 15.0, 2010, 10.0, 15.0, 50.0),
        ("A", parse_date("1999-12-31"), 4.0, 1999, 4.0, 4.0, 0.0),
        ("Z", parse_date("2000-01-01"), 0.0, 2000, 0.0, 0.0, None),
    )


def test_adds_yearly_aggregates_to_each_row(spark):
    assert_rows(
        yearly.with_yearly_aggregates(create_df(spark, QUOTES)).drop("date"),
        ("A", 10.0, 200, 2010, 10.0, 20.0, 200.0, 1.0),
        ("A", 20.0, 100, 2010, 10.0, 20.0, 200.0, 0.5),
        ("A", 12.0, 300, 2010, 10.0, 20.0, 200.0, 1.5),
        ("A", 15.0, None, 2010, 10.0, 20.0, 200.0, None),
        ("A", 4.0, 0, 1999, 4.0, 4.0, 0.0, None),
        ("Z", 0.0, None, 2000, None, None, None, None),
    )


def test_period_change_starts_in_2000_and_requires_two_rows(spark):
    extra_quotes = [
        make_quote("Z", "2000-01-01", 0.0),
        make_quote("Z", "2003-01-01", 5.0),
        make_quote("ONCE", "2005-01-01", 1.0),
    ]
    assert_rows(
        yearly.compute_period_change(create_df(spark, QUOTES + extra_quotes)),
        ("A", "A Inc.", 2010, 2010, 50.0, 4),
        ("Z", "Z Inc.", 2000, 2003, None, 3),
    )


@pytest.mark.parametrize("long_series", [1, 100])
def test_ordered_series_preserves_duplicates_and_sorts_by_date_and_close(
    spark, long_series
):
    assert_rows(
        yearly.build_ordered_series(
            create_df(spark, QUOTES + QUOTES[1:2]), long_series
        ),
        (
            "A",
            2010,
            5,
            [FIRST, FIRST, LAST, LAST, LAST],
            [10.0, 20.0, 12.0, 12.0, 15.0],
        ),
        ("A", 1999, 1, [parse_date("1999-12-31")], [4.0]),
        ("Z", 2000, 1, [parse_date("2000-01-01")], [0.0]),
    )


def test_projection_preserves_nulls_and_computes_epoch_seconds_in_utc(spark):
    rows = [make_quote(None, "2000-01-01", None)] * 2 + [
        make_quote("A", "1999-12-31", 1.0),
        make_quote("A", None, 1.0),
    ]
    projected_df = prepare.project_with_year(create_df(spark, rows)).select(
        "ticker", "stock_date", "year", "epoch_seconds"
    )
    assert_rows(
        projected_df, *[(None, parse_date("2000-01-01"), 2000, 946_684_800)] * 2
    )


def test_rollup_aggregates_industry_sector_and_market_levels(spark):
    assert_rows(
        industry.sector_yearly_rollup(create_df(spark, STOCKS)).filter("year = 2010"),
        ("industry", "TECH", "CHIPS", 2010, 4, 20.0, 1200),
        ("industry", "TECH", "SOFTWARE", 2010, 1, 40.0, None),
        ("sector", "TECH", None, 2010, 5, 25.0, 1200),
        ("market", None, None, 2010, 5, 25.0, 1200),
    )


def test_tied_stocks_share_rank_and_null_change_has_null_rank(spark):
    comparison_df = industry.stock_vs_industry(create_df(spark, STOCKS)).filter(
        "year = 2010"
    )
    assert_rows(
        comparison_df.drop("sector", "industry", "year"),
        ("UP", 20.0, 20.0, 4, 1, 0.25),
        ("TIED", 20.0, 20.0, 4, 1, 0.25),
        ("DOWN", -10.0, 20.0, 4, 3, 0.5),
        ("ZERO", None, 20.0, 4, None, None),
        ("OTHER", 40.0, 40.0, 1, 1, None),
    )


def test_exchange_breadth_reports_no_delistings_in_latest_year(spark):
    assert_rows(
        industry.exchange_yearly_breadth(
            create_df(spark, STOCKS + make_yearly_quotes("NEW", {2011: 5}))
        ),
        ("NYSE", 2010, 5, 4, 1, 20.0, 5, 4),
        ("NYSE", 2011, 2, 1, 0, 2.5, 1, 0),
    )


def test_concentration_counts_only_traded_stocks(spark):
    assert_rows(
        industry.industry_concentration(create_df(spark, STOCKS)),
        ("TECH", "CHIPS", 2010, 3, 0.5, 0.375),
        ("TECH", "CHIPS", 2011, 1, 1.0, 1.0),
    )


def test_volume_leader_streak_ends_on_tie_with_smaller_ticker(spark):
    rows = make_yearly_quotes(
        "B", {2000: 0, 2001: 0, 2002: 0, 2003: 0}
    ) + make_yearly_quotes("A", {2002: 0})
    streaks_df = industry.volume_leader_streaks(create_df(spark, rows)).drop(
        "sector", "industry"
    )
    assert_rows(
        streaks_df,
        ("B", 2000, 2001, 600),
        ("A", 2002, 2002, 300),
        ("B", 2003, 2003, 300),
    )
