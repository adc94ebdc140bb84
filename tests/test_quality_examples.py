"""Test data quality checks, cleaning jobs and exact profiles against hand-computed results. Invalid values are deliberate and synthetic."""

from math import inf, nan

import pytest

from quotemill import schemas
from quotemill.jobs import profiles
from quotemill.operators import profiling, quality
from quotemill.session import create_small_dataframe
from tests.support import (
    assert_rows,
    make_daily_quotes,
    parse_date,
    create_df,
    make_quote,
)

FIRST, SECOND, THIRD = (parse_date(f"2010-01-0{day}") for day in (1, 2, 3))


@pytest.fixture
def tables(spark):
    rows = (
        [("é\U0001f4c8", 0.0)] * 3
        + [(None, nan)] * 2
        + [("", nan), (" ", 10.0), ("b", 9.0), (None, inf)]
    )
    return {"t": create_small_dataframe(spark, rows, "name string, close double")}


def test_unmatched_tickers_use_case_sensitive_comparison(spark):
    rows = [
        make_quote("A", FIRST, 1.0),
        make_quote("a", SECOND, 1.0),
        make_quote("a", None, 1.0),
        make_quote(None, FIRST, 1.0),
    ]
    companies = create_df(
        spark, [make_quote(ticker, None, None) for ticker in "AB"], schemas.COMPANIES
    )
    assert_rows(
        quality.find_unmatched_tickers(
            create_df(spark, rows, schemas.PRICES), companies
        ),
        ("a", "prices", None, 2, SECOND, SECOND),
        ("B", "companies", "B Inc.", 0, None, None),
    )


def test_most_frequent_variant_is_the_canonical_ticker(spark):
    rows = (
        make_daily_quotes("a ", [1, 1])
        + make_daily_quotes("A", [1])
        + make_daily_quotes("B", [1])
    )
    variants = quality.find_ticker_variants(create_df(spark, rows)).select(
        "ticker", "quote_rows", "main_ticker", "spellings"
    )
    assert_rows(variants, ("a ", 2, "a ", 2), ("A", 1, "a ", 2))


def test_duplicate_days_conflict_only_when_finite_closes_differ(spark):
    rows = (
        make_daily_quotes("A", [1, nan, 1, 7])
        + make_daily_quotes("A", [1, nan, inf])
        + make_daily_quotes("A", [2])
    )
    assert_rows(
        quality.find_duplicate_days(create_df(spark, rows)),
        ("A", FIRST, 3, 2, 1.0, 2.0, True),
        ("A", SECOND, 2, 1, None, None, False),
        ("A", THIRD, 2, 2, 1.0, 1.0, False),
    )


def test_gaps_count_trading_days_and_longest_gap_ties_resolve_to_earliest(spark):
    rows = make_daily_quotes("FULL", [1] * 4) + [
        make_quote("A", date, None) for date in (FIRST, THIRD, THIRD, "2010-03-01")
    ]
    assert_rows(
        quality.find_trading_gaps(create_df(spark, rows)),
        ("FULL", FIRST, parse_date("2010-01-04"), 4, 0, 0, None),
        ("A", FIRST, parse_date("2010-03-01"), 3, 2, 1, FIRST),
    )


def test_spike_must_differ_from_both_adjacent_closes_by_more_than_3x(spark):
    rows = make_daily_quotes("A", [1, 10, 1, 10]) + make_daily_quotes("EDGE", [1, 3, 1])
    spikes = quality.detect_price_spikes(create_df(spark, rows))
    assert_rows(
        spikes,
        ("A", SECOND, 10.0, 1.0, 1.0, "up"),
        ("A", THIRD, 1.0, 10.0, 10.0, "down"),
    )


def test_stock_split_is_detected_from_adjusted_close_and_distorts_yearly_change(spark):
    closes = [
        (FIRST, 20.0, 10.0),
        (FIRST, 19.0, 19.0),
        (SECOND, 5.0, None),
        (THIRD, 12.0, 12.0),
    ]
    prices = create_df(
        spark,
        [make_quote("A", date, close, adj_close=adj) for date, close, adj in closes],
        schemas.PRICES,
    )
    assert_rows(
        quality.detect_stock_splits(prices), ("A", THIRD, FIRST, 20.0, 12.0, 2.0)
    )
    assert_rows(
        quality.compute_adjusted_yearly_changes(prices.filter("close != 19")),
        ("A", 2010, -40.0, 20.0, -60.0),
    )


def test_reverting_company_attributes_starts_a_new_version(spark):
    names = [
        (FIRST, ""),
        (SECOND, None),
        (THIRD, "New"),
        (THIRD, None),
        ("2010-02-01", None),
    ]
    history = quality.build_company_history(
        create_df(
            spark, [make_quote("A", date, None, name=name) for date, name in names]
        )
    )
    assert_rows(
        history.select("version", "name", "valid_from", "valid_to"),
        (1, None, FIRST, THIRD),
        (2, "New", THIRD, parse_date("2010-02-01")),
        (3, None, parse_date("2010-02-01"), None),
    )


def test_table_profile(tables):
    assert_rows(profiling.profile_table(tables), ("t", 9, 2, 7, 3, 2))


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark):
    swapped = create_small_dataframe(spark, [(1, None), (None, 1)], "a long, b long")
    assert_rows(profiling.profile_table({"t": swapped}), ("t", 2, 2, 2, 0, 0))


def test_column_profiles(tables):
    assert_rows(
        profiling.profile_columns(tables),
        ("t", "name", 4, 3, 2, 1, 2, 1.6, None, None, None),
        ("t", "close", 4, 3, 2, None, None, None, 0.0, 10.0, 3),
    )


def test_top_value_ties_are_broken_by_native_type_ordering(tables):
    assert_rows(
        profiling.profile_top_values(tables, count=2),
        ("t", "name", 1, "é\U0001f4c8", None, 3),
        ("t", "name", 2, " ", None, 1),
        ("t", "close", 1, None, 0.0, 3),
        ("t", "close", 2, None, 9.0, 1),
    )


def test_raw_files_are_profiled_as_strings_with_output_partitioned_by_source(
    spark, tmp_path
):
    file_contents = {
        "prices": "A,1\n",
        "companies": 'ticker,x\n\nA,N/A\n B,"X,Y",,,,surplus\nC\n',
        "quotes": "A;1\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    profiles.profile_raw_files(
        spark, *(str(tmp_path / name) for name in (*file_contents, "out"))
    )
    companies = spark.read.parquet(str(tmp_path / "out/source=company_lines"))
    assert len(list(tmp_path.glob("out/source=*"))) == 3
    assert_rows(
        companies.filter("column_name IN ('exchange', 'name')"),
        ("exchange", 3, 1, 2, 3, 3, 3.0, "N/A", 1),
        ("name", 3, 3, 0, None, None, None, None, None),
    )
