"""Tests for the yearly, industry and trend reports using small inputs with hand-computed results."""

import pytest
from pyspark.sql.functions import col
from quotemill.operators import industry, trends, yearly
from quotemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    create_df,
    make_quote,
    collect_tuples,
    make_yearly_quotes,
)

# Synthetic test data; the last four lines are deliberately malformed.
QUOTES_CSV = """\
ticker;open;close;low;high;volume;date;exchange;name;sector;industry
AAA;11;12;10;13;300;2010-12-31;NYSE;Alpha, Inc.;TECH;CHIPS
AAA;9;10;8;11;100;2010-01-04;NYSE;Alpha, Inc.;TECH;CHIPS
AAA;14;15;13;16;200;2010-06-01;NYSE;Alpha, Inc.;TECH;CHIPS
BBB;41;40;39;42;400;2010-01-04;NASDAQ;Beta Corp;TECH;CHIPS
BBB;31;30;29;32;400;2010-12-30;NASDAQ;Beta Corp;TECH;CHIPS
CCC;0;0;0;1;10;2010-03-01;NYSE;Gamma;TECH;CHIPS
CCC;2;2;1;3;20;2010-09-01;NYSE;Gamma;TECH;CHIPS
DDD;5;5;4;6;3000000000;2010-05-05;NYSE;"Delta; Fund";;
ticker;open;close;low;high;volume;date;exchange;name;sector;industry
EEE;1;2;3
FFF;1;oops;1;1;1;2010-01-04;NYSE;Phi;TECH;CHIPS
GGG;1;1;1;1;1;2010-13-45;NYSE;Eta;TECH;CHIPS
"""

TRENDING_QUOTES = [
    *make_yearly_quotes("T1", {1999: 5, 2000: 10, 2001: -5, 2002: 20, 2003: 1}),
    *make_yearly_quotes("T2", {1999: 5, 2000: 10.04, 2001: -5, 2002: 20, 2003: 1}),
    *make_yearly_quotes("GAP", {2000: 10, 2001: -5, 2003: 20}),
    *make_yearly_quotes("LATER", {2001: 10, 2002: -5, 2003: 20}),
    *make_yearly_quotes("T5", {2000: -0.04, 2001: 0, 2002: 3}),
    *make_yearly_quotes("T6", {2000: 0.04, 2001: 0, 2002: 3}),
    *make_yearly_quotes("THIN", {2000: 10, 2002: 20}),
    *make_yearly_quotes("THIN", {2001: -5})[::2],
]


@pytest.fixture
def quote_file(tmp_path):
    (tmp_path / "quotes.csv").write_text(QUOTES_CSV)
    return str(tmp_path / "quotes.csv")


def test_leaders_use_unrounded_values_and_break_ties_by_smallest_ticker(spark):
    changes = {"A": -5.004, "C": -5.001, "B": -5.001}
    rows = [
        row
        for ticker, change in changes.items()
        for row in make_yearly_quotes(ticker, {2010: change})
    ]
    (report,) = industry.industry_yearly_report(create_df(spark, rows)).collect()
    assert (report.gainer_ticker, report.gainer_change, report.volume_ticker) == (
        "B",
        -5.0,
        "A",
    )


def test_conflicting_closes_order_by_date_then_close(spark):
    closes = [
        ("2010-01-04", 11.0),
        ("2010-01-04", 10.0),
        ("2010-12-31", 15.0),
        ("2010-12-31", 14.0),
    ]
    stats_df = yearly.stock_yearly_stats(
        create_df(spark, [make_quote("A", date, close) for date, close in closes])
    )
    assert stats_df.first().percentage_change == 50.0


def test_trend_runs_merge_only_groups_with_identical_members(spark):
    def collect_trend_runs(rows):
        return sorted(
            collect_tuples(
                trends.build_trend_runs(
                    trends.trend_groups(create_df(spark, rows))
                ).select("members", "changes")
            )
        )

    assert collect_trend_runs(TRENDING_QUOTES)[0] == (
        ["T1", "T2"],
        [10.0, -5.0, 20.0, 1.0],
    )
    runs_with_new_member = collect_trend_runs(
        TRENDING_QUOTES + make_yearly_quotes("T3", {2001: -5, 2002: 20, 2003: 1})
    )
    assert runs_with_new_member[:2] == [
        (["T1", "T2"], [10.0, -5.0, 20.0]),
        (["T1", "T2", "T3"], [-5.0, 20.0, 1.0]),
    ]


def test_trend_rule_is_configurable(spark):
    def collect_trend_groups(**rule_kwargs):
        groups_df = trends.trend_groups(
            create_df(spark, TRENDING_QUOTES), trends.TrendRule(**rule_kwargs)
        )
        return sorted(collect_tuples(groups_df.select("start_year", "members")))

    assert collect_trend_groups(since=1999, length=5) == [(1999, ["T1", "T2"])]
    assert collect_trend_groups(digits=None) == [(2001, ["T1", "T2"])]
    assert collect_trend_groups(min_rows=2)[0] == (2000, ["T1", "T2", "THIN"])


def test_trend_groups_are_independent_of_row_order_and_price_scale(spark, sample_dir):
    quotes_df = read_table(spark, sample_dir, "quotes")
    scaled_df = quotes_df.repartition(13, "volume").withColumn(
        "close", col("close") * 2
    )
    assert_same_rows(
        collect_tuples(trends.trend_groups(scaled_df)),
        collect_tuples(trends.trend_groups(quotes_df)),
    )
