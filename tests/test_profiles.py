"""Compare approximate aggregates with exact results, and test profile alerts on a synthetic table."""

import bisect

import pytest
from pyspark.sql.functions import expr

from quotemill import schemas
from quotemill.operators import profiling, sketches
from quotemill.plans import profiles, profiles_sql
from quotemill.session import create_small_dataframe
from quotemill.sources.tables import read_table
from tests.support import connect_duckdb, collect_tuples

TRADED_QUOTES_SQL = """(
    SELECT *, year(date) AS year FROM quotes WHERE ticker NOTNULL AND date NOTNULL AND volume > 0 AND sector <> '')"""

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_column_distinct_counts(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT column_name, (SELECT count(*) FROM quotes) - missing, distinct_values
        FROM ({profiles_sql.COLUMN_PROFILES}) WHERE source = 'quotes'
        UNION ALL
        SELECT 'ticker_date', count(*), count(DISTINCT (ticker, date))
        FROM quotes WHERE ticker <> '' AND date NOTNULL""")
    expected = [
        (name, count, about(distinct_count))
        for name, count, distinct_count in sorted(exact.fetchall())
    ]
    assert (
        sorted(collect_tuples(profiles.approx_column_distincts(spark, data_dir)))
        == expected
    )


def test_approx_yearly_quantiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT sector, year(date), measure, list(v ORDER BY v)
        FROM (SELECT *, unnest(['close', 'volume']) AS measure, unnest([close, volume]) AS v FROM quotes)
        WHERE date NOTNULL AND sector <> '' AND isfinite(v) GROUP BY ALL""")
    exact = {tuple(key): values for *key, values in groups.fetchall()}
    estimates = profiles.approx_yearly_quantiles(spark, data_dir).collect()
    assert sorted(row[:4] for row in estimates) == sorted(
        (*key, len(values)) for key, values in exact.items()
    )
    for row in estimates:
        values = exact[row[:3]]
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:], strict=True):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            tolerance = 0.01 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_approx_frequent_values(spark, data_dir):
    counts = connect_duckdb(data_dir).sql("""
        SELECT name, value, count(*), (SELECT count(*) FROM quotes)
        FROM (UNPIVOT (SELECT ticker, name AS company, sector, industry FROM quotes) ON *)
        WHERE value <> '' GROUP BY name, value""")
    exact = {
        (name.replace("company", "name"), value): (count, total)
        for name, value, count, total in counts.fetchall()
    }
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(profiles.approx_frequent_values(spark, data_dir))
    }
    assert set(estimates) >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, estimate in estimates.items():
        count, total = exact[key]
        assert count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total


def test_frequent_value_is_detected_in_high_cardinality_column(spark):
    ticker = expr(
        "CASE WHEN id < 3000 THEN 'EARLY' WHEN id % 250 = 0 THEN 'MINOR' ELSE string(id) END"
    )
    df = spark.range(0, 300_000, numPartitions=4).select(ticker.alias("ticker"))
    actual = sketches.approx_frequent_values(df, ("ticker",))
    assert collect_tuples(actual) == [
        ("ticker", "EARLY", pytest.approx(3000, abs=1500))
    ]


def test_approx_active_tickers(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT a.sector, a.year, sum(rows) FILTER (b.year = a.year), count(*) FILTER (b.year = a.year),
               count(DISTINCT ticker) FILTER (b.year >= a.year - 2), count(DISTINCT ticker)
        FROM (SELECT DISTINCT sector, year FROM {TRADED_QUOTES_SQL}) a
        JOIN (SELECT sector, year, ticker, count(*) AS rows FROM {TRADED_QUOTES_SQL} GROUP BY ALL) b
          ON a.sector = b.sector AND b.year <= a.year
        GROUP BY a.sector, a.year""")
    expected = [(*row[:3], *map(about, row[3:])) for row in sorted(exact.fetchall())]
    assert (
        sorted(collect_tuples(profiles.approx_active_tickers(spark, data_dir)))
        == expected
    )


def test_approx_active_tickers_over_arbitrary_year_range(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"SELECT sector, count(DISTINCT ticker) FROM {TRADED_QUOTES_SQL} WHERE year BETWEEN 2003 AND 2011 GROUP BY sector"
    )
    ticker_sketches = sketches.build_active_ticker_sketches(
        read_table(spark, data_dir, "quotes")
    )
    estimates = dict(
        collect_tuples(
            sketches.approx_active_tickers_between(ticker_sketches, 2003, 2011)
        )
    )
    assert estimates == {sector: about(count) for sector, count in exact.fetchall()}


def test_alerts(spark):
    rows = [
        (
            f"id{n}",
            "same",
            "Café Inc. " if n == 0 else "Big big Inc",
            None,
            n - 1.0 if n < 2 else None,
            n % 2,
        )
        for n in range(60)
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "id string, fixed string, name string, void string, price double, flag long",
    )
    profile = {
        row.column_name: row for row in profiling.profile_alerts({"t": df}).collect()
    }
    assert {name: row.alerts for name, row in profile.items()} == {
        "id": "unique,high_cardinality",
        "fixed": "constant",
        "name": "imbalanced,padded_text",
        "void": "empty,often_missing",
        "price": "unique,often_missing,many_zeros,negative_values",
        "flag": "many_zeros",
    }
    name_profile = profile["name"]
    assert (name_profile.words, name_profile.distinct_words, name_profile.top_word) == (
        59 * 3 + 2,
        3,
        "big",
    )
    assert (
        name_profile.characters,
        name_profile.top_character,
        name_profile.non_ascii_values,
    ) == (59 * 11 + 10, " ", 1)
    assert (profile["flag"].imbalance, profile["flag"].words) == (0.0, None)


def test_alerts_cover_every_column(spark, awkward_dir):
    columns = [
        (table, name)
        for table in ("prices", "companies", "quotes")
        for name in schemas.TABLES[table].names
    ]
    assert sorted(
        row[:2] for row in collect_tuples(profiles.profile_alerts(spark, awkward_dir))
    ) == sorted(columns)
