"""Tests that load and update jobs produce the same table across full, incremental, repeated and restarted runs."""

import datetime

import pytest
from pyspark.sql.functions import hour, lit

from quotemill import schemas
from quotemill.jobs import loading, updates
from quotemill.operators import yearly
from quotemill.operators.feed import get_feed_corrections
from quotemill.plans import quality_sql
from quotemill.sources.formats import FormatError
from quotemill.sources.tables import read_table
from quotemill.storage import catalog, folders
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_date,
    create_df,
    make_quote,
    stopping_before_publishing,
    collect_tuples,
)

VALID_LINE = "AAA;9;10;8;11;100;2010-01-04;NYSE;Alpha;TECH;CHIPS\n"


def test_each_file_is_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    table_dir = tmp_path / "it's a table"
    landing_dir.mkdir()

    def run_load():
        return sorted(
            collect_tuples(
                loading.load_table(
                    spark,
                    str(landing_dir),
                    "loaded_quotes",
                    str(table_dir),
                    files_per_load=1,
                )
            )
        )

    (landing_dir / "a.csv").write_text(VALID_LINE * 2)
    (landing_dir / "junk.csv").write_text("no quote here\n")
    initial_summary = [
        ("a.csv", 2, 1, parse_date("2010-01-04"), parse_date("2010-01-04")),
        ("junk.csv", 0, 0, None, None),
    ]
    assert run_load() == initial_summary
    original_files = set(table_dir.rglob("part-*"))
    assert run_load() == initial_summary
    assert set(table_dir.rglob("part-*")) == original_files

    (landing_dir / "later.csv").write_text(
        VALID_LINE + VALID_LINE.replace("AAA", "aaa").replace("2010", "2011")
    )
    with stopping_before_publishing("load-"), pytest.raises(InterruptedError):
        run_load()
    assert spark.table("loaded_quotes").count() == 2

    catalog.drop_table(spark, "loaded_quotes")
    assert run_load() == [
        *initial_summary,
        ("later.csv", 2, 2, parse_date("2010-01-04"), parse_date("2011-01-04")),
    ]
    assert spark.table("loaded_quotes").columns[:11] == schemas.QUOTES.names
    assert original_files < set(table_dir.rglob("part-*"))


def write_input_file(input_dir, text: str) -> str:
    input_dir.mkdir()
    (input_dir / "quotes.csv").write_text(text)
    return str(input_dir)


def test_loads_files_with_same_name_and_preserves_table_location(spark, tmp_path):
    loading.load_table(
        spark,
        write_input_file(tmp_path / "d1", VALID_LINE),
        "moved_quotes",
        str(tmp_path / "first"),
    )
    load_summary_df = loading.load_table(
        spark,
        write_input_file(tmp_path / "d2", VALID_LINE * 2),
        "moved_quotes",
        str(tmp_path / "second"),
    )
    assert sorted(
        (row.file_name[-13:], row.loaded_rows) for row in load_summary_df.collect()
    ) == [
        ("d1/quotes.csv", 1),
        ("d2/quotes.csv", 2),
    ]
    assert spark.table("moved_quotes").count() == 3
    assert not (tmp_path / "second").exists()


@pytest.mark.parametrize(
    ("file_format", "folder_per"),
    [("parquet", None), ("orc", "exchange"), ("csv", None)],
)
def test_append_preserves_rows_and_layout_of_preexisting_table(
    spark, tmp_path, monkeypatch, file_format, folder_per
):
    table_name = f"elsewhere_{file_format}"
    existing_rows = [
        make_quote("AAA", "2001-01-01", 1.0, exchange="OTC"),
        make_quote(None, None, None),
    ]
    reordered_df = create_df(spark, existing_rows).select(
        *reversed(schemas.QUOTES.names)
    )
    reordered_df.write.saveAsTable(
        table_name, file_format, partitionBy=folder_per, sep="|"
    )
    original_columns = spark.table(table_name).columns
    first_input_dir = write_input_file(tmp_path / "d1", VALID_LINE)
    assert (
        loading.load_table(spark, first_input_dir, table_name, str(tmp_path / "unused"))
        .first()
        .loaded_rows
        == 1
    )

    def interrupt_if_files_staged(spark, source, *_, **__):
        if list(folders.iter_data_files(spark, source)):
            raise InterruptedError

    comma_delimited_dir = write_input_file(
        tmp_path / "d2", VALID_LINE.replace(";", ",") * 2
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "move_files", interrupt_if_files_staged)
        loading.append_to_table(spark, table_name, [comma_delimited_dir], separator=",")
    expected_rows = [
        ("AAA", 1, 4, parse_date("2001-01-01"), parse_date("2010-01-04"), 400),
        (None, 1, 1, None, None, 100),
    ]
    assert_same_rows(
        collect_tuples(
            loading.append_to_table(
                spark, table_name, [first_input_dir, comma_delimited_dir]
            )
        ),
        expected_rows,
    )
    assert spark.table(table_name).columns == original_columns


def test_append_rejects_schema_mismatch_without_modifying_table(spark, tmp_path):
    table_dir = tmp_path / "table"
    catalog.materialize_table(
        create_df(spark, []).withColumn("date", lit("today")),
        "unfit_quotes",
        str(table_dir),
    )
    original_files = set(table_dir.rglob("*"))
    with pytest.raises(FormatError, match="does not have the columns"):
        loading.append_to_table(
            spark, "unfit_quotes", [write_input_file(tmp_path / "d1", VALID_LINE)]
        )
    assert set(table_dir.rglob("*")) == original_files


def test_price_feed_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    prices_df = read_table(spark, awkward_dir, "prices")
    feed_df = read_table(spark, awkward_dir, "price_feed")
    is_late_in_day = hour("sent_at") > 12
    initial_rows = collect_tuples(
        updates.merge_price_feed(
            prices_df, feed_df.filter(is_late_in_day), str(tmp_path)
        )
    )

    with stopping_before_publishing("version=1"), pytest.raises(InterruptedError):
        updates.merge_price_feed(
            prices_df, feed_df.filter(~is_late_in_day), str(tmp_path)
        )
    stored_df = updates.merged_prices_table(spark, str(tmp_path)).read()
    assert_same_rows(collect_tuples(stored_df.drop("sent_at", "feed_id")), initial_rows)

    for batch_df in (feed_df.filter(~is_late_in_day), feed_df):
        merged_df = updates.merge_price_feed(prices_df, batch_df, str(tmp_path))
        assert_matches_sql(merged_df, quality_sql.MERGED_PRICES, awkward_dir)
    assert updates.merged_prices_table(spark, str(tmp_path)).changes(2).isEmpty()


def test_incremental_stats_refresh_matches_full_recomputation(
    spark, awkward_dir, tmp_path
):
    prices_df = read_table(spark, awkward_dir, "prices")
    feed_df = read_table(spark, awkward_dir, "price_feed")
    merged_df = updates.merge_price_feed(prices_df, feed_df, str(tmp_path / "prices"))
    expected_rows = collect_tuples(
        yearly.stock_yearly_stats(merged_df, described_by=())
    )
    stats_table = updates.yearly_stats_table(spark, str(tmp_path / "stats"))

    updates.refresh_yearly_stats(
        prices_df, feed_df.filter(hour("sent_at") > 12), stats_table.path
    )
    for _ in range(2):
        refreshed_df = updates.refresh_yearly_stats(
            prices_df, feed_df, stats_table.path
        )
        assert (
            0
            < assert_matches_sql(
                refreshed_df, quality_sql.REFRESHED_YEARLY_STATS, awkward_dir
            )
            < len(expected_rows)
        )
        assert_same_rows(
            collect_tuples(stats_table.read().drop("old_change")), expected_rows
        )


def create_prices_df(spark, closes: list[tuple[str, float | None]]):
    return create_df(
        spark, [make_quote("A", date, close) for date, close in closes], schemas.PRICES
    )


def create_price_feed_df(spark, messages: list[tuple[int, str, float]]):
    sent_at = datetime.datetime(2011, 1, 1)
    rows = [
        make_quote("A", date, close, feed_id=feed_id, sent_at=sent_at)
        for feed_id, date, close in messages
    ]
    return create_df(spark, rows, schemas.PRICE_FEED)


@pytest.mark.parametrize("order", [1, -1])
def test_refresh_retains_previous_messages_and_uses_updated_prices(
    spark, tmp_path, order
):
    first_batch, second_batch = [
        [(2, "2010-06-01", 50.0)],
        [(1, "2010-06-01", 99.0), (3, "2010-12-31", 20.0)],
    ][::order]
    original_prices_df, updated_prices_df = (
        create_prices_df(spark, [("2010-01-04", 10.0), ("2010-12-01", last_close)])
        for last_close in (11.0, 15.0)
    )
    assert (
        updates.refresh_yearly_stats(
            original_prices_df, create_price_feed_df(spark, first_batch), str(tmp_path)
        )
        .first()
        .old_change
        == 10.0
    )
    refreshed_df = updates.refresh_yearly_stats(
        updated_prices_df, create_price_feed_df(spark, second_batch), str(tmp_path)
    )
    assert collect_tuples(refreshed_df) == [("A", 2010, 50.0, 100.0, 10.0, 50.0, 100.0)]


def test_detects_correction_when_any_stored_close_for_date_differs(spark):
    closes_by_date = {
        "2010-12-28": [10.0, 10.0],
        "2010-12-29": [10.0, 8.0, 5.0],
        "2010-12-30": [None],
        "2010-12-31": [],
    }
    prices_df = create_prices_df(
        spark,
        [(date, close) for date, closes in closes_by_date.items() for close in closes],
    )
    corrections_df = get_feed_corrections(
        prices_df,
        create_price_feed_df(
            spark,
            [(feed_id, date, 10.0) for feed_id, date in enumerate(closes_by_date)],
        ),
    )
    assert sorted(collect_tuples(corrections_df)) == [
        ("A", parse_date("2010-12-29"), 1, 3, 8.0, 10.0, 25.0),
        ("A", parse_date("2010-12-30"), 2, 2, None, 10.0, None),
    ]
