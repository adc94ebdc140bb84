"""Apply the price feed to stored tables incrementally. After the first run, only changes are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill import schemas
from quotemill.distributed.joins import join_lookup
from quotemill.functions.dates import year_of
from quotemill.operators import feed, yearly
from quotemill.operators.selection import filter_valid_closes
from quotemill.storage import folders
from quotemill.storage.keyed_table import KeyedTable
from quotemill.storage.scratch import materialize, stored

_DAILY_COLUMNS = ("ticker", "date", "close", "low", "high", "volume")


def merged_prices_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the merged prices table, which records each row's feed `action` and source message."""
    schema = (
        f"{schemas.PRICES.toDDL()}, action string, sent_at timestamp_ntz, feed_id long"
    )
    return KeyedTable(spark, path, schema, feed.STOCK_DAY_KEY, time_key="date")


def yearly_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the yearly stock statistics table. `old_change` is the percentage change before any feed updates."""
    metrics_ddl = ", ".join(
        f"{name} double" for name in ("old_change", *yearly.STOCK_METRICS)
    )
    return KeyedTable(
        spark, path, f"ticker string, year int, {metrics_ddl}", yearly.STOCK_YEAR_KEY
    )


def merge_price_feed(
    prices: DataFrame, price_feed: DataFrame, table_path: str
) -> DataFrame:
    """Upsert feed messages into the merged prices table, initialized from `prices`, and return its contents.

    Each row records its source message, so the merge is idempotent and feed batches can be applied in any order.
    """
    table = merged_prices_table(prices.sparkSession, table_path)
    latest_messages = materialize(feed.get_latest_messages(price_feed))
    if not table.versions():
        base_prices = feed.to_merged_schema(prices)
        table.upsert(
            feed.drop_superseded_rows(base_prices, latest_messages).union(
                feed.get_feed_changes(base_prices, latest_messages)
            )
        )
    else:
        table.upsert(
            feed.get_feed_changes(
                table.read().filter(table.in_period_of(latest_messages)),
                latest_messages,
            )
        )
    return table.read().select(*schemas.PRICES.names, "action")


def _upsert_latest_messages(price_feed: DataFrame, path: str) -> DataFrame:
    """Upsert the latest message per stock and day, and return all current messages for the affected stock-years."""
    schema = schemas.build_schema(*_DAILY_COLUMNS, *feed.MESSAGE_ORDER)
    table = KeyedTable(
        price_feed.sparkSession,
        path,
        f"{schema.toDDL()}, year int",
        yearly.STOCK_YEAR_KEY,
        time_key="year",
    )
    latest_messages = feed.get_latest_messages(
        price_feed.select(*schema.names, year_of())
    )
    if table.versions():
        latest_messages = materialize(latest_messages)
        affected_keys = latest_messages.select(*table.key).distinct()
        existing_messages = join_lookup(
            table.read().filter(table.in_period_of(latest_messages)),
            affected_keys,
            table.key,
            "left_semi",
        )
        latest_messages = feed.get_latest_messages(
            latest_messages.unionByName(existing_messages)
        )
    return table.changes(table.upsert(latest_messages))


def refresh_yearly_stats(
    prices: DataFrame, price_feed: DataFrame, table_path: str
) -> DataFrame:
    """Recompute, upsert and return statistics for the stock-years affected by the feed.

    The first run stores statistics for all of `prices`. The latest message per stock and day is stored with the
    table, so the refresh is idempotent and feed batches can be applied in any order.
    """
    table = yearly_stats_table(prices.sparkSession, table_path)
    join_keys = list(yearly.STOCK_YEAR_KEY)
    if not table.versions():
        stats = yearly.stock_yearly_stats(prices, described_by=())
        table.upsert(stats.withColumn("old_change", col("percentage_change")))

    latest_messages = _upsert_latest_messages(
        price_feed, folders.join(table_path, "messages")
    )
    affected_keys = latest_messages.select(*join_keys).distinct()
    affected_prices = stored(
        join_lookup(
            filter_valid_closes(prices).select(*_DAILY_COLUMNS, year_of()),
            affected_keys,
            join_keys,
            "left_semi",
        )
    )
    merged_prices = feed.drop_superseded_rows(affected_prices, latest_messages).union(
        latest_messages.select(*affected_prices.columns)
    )
    old_stats, new_stats = (
        yearly.stock_yearly_stats(df.drop("year"), described_by=())
        for df in (affected_prices, merged_prices)
    )
    old_changes = old_stats.select(
        *join_keys, col("percentage_change").alias("old_change")
    )
    return table.changes(table.upsert(new_stats.join(old_changes, join_keys, "left")))
