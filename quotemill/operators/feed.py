"""Process price feed messages that upsert daily prices.

Messages are deduplicated per ticker and date by the latest `sent_at`, then the highest `feed_id`.
Deduplication is a max aggregation, so the result does not depend on input order or batching.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from quotemill.distributed.joins import join_lookup
from quotemill.functions.numbers import finite_or_null, pct_change
from quotemill.operators.selection import filter_valid_closes
from quotemill.storage.scratch import materialize

STOCK_DAY_KEY = ("ticker", "date")
MESSAGE_ORDER = ("sent_at", "feed_id")
_NEW_HIGH_CONDITION = "previous_high IS NULL OR close > previous_high"
_BUCKETS_PER_DAY = 256


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each ticker and date, preserving the input columns."""
    value_columns = [
        name for name in messages.columns if name not in STOCK_DAY_KEY + MESSAGE_ORDER
    ]
    latest_messages = (
        filter_valid_closes(messages)
        .groupBy(*STOCK_DAY_KEY)
        .agg(F.max(struct(*MESSAGE_ORDER, *value_columns)).alias("winner"))
    )
    return latest_messages.select(*STOCK_DAY_KEY, "winner.*").select(*messages.columns)


def drop_superseded_rows(existing: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Drop rows superseded by a message. All others are kept, including duplicates and rows with a null key."""
    return join_lookup(
        existing, latest_messages.select(*STOCK_DAY_KEY), STOCK_DAY_KEY, "left_anti"
    ).select(*existing.columns)


def to_merged_schema(prices: DataFrame) -> DataFrame:
    """Convert prices to the merged table schema, with `action` set to 'kept' and null message metadata."""
    message_metadata = {
        "sent_at": lit(None).cast("timestamp_ntz"),
        "feed_id": lit(None).cast("long"),
    }
    return prices.withColumns({"action": lit("kept"), **message_metadata})


def get_feed_changes(merged: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Return the messages to upsert: those with a new key or newer than the merged table's rows for their key.

    `action` is relative to the original prices: a row inserted by the feed stays 'inserted' when a
    later message corrects it.
    """
    existing = (
        join_lookup(
            merged, latest_messages.select(*STOCK_DAY_KEY), STOCK_DAY_KEY, "left_semi"
        )
        .groupBy(*STOCK_DAY_KEY)
        .agg(
            F.max(struct(*MESSAGE_ORDER)).alias("held_message"),
            bool_or(col("action") != "inserted").alias("in_original"),
        )
    )
    joined = latest_messages.join(existing, list(STOCK_DAY_KEY), "left")
    upserts = joined.filter(
        isnull("held_message") | (struct(*MESSAGE_ORDER) > col("held_message"))
    )
    action = when(col("in_original"), "updated").otherwise("inserted")
    return upserts.withColumn("action", action).select(*merged.columns)


def get_feed_corrections(prices: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each existing ticker and date where the feed would change a close, including a missing one.

    `old_close` is the highest of the changed closes, or null if none of them is finite.
    """
    latest_messages = materialize(
        get_latest_messages(messages.select(*STOCK_DAY_KEY, *MESSAGE_ORDER, "close"))
    )
    matched = join_lookup(
        prices.select(*STOCK_DAY_KEY, finite_or_null("close").alias("old_close")),
        latest_messages,
        STOCK_DAY_KEY,
    )
    changed = matched.filter(~col("old_close").eqNullSafe(col("close")))
    return (
        changed.groupBy(*latest_messages.columns)
        .agg(F.max("old_close").alias("old_close"))
        .select(
            *STOCK_DAY_KEY,
            "feed_id",
            datediff(col("sent_at").cast("date"), "date").alias("delay_days"),
            "old_close",
            col("close").alias("new_close"),
            pct_change("old_close", "close").alias("correction"),
        )
    )


def _filter_new_highs(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Update `previous_high` with the running max of preceding closes in `window`, and keep rows that exceed it."""
    preceding_max = F.max("close").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    updated = df.withColumn("previous_high", greatest("previous_high", preceding_max))
    return updated.filter(_NEW_HIGH_CONDITION)


def find_record_highs(messages: DataFrame) -> DataFrame:
    """Return each ticker's first message and every message that exceeds all earlier closes, with `previous_high`.

    To avoid sorting a ticker's full history, the high before each send date is computed from daily
    maxima. Messages above it are hashed into buckets. A new high for the day is also a new high in
    its bucket, so only the few per-bucket highs need to be sorted within each day.
    """
    sent_day_key = ["ticker", "sent_day"]
    valid_messages = filter_valid_closes(messages).withColumn(
        "sent_day", col("sent_at").cast("date")
    )
    daily_highs = valid_messages.groupBy(*sent_day_key).agg(
        F.max("close").alias("close"), lit(None).cast("double").alias("previous_high")
    )
    new_high_days = _filter_new_highs(
        daily_highs, Window.partitionBy("ticker").orderBy("sent_day")
    ).drop("close")
    candidates = (
        join_lookup(valid_messages, new_high_days, sent_day_key)
        .filter(_NEW_HIGH_CONDITION)
        .distinct()
    )

    bucket = pmod(xxhash64("feed_id"), lit(_BUCKETS_PER_DAY))
    bucket_highs = _filter_new_highs(
        candidates, Window.partitionBy(*sent_day_key, bucket).orderBy(*MESSAGE_ORDER)
    )
    record_highs = _filter_new_highs(
        bucket_highs, Window.partitionBy(*sent_day_key).orderBy(*MESSAGE_ORDER)
    )
    return record_highs.select(*messages.columns, "previous_high")
