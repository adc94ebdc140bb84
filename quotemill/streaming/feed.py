"""Incrementally maintained views of the price feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from quotemill import schemas
from quotemill.functions import measures
from quotemill.functions.dates import year_of
from quotemill.functions.numbers import finite_or_null, pct_change
from quotemill.operators import feed, yearly
from quotemill.storage import folders
from quotemill.streaming.job import StreamJob, fold_batch
from quotemill.streaming.message_log import MessageLog


class LatestPrices(StreamJob):
    """Track each stock's latest close and its change from the previous close.

    State holds only the latest message for each of a ticker's two most recent dates,
    since older dates can never affect the result again.
    """

    _MESSAGE = schemas.build_schema(
        "ticker", "date", *feed.MESSAGE_ORDER, "close", "volume"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.board = self.table(
            "board",
            f"ticker string, days array<{self._MESSAGE.simpleString()}>",
            "ticker",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def aggregate_latest_days(messages: DataFrame) -> DataFrame:
            date_rank = row_number().over(
                Window.partitionBy("ticker").orderBy(desc("date"))
            )
            latest_messages = (
                feed.get_latest_messages(messages)
                .withColumn("age", date_rank)
                .filter(col("age") <= 2)
            )
            days = sort_array(collect_list(struct(*self._MESSAGE.names)), asc=False)
            return latest_messages.groupBy("ticker").agg(days.alias("days"))

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            fold_batch(
                self.board,
                batch_id,
                aggregate_latest_days(messages),
                lambda df: aggregate_latest_days(df.select(inline("days"))),
            )

        return stream.select(*self._MESSAGE.names).writeStream.foreachBatch(
            process_batch
        )

    def result(self) -> DataFrame:
        latest = get("days", 0)
        previous = get("days", 1)
        return self.board.read().select(
            "ticker",
            *(
                latest[name].alias(name)
                for name in ("date", "feed_id", "close", "volume")
            ),
            previous["close"].alias("previous_close"),
            pct_change(previous["close"], latest["close"]).alias("daily_change"),
        )


class StockYearlyStats(StreamJob):
    """Maintain the yearly stock report from the feed, with corrections overwriting earlier daily records.

    A correction can invalidate a yearly minimum or maximum, so each stock-year retains the latest
    record for every date (at most 366).
    """

    _DAY = schemas.build_schema(
        "date", *feed.MESSAGE_ORDER, "close", "low", "high", "volume"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        metrics_ddl = ", ".join(f"{name} double" for name in yearly.STOCK_METRICS)
        schema = f"ticker string, year int, {metrics_ddl}, days array<{self._DAY.simpleString()}>"
        self.stats = self.table("stats", schema, *yearly.STOCK_YEAR_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def aggregate_yearly_stats(messages: DataFrame) -> DataFrame:
            by_stock_year = feed.get_latest_messages(messages).groupBy(
                "ticker", year_of()
            )
            return by_stock_year.agg(
                *measures.stock_metrics(),
                collect_list(struct(*self._DAY.names)).alias("days"),
            )

        def merge(yearly_stats: DataFrame) -> DataFrame:
            return aggregate_yearly_stats(yearly_stats.select("ticker", inline("days")))

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            fold_batch(self.stats, batch_id, aggregate_yearly_stats(messages), merge)

        return stream.select("ticker", *self._DAY.names).writeStream.foreachBatch(
            process_batch
        )

    def result(self) -> DataFrame:
        return self.stats.read().drop("days")


class RecordHighs(StreamJob):
    """Generate alerts for messages whose close exceeds every previously sent close for that stock.

    State holds only a ticker's first message and its still-valid record highs. A late message can
    invalidate a record high, but can never turn a discarded message into one.
    """

    _MESSAGE = schemas.build_schema("feed_id", "ticker", "date", "close", "sent_at")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.records = self.table(
            "records", f"{self._MESSAGE.toDDL()}, previous_high double", "ticker"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def merge(record_highs: DataFrame) -> DataFrame:
            return feed.find_record_highs(record_highs.drop("previous_high"))

        def process_batch(messages: DataFrame, batch_id: int) -> None:
            fold_batch(self.records, batch_id, feed.find_record_highs(messages), merge)

        return stream.select(*self._MESSAGE.names).writeStream.foreachBatch(
            process_batch
        )

    def result(self) -> DataFrame:
        alerts = self.records.read().filter(isnotnull("previous_high"))
        return alerts.select("feed_id", "ticker", "date", "close", "previous_high")


class FeedLateness(StreamJob):
    """Count deliveries and distinct messages per send date, including how many messages were invalid or late."""

    _COUNTS = ("deliveries", "messages", "unusable", "late")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        message_schema = "feed_id long, sent_day date, unusable boolean, delay int"
        self.messages = MessageLog(
            spark, folders.join(path, "messages"), message_schema
        )
        counts_ddl = ", ".join(f"{name} long" for name in self._COUNTS)
        self.days = self.table(
            "days", f"sent_day date, {counts_ddl}, max_delay_days int", "sent_day"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sent_day = col("sent_at").cast("date")
        deliveries = stream.select(
            "feed_id",
            sent_day.alias("sent_day"),
            (
                isnull("ticker") | isnull("date") | finite_or_null("close").isNull()
            ).alias("unusable"),
            datediff(sent_day, "date").alias("delay"),
        )
        return deliveries.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.days.read()

    def _update(self, deliveries: DataFrame, batch_id: int) -> None:
        # Each delivery adds a row with only sent_day set. A first delivery also adds a row with all message columns.
        new_messages = self.messages.append_new(deliveries, batch_id)
        events = new_messages.unionByName(
            deliveries.select("sent_day"), allowMissingColumns=True
        )
        batch_metrics = events.groupBy("sent_day").agg(
            count_if(isnull("feed_id")).alias("deliveries"),
            count("feed_id").alias("messages"),
            count_if("unusable").alias("unusable"),
            count_if(col("delay") > 1).alias("late"),
            F.max("delay").alias("max_delay_days"),
        )
        fold_batch(self.days, batch_id, batch_metrics, self._added_up)

    def _added_up(self, metrics: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self._COUNTS)
        return metrics.groupBy("sent_day").agg(
            *sum_exprs, F.max("max_delay_days").alias("max_delay_days")
        )
