"""Streaming industry and trend reports that support out-of-order quotes.

Both store one partial aggregate per stock and year, and recompute only the report rows affected
by each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from quotemill.distributed.joins import join_lookup
from quotemill.functions import measures
from quotemill.operators import industry, trends, yearly
from quotemill.storage.keyed_table import KeyedTable
from quotemill.storage.scratch import materialize
from quotemill.streaming.job import StreamJob, fold_batch

_ENDPOINTS_SCHEMA = "ticker string, year int, first struct<date:date,close:double>, last struct<date:date,close:double>"


def _merge_summaries(
    table: KeyedTable, batch_id: int, batch_summaries: DataFrame, sum_col: str
) -> None:
    fold_batch(
        table,
        batch_id,
        batch_summaries,
        lambda df: df.groupBy(*table.key).agg(*measures.merge_endpoints(sum_col)),
    )


class IndustryReport(StreamJob):
    """Track each industry's yearly change, top gainer and most traded stock."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.stocks = self.table(
            "stocks",
            f"{_ENDPOINTS_SCHEMA}, sector string, industry string, volume long",
            "ticker",
            *industry.INDUSTRY_YEAR_KEY,
        )
        self.report = self.table(
            "report",
            "sector string, industry string, year int, industry_change double, "
            "gainer_ticker string, gainer_change double, volume_ticker string, volume long",
            *industry.INDUSTRY_YEAR_KEY,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        quotes = stream.select(
            "ticker", "date", "close", "volume", *industry.INDUSTRY_KEY
        )
        return quotes.writeStream.foreachBatch(self._update)

    def result(self) -> DataFrame:
        return self.report.read()

    def _update(self, quotes: DataFrame, batch_id: int) -> None:
        _merge_summaries(
            self.stocks, batch_id, industry.industry_stocks(quotes), "volume"
        )
        stocks = self.stocks.changes(batch_id)
        if batch_id > 0:
            affected_keys = stocks.select(*self.report.key).distinct()
            stocks_in_period = self.stocks.read().filter(
                self.stocks.in_period_of(stocks)
            )
            stocks = join_lookup(
                stocks_in_period, affected_keys, self.report.key, "left_semi"
            )
        self.report.upsert(
            industry.aggregate_industry_metrics(
                stocks, industry.industry_change(), labels=["ticker"]
            ),
            batch_id,
        )


class TrendGroups(StreamJob):
    """Maintain groups of tickers that share a trend, deleting groups invalidated by later data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: trends.TrendRule = trends.DEFAULT_RULE,
    ):
        super().__init__(spark, path)
        self.rule = rule
        self.stocks = self.table(
            "stocks", f"{_ENDPOINTS_SCHEMA}, quote_rows long", *yearly.STOCK_YEAR_KEY
        )
        changes_ddl = ", ".join(f"{name} double" for name in rule.change_columns)
        self.windows = self.table(
            "windows",
            f"ticker string, start_year int, {changes_ddl}",
            "ticker",
            "start_year",
        )
        self.groups = self.table(
            "groups",
            "members array<string>, start_year int, years array<int>, changes array<double>, first_member string",
            "start_year",
            "changes",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("ticker", "date", "close").writeStream.foreachBatch(
            self._update
        )

    def result(self) -> DataFrame:
        return self.groups.read()

    def _update(self, quotes: DataFrame, batch_id: int) -> None:
        _merge_summaries(
            self.stocks,
            batch_id,
            trends.get_year_endpoints(quotes, self.rule.since),
            "quote_rows",
        )
        changed_stocks = self.stocks.changes(batch_id)
        if batch_id == 0:
            self.windows.upsert(
                trends.build_windows_from_endpoints(changed_stocks, self.rule), batch_id
            )
            self.groups.upsert(
                trends.find_shared_trends(self.windows.changes(batch_id), self.rule),
                batch_id,
            )
            return
        start_years = explode(
            sequence(col("year") - self.rule.length + 1, "year")
        ).alias("start_year")
        affected_keys = materialize(
            changed_stocks.select("ticker", start_years).distinct()
        )
        self._update_windows(changed_stocks, affected_keys, batch_id)
        self._update_groups(affected_keys, batch_id)

    def _update_windows(
        self, changed_stocks: DataFrame, affected_keys: DataFrame, batch_id: int
    ) -> None:
        """Recompute windows containing a changed stock-year, using only the surrounding years of those tickers."""
        stocks_in_period = self.stocks.read().filter(
            self.stocks.in_period_of(changed_stocks, margin=self.rule.length - 1)
        )
        endpoints = join_lookup(
            stocks_in_period,
            changed_stocks.select("ticker").distinct(),
            ["ticker"],
            "left_semi",
        )
        windows = trends.build_windows_from_endpoints(endpoints, self.rule).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        self.windows.upsert(windows, batch_id, delete=affected_keys)

    def _update_groups(self, affected_keys: DataFrame, batch_id: int) -> None:
        """Recompute groups matching an affected window's previous or current pattern. No other group can change."""
        rule = self.rule
        period_filter = self.windows.in_period_of(affected_keys)
        previous_windows = join_lookup(
            self.windows.read(before=batch_id).filter(period_filter),
            affected_keys,
            affected_keys.columns,
            "left_semi",
        )
        patterns = materialize(
            previous_windows.unionByName(self.windows.changes(batch_id))
            .select(*rule.pattern)
            .distinct()
        )
        members = join_lookup(
            self.windows.read().filter(period_filter),
            patterns,
            rule.pattern,
            "left_semi",
        )
        group_keys = patterns.select(
            "start_year", array(*rule.change_columns).alias("changes")
        )
        self.groups.upsert(
            trends.find_shared_trends(members, rule), batch_id, delete=group_keys
        )
