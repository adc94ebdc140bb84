"""Find stocks with identical yearly changes over the same consecutive years.

Stocks are matched by grouping on (start year, changes), which avoids pairwise comparisons.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from quotemill.distributed.components import connected_components
from quotemill.distributed.joins import join_lookup
from quotemill.functions import measures
from quotemill.functions.dates import year_of
from quotemill.functions.numbers import pct_change, round_to
from quotemill.operators.selection import filter_since_year, filter_valid_closes
from quotemill.storage.scratch import materialize

GROUP_ORDER = ("start_year", "first_member")


@dataclass(frozen=True)
class TrendRule:
    """Parameters for trend matching.

    Attributes:
        since: The first year to include.
        length: The number of consecutive years.
        digits: The decimal places to round changes to, or `None` to leave them unrounded.
        min_rows: The minimum number of quotes per ticker and year.
    """

    since: int = 2000
    length: int = 3
    digits: int | None = 1
    min_rows: int = 3

    @property
    def change_columns(self) -> list[str]:
        return [f"change_{offset + 1}" for offset in range(self.length)]

    @property
    def pattern(self) -> list[str]:
        """The key columns that identify a trend."""
        return [*self.change_columns, "start_year"]


DEFAULT_RULE = TrendRule()
WHOLE_PERCENT_RULE = TrendRule(digits=0)


def get_year_endpoints(quotes: DataFrame, since: int, *extra_aggs: Column) -> DataFrame:
    """Return the `first` and `last` quote, `quote_rows` and any extra aggregates per ticker and year."""
    return (
        filter_since_year(filter_valid_closes(quotes), since)
        .groupBy("ticker", year_of())
        .agg(*measures.endpoints(), count("*").alias("quote_rows"), *extra_aggs)
    )


def build_consecutive_year_windows(changes: DataFrame, rule: TrendRule) -> DataFrame:
    """Build sliding windows of consecutive years per ticker, with `start_year`, `change_1`, `change_2`, etc."""
    ticker_window = Window.partitionBy("ticker").orderBy("year")
    lead_cols = {
        name: lead("change", offset).over(ticker_window)
        for offset, name in enumerate(rule.change_columns)
    }
    span = lead("year", rule.length - 1).over(ticker_window) - col("year") + 1
    windows = changes.withColumns({**lead_cols, "span": span}).filter(
        col("span") == rule.length
    )
    return windows.drop("change", "span").withColumnRenamed("year", "start_year")


def build_windows_from_endpoints(endpoints: DataFrame, rule: TrendRule) -> DataFrame:
    """Build trend windows from the `get_year_endpoints` rows that have enough quotes and a non-zero first close."""
    valid_years = endpoints.filter(
        (col("quote_rows") >= rule.min_rows) & (col("first.close") != 0)
    )
    change = round_to(pct_change("first.close", "last.close"), rule.digits)
    return build_consecutive_year_windows(
        valid_years.withColumn("change", change).drop("first", "last", "quote_rows"),
        rule,
    )


def build_trend_windows(quotes: DataFrame, rule: TrendRule = DEFAULT_RULE) -> DataFrame:
    """Build every ticker's overlapping windows of consecutive yearly changes, whether shared or not."""
    return build_windows_from_endpoints(get_year_endpoints(quotes, rule.since), rule)


def _select_group_columns(df: DataFrame, changes: Column) -> DataFrame:
    start_year = col("start_year")
    return df.select(
        "members",
        "start_year",
        sequence(start_year, start_year + size(changes) - 1).alias("years"),
        changes.alias("changes"),
        get("members", 0).alias("first_member"),
    )


def find_shared_trends(windows: DataFrame, rule: TrendRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per trend shared by two or more tickers, with its sorted `members`.

    Row size grows with group size. `build_trend_memberships` returns the same groups without arrays.
    """
    groups = windows.groupBy(*rule.pattern).agg(
        sort_array(collect_list("ticker")).alias("members")
    )
    return _select_group_columns(
        groups.filter(size("members") >= 2), array(*rule.change_columns)
    )


def trend_groups(quotes: DataFrame, rule: TrendRule = DEFAULT_RULE) -> DataFrame:
    """Build the trend report: groups of tickers with equal rounded changes from each year's first to last close."""
    return find_shared_trends(build_trend_windows(quotes, rule), rule)


def build_trend_groups_from_summary(
    summary: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Build the trend report from a stored `ticker_year_summary`, to try other rules without scanning daily rows."""
    endpoint_cols = (
        struct(col(f"{endpoint}_close").alias("close")).alias(endpoint)
        for endpoint in ("first", "last")
    )
    endpoints = summary.filter(col("year") >= rule.since).select(
        "ticker", "year", "quote_rows", *endpoint_cols
    )
    return find_shared_trends(build_windows_from_endpoints(endpoints, rule), rule)


def build_range_trend_groups(
    quotes: DataFrame, since: int = 2000, length: int = 3
) -> DataFrame:
    """Build the trend report on the unrounded range from lowest to highest close. One quote per year is enough."""
    rule = TrendRule(since=since, length=length)
    by_year = filter_since_year(filter_valid_closes(quotes), since).groupBy(
        "ticker", year_of()
    )
    close_ranges = by_year.agg(measures.close_range().alias("change")).filter(
        isnotnull("change")
    )
    return find_shared_trends(build_consecutive_year_windows(close_ranges, rule), rule)


def _member_name_aggregates() -> list[Column]:
    names = sort_array(collect_list(coalesce("name", "ticker")))
    return [F.min("ticker").alias("first_member"), names.alias("names")]


def build_company_trend_groups(
    quotes: DataFrame, rule: TrendRule = WHOLE_PERCENT_RULE
) -> DataFrame:
    """Build the trend report by company name, in whole percent by default. Two share classes count as two members."""
    endpoints = get_year_endpoints(quotes, rule.since, measures.company_name())
    groups = (
        build_windows_from_endpoints(endpoints, rule)
        .groupBy(*rule.pattern)
        .agg(*_member_name_aggregates())
    )
    shared_trends = groups.filter(size("names") >= 2)
    return shared_trends.select(
        *GROUP_ORDER, "names", array(*rule.change_columns).alias("changes")
    )


def find_longest_shared_trends(
    quotes: DataFrame, rule: TrendRule = WHOLE_PERCENT_RULE
) -> DataFrame:
    """Find maximal shared trends: those of at least `rule.length` years that cannot be extended for all members.

    The columns are `start_year`, `end_year`, `first_member`, the sorted `names` and the `changes`. Groups may overlap.
    """
    yearly = build_windows_from_endpoints(
        get_year_endpoints(quotes, rule.since, measures.company_name()),
        replace(rule, length=1),
    )
    run_id = col("start_year") - row_number().over(
        Window.partitionBy("ticker").orderBy("start_year")
    )
    run_window = Window.partitionBy("ticker", "stretch").orderBy("start_year")
    suffixes = yearly.withColumn("stretch", run_id).select(
        *("ticker", "name", "start_year"),
        lag("change_1").over(run_window).alias("before"),
        collect_list("change_1")
        .over(run_window.rowsBetween(0, Window.unboundedFollowing))
        .alias("ahead"),
    )
    suffixes = materialize(suffixes.filter(size("ahead") >= rule.length))
    candidates = suffixes.withColumn(
        "years", explode(sequence(lit(rule.length), size("ahead")))
    ).withColumns(
        {"changes": F.slice("ahead", 1, col("years")), "after": get("ahead", "years")}
    )

    def all_members_match(change_col: str) -> Column:
        return (count(change_col) == count("*")) & (
            F.min(change_col) == F.max(change_col)
        )

    trend_key = ["start_year", "changes"]
    is_maximal = (
        (count("*") >= 2) & ~all_members_match("before") & ~all_members_match("after")
    )
    maximal_trends = (
        candidates.groupBy(*trend_key)
        .agg(is_maximal.alias("is_longest"))
        .filter("is_longest")
        .select(*trend_key)
    )
    groups = (
        join_lookup(candidates, maximal_trends, trend_key, "left_semi")
        .groupBy(*trend_key)
        .agg(*_member_name_aggregates())
    )
    end_year = (col("start_year") + size("changes") - 1).alias("end_year")
    return groups.select("start_year", end_year, "first_member", "names", "changes")


def build_trend_runs(groups: DataFrame) -> DataFrame:
    """Merge groups that have the same members and consecutive start years into one row per run."""
    members_window = Window.partitionBy("first_member", "members").orderBy("start_year")
    with_run_ids = groups.withColumn(
        "run", col("start_year") - row_number().over(members_window)
    )
    runs = with_run_ids.groupBy("first_member", "members", "run").agg(
        F.min("start_year").alias("start_year"),
        sort_array(collect_list(struct("start_year", "changes")))["changes"].alias(
            "windows"
        ),
    )
    # Windows overlap, so take the first change from each earlier window and all changes from the last one.
    leading_changes = transform(
        F.slice("windows", 1, size("windows") - 1), lambda changes: changes[0]
    )
    return _select_group_columns(
        runs, concat(leading_changes, element_at("windows", -1))
    )


def build_trend_memberships(
    quotes: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Build the trend report with one row per member, for groups of any size. `first_member` labels the group."""
    windows = materialize(build_trend_windows(quotes, rule))
    groups = windows.groupBy(*rule.pattern).agg(
        F.min("ticker").alias("first_member"), count("*").alias("members")
    )
    memberships = join_lookup(windows, groups.filter(col("members") >= 2), rule.pattern)
    return memberships.select("ticker", *GROUP_ORDER, "members", *rule.change_columns)


def trend_families(quotes: DataFrame, rule: TrendRule = DEFAULT_RULE) -> DataFrame:
    """Find connected components of tickers linked by shared trends. `family` is the component's smallest ticker."""
    other_members = build_trend_memberships(quotes, rule).filter(
        col("ticker") != col("first_member")
    )
    edges = other_members.select(
        col("ticker").alias("node"), col("first_member").alias("parent")
    )
    members = connected_components(edges).toDF("ticker", "family")
    family_sizes = members.groupBy("family").agg(count("*").alias("family_size"))
    return join_lookup(members, family_sizes, ["family"]).select(
        "ticker", "family", "family_size"
    )
