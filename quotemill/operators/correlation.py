"""Find pairs of stocks in the same industry with strongly correlated daily returns.

Stocks are grouped into blocks with similar quote frequency and date range. A block pair (a tile) is evaluated only if
the blocks share enough periods, which never prunes a qualifying stock pair. Each task computes a tile's correlations
by matrix multiplication, one strip (a slice of rows) of each block at a time. A series is shuffled once per tile, so
block size scales with the data and the block count stays constant until blocks reach the per-task size limit. Rows are
emitted only for pairs that can qualify.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    covar_pop,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    shiftleft,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from quotemill.distributed.joins import join_lookup
from quotemill.distributed.ordering import with_running_total
from quotemill.operators.industry import INDUSTRY_KEY
from quotemill.operators.selection import (
    filter_classified,
    compute_filtered_log_returns,
)
from quotemill.session import get_shuffle_partitions
from quotemill.storage.scratch import stored

STOCKS_PER_BLOCK = 128
_TOTAL_BLOCKS = 64
_BLOCKS_PER_INDUSTRY = 16
# A block's weight is an upper bound on its number of returns, which take 16 bytes each.
_MAX_BLOCK_WEIGHT = 6_000_000
_RETURNS_PER_TASK = 2_000_000
_PERIODS_PER_STEP = 2_000
# A variance this small relative to the mean square may be rounding error, so the correlation is recomputed.
_VARIANCE_TOLERANCE = 1e-6
_STOCK_KEY = ("ticker", *INDUSTRY_KEY)
_PAIRS_SCHEMA = "sector string, industry string, ticker_a string, ticker_b string, paired_returns long, correlation double"


def build_return_series(quotes: DataFrame, min_returns: int) -> DataFrame:
    """Build one row per stock with enough `returns`, along with `periods`, `length`, `cadence` and the median `day`.

    Each period is encoded from its duration and end date. Returns are centered on their median, which leaves
    correlations unchanged and preserves precision in the sums for low-variance funds.
    """
    gap_days = datediff("date", "previous_date")
    period = shiftleft(gap_days.cast("long"), 32) + unix_date("date")
    entries = collect_list(
        struct("log_return", period.alias("period"), gap_days.alias("days"), "date")
    )
    by_stock = compute_filtered_log_returns(
        filter_classified(quotes), *INDUSTRY_KEY, max_gap_days=None
    ).groupBy(*_STOCK_KEY)
    series = by_stock.agg(entries.alias("entries")).filter(
        F.size("entries") >= min_returns
    )
    median_index = expr("size(entries) div 2").cast("int")
    medians = {
        name: get(sort_array(f"entries.{name}"), median_index)
        for name in ("log_return", "days", "date")
    }
    # Repeat the median in an array so Spark does not re-sort the series for every element.
    repeated_median = array_repeat(medians["log_return"], F.size("entries"))
    return series.select(
        *_STOCK_KEY,
        col("entries.period").alias("periods"),
        zip_with(
            "entries.log_return", repeated_median, lambda value, median: value - median
        ).alias("returns"),
        F.size("entries").cast("long").alias("length"),
        F.round(log2(medians["days"])).alias("cadence"),
        medians["date"].alias("day"),
    )


def assign_blocks(series: DataFrame, stocks_per_block: int) -> DataFrame:
    """Assign each series a `block` within its industry, sized for at least `stocks_per_block` average stocks.

    A stock's weight is its series length plus the mean length, which balances both returns and stocks across blocks.
    Block capacity is capped at `_MAX_BLOCK_WEIGHT`.
    """
    stock_count, mean_length = series.agg(
        F.count("*"), coalesce(ceil(avg("length")), lit(1))
    ).first()
    weighted = series.drop("periods", "returns").withColumn(
        "weight", col("length") + mean_length
    )
    ordered = with_running_total(
        weighted, "weight", *INDUSTRY_KEY, "cadence", "day", "ticker"
    )
    offset = col("running_total") - col("weight")
    base_capacity = lit(
        2 * mean_length * max(stock_count / _TOTAL_BLOCKS, stocks_per_block)
    )
    capacity = least(
        greatest(base_capacity, F.sum("weight") / _BLOCKS_PER_INDUSTRY),
        lit(_MAX_BLOCK_WEIGHT),
    )
    industries = ordered.groupBy(*INDUSTRY_KEY).agg(
        F.min(offset).alias("first"), capacity.alias("capacity")
    )
    block = floor((offset - col("first")) / col("capacity")).alias("block")
    return series.join(
        stored(
            join_lookup(ordered, industries, INDUSTRY_KEY).select(*_STOCK_KEY, block)
        ),
        list(_STOCK_KEY),
    )


def find_block_pairs(blocks: DataFrame, min_returns: int) -> DataFrame:
    """Return all (`block`, `partner`) pairs, including self-pairs, that share at least `min_returns` periods."""
    periods = blocks.select(
        *INDUSTRY_KEY, "block", explode("periods").alias("period")
    ).distinct()
    blocks_by_period = periods.groupBy(*INDUSTRY_KEY, "period").agg(
        sort_array(collect_list("block")).alias("present")
    )
    block_set_counts = blocks_by_period.groupBy(*INDUSTRY_KEY, "present").count()
    pairs = block_set_counts.withColumn("block", explode("present")).withColumn(
        "partner", explode("present")
    )
    overlap_counts = pairs.groupBy(*INDUSTRY_KEY, "block", "partner").agg(
        F.sum("count").alias("shared")
    )
    return overlap_counts.filter(col("shared") >= min_returns).drop("shared")


def _split_into_strips(
    stocks: pa.Table, block: pa.Scalar, size: int
) -> list[tuple[pa.Table, np.ndarray]]:
    """Sort a block by cadence and median date and split it into strips, each with its distinct periods."""
    sort_indices = pc.sort_indices(
        stocks, [(name, "ascending") for name in ("cadence", "day", "ticker")]
    ).to_numpy()
    block_stocks = stocks.take(
        sort_indices[stocks["block"].to_numpy()[sort_indices] == block.as_py()]
    )
    strips = (
        block_stocks.slice(start, size) for start in range(0, len(block_stocks), size)
    )
    return [
        (strip, np.sort(pc.unique(pc.list_flatten(strip["periods"]))))
        for strip in strips
    ]


def _iter_strip_pairs(
    stocks: pa.Table, low: pa.Scalar, high: pa.Scalar, size: int
) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """Yield each pair of strips in a tile once, along with their shared periods."""
    if low == high:
        pairs = itertools.combinations_with_replacement(
            _split_into_strips(stocks, low, size), 2
        )
    else:
        pairs = itertools.product(
            _split_into_strips(stocks, low, size),
            _split_into_strips(stocks, high, size),
        )
    for (left, left_periods), (right, right_periods) in pairs:
        yield left, right, np.intersect1d(
            left_periods, right_periods, assume_unique=True
        )


def _build_return_matrices(stocks: pa.Table, periods: np.ndarray) -> np.ndarray:
    """Build two stock-by-period matrices: a mask that is 1 where a return exists, and the return values."""
    row_indices = pc.list_parent_indices(stocks["periods"]).to_numpy()
    col_indices = (
        pc.index_in(pc.list_flatten(stocks["periods"]), pa.array(periods))
        .fill_null(len(periods))
        .to_numpy()
    )
    matrices = np.zeros((2, len(stocks), len(periods) + 1))
    matrices[0, row_indices, col_indices], matrices[1, row_indices, col_indices] = (
        1,
        pc.list_flatten(stocks["returns"]).to_numpy(),
    )
    return matrices[:, :, :-1]


def _compute_correlations(
    left: pa.Table, right: pa.Table, shared_periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the paired return count and correlation for each left/right pair, flagging unstable results as `inf`."""
    sums = np.zeros((6, len(left), len(right)))
    for periods in np.array_split(
        shared_periods, len(shared_periods) // _PERIODS_PER_STEP + 1
    ):
        (has_x, x), (has_y, y) = _build_return_matrices(
            left, periods
        ), _build_return_matrices(right, periods)
        sums += [
            a @ b.T
            for a, b in [
                (has_x, has_y),
                (x, has_y),
                (has_x, y),
                (x * x, has_y),
                (has_x, y * y),
                (x, y),
            ]
        ]
    count, x, y, xx, yy, xy = sums
    with np.errstate(invalid="ignore", divide="ignore"):
        centered_xx = xx - x * x / count
        centered_yy = yy - y * y / count
        correlation = np.minimum(
            (xy - x * y / count) / np.sqrt(centered_xx * centered_yy), 1
        )
        is_unstable = (
            np.minimum(centered_xx / xx, centered_yy / yy) < _VARIANCE_TOLERANCE
        )
    return count.astype(np.int64), np.where(is_unstable, np.inf, correlation)


def _recompute_correlations(pairs: DataFrame, series: DataFrame) -> DataFrame:
    """Recompute `correlation` with Spark's numerically stable aggregates. It is null if either series is constant."""
    joined = pairs
    for side in "ab":
        side_series = series.select(
            *_STOCK_KEY, arrays_zip("periods", "returns").alias(side)
        )
        joined = joined.join(
            side_series.withColumnRenamed("ticker", f"ticker_{side}"),
            [*INDUSTRY_KEY, f"ticker_{side}"],
        )
    pair_key = pairs.drop("correlation").columns
    exploded = joined.select(*pair_key, posexplode(array("a", "b"))).select(
        *pair_key, "pos", inline("col")
    )
    x, y = (F.max(when(col("pos") == side, col("returns"))) for side in (0, 1))
    paired_returns = (
        exploded.groupBy(*pair_key, "periods").agg(x.alias("x"), y.alias("y")).dropna()
    )
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return paired_returns.groupBy(*pair_key).agg(
        when(correlation > 1, 1.0).otherwise(correlation).alias("correlation")
    )


def find_correlated_pairs(
    quotes: DataFrame,
    min_returns: int = 30,
    min_correlation: float = 0.8,
    stocks_per_block: int = STOCKS_PER_BLOCK,
) -> DataFrame:
    """Find all same-industry stock pairs whose returns over matching periods reach `min_correlation` (Pearson).

    `stocks_per_block` sets both the minimum block size and the strip size used to process larger blocks.
    """

    def correlate_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sector, industry, low, high = key
        for left, right, shared_periods in _iter_strip_pairs(
            pa.Table.from_batches(batches), low, high, stocks_per_block
        ):
            if len(shared_periods) < min_returns:
                continue
            count, correlation = _compute_correlations(left, right, shared_periods)
            is_match = (count >= min_returns) & (correlation >= min_correlation)
            indices = np.nonzero(np.triu(is_match, 1) if left is right else is_match)
            if not len(indices[0]):
                continue
            tickers = np.sort(
                [
                    left["ticker"].to_numpy()[indices[0]],
                    right["ticker"].to_numpy()[indices[1]],
                ],
                axis=0,
            )
            ticker_columns = {
                "ticker_a": pa.array(tickers[0], pa.string()),
                "ticker_b": pa.array(tickers[1], pa.string()),
            }
            industry_columns = {
                "sector": pa.repeat(sector, len(indices[0])),
                "industry": pa.repeat(industry, len(indices[0])),
            }
            yield pa.record_batch(
                industry_columns
                | ticker_columns
                | {
                    "paired_returns": count[indices],
                    "correlation": correlation[indices],
                }
            )

    series = stored(build_return_series(quotes, min_returns))
    blocks = assign_blocks(series, stocks_per_block)
    replicated = blocks.join(
        stored(find_block_pairs(blocks, min_returns)), [*INDUSTRY_KEY, "block"]
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tile_key = [*INDUSTRY_KEY, "low", "high"]
    (return_count,) = replicated.agg(zeroifnull(F.sum("length"))).first()
    repartitioned = tiles.repartition(
        max(
            return_count // _RETURNS_PER_TASK,
            get_shuffle_partitions(quotes.sparkSession),
        ),
        *tile_key,
    )
    pairs = stored(
        repartitioned.groupBy(*tile_key).applyInArrow(correlate_tile, _PAIRS_SCHEMA)
    )
    is_unstable = col("correlation") > 1
    if pairs.filter(is_unstable).isEmpty():
        return pairs
    corrected_pairs = pairs.filter(~is_unstable).union(
        _recompute_correlations(pairs.filter(is_unstable), series)
    )
    return corrected_pairs.filter(col("correlation") >= min_correlation)
