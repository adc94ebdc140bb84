"""Bootstrap confidence intervals for an industry's yearly change."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from quotemill.distributed.joins import join_lookup
from quotemill.functions.numbers import is_positive, pct_change
from quotemill.operators.industry import INDUSTRY_YEAR_KEY, industry_stocks
from quotemill.operators.sampling import DEFAULT_SEED
from quotemill.storage.scratch import materialize

STOCKS_PER_CHUNK = 10_000
# Cap the chunk count to bound the data collected per group. Larger groups get larger chunks instead.
_MAX_CHUNKS = 2_000
_DRAWS_PER_STEP = 2_000_000
_SUMS_SCHEMA = "sector string, industry string, year int, chunk long, stocks long, firsts array<double>, lasts array<double>"


def _chunk_closes(quotes: DataFrame, stocks_per_chunk: int) -> DataFrame:
    """Split each industry-year's first and last closes into chunks, adding the group's chunk IDs and sizes to each."""
    endpoints = struct(
        col("first.close").alias("first"), col("last.close").alias("last")
    ).alias("closes")
    summaries = industry_stocks(quotes.where(is_positive("close")))
    stocks = materialize(summaries.select(*INDUSTRY_YEAR_KEY, "ticker", endpoints))
    chunk_count = least(ceil(count("*") / stocks_per_chunk), lit(_MAX_CHUNKS))
    chunk_counts = stocks.groupBy(*INDUSTRY_YEAR_KEY).agg(
        chunk_count.alias("chunk_count")
    )
    with_counts = join_lookup(stocks, chunk_counts, INDUSTRY_YEAR_KEY)
    by_chunk = with_counts.groupBy(
        *INDUSTRY_YEAR_KEY, pmod(xxhash64("ticker"), "chunk_count").alias("chunk")
    )

    layout = sort_array(collect_list(struct("chunk", "count")))
    layouts = (
        by_chunk.count()
        .groupBy(*INDUSTRY_YEAR_KEY)
        .agg(layout["chunk"].alias("ids"), layout["count"].alias("sizes"))
    )
    closes = sort_array(collect_list("closes"))
    chunks = by_chunk.agg(
        closes["first"].alias("firsts"), closes["last"].alias("lasts")
    )
    group_seed = shiftrightunsigned(xxhash64(*INDUSTRY_YEAR_KEY), 1)
    return join_lookup(chunks, layouts, INDUSTRY_YEAR_KEY).withColumn(
        "stream", group_seed
    )


def _compute_bootstrap_sums(chunk, resamples: int, seed: int) -> np.ndarray:
    """Compute a chunk's partial sums of first and last closes for the observed data, then for each resample.

    All chunks in a group generate the same multinomial allocation of draws, so together they sample exactly
    as many stocks as the group contains, uniformly and with replacement.
    """
    group_size = chunk.sizes.sum()
    chunk_index = np.searchsorted(chunk.ids, chunk.chunk)
    draws = np.random.default_rng([seed, chunk.stream]).multinomial(
        group_size, chunk.sizes / group_size, resamples
    )[:, chunk_index]
    rng = np.random.default_rng([seed, chunk.stream, chunk_index + 1])
    closes = np.stack([chunk.firsts, chunk.lasts])
    sums = [closes.sum(axis=1, keepdims=True)]
    for counts in np.array_split(
        draws, min(draws.sum() // _DRAWS_PER_STEP + 1, resamples)
    ):
        resample_ids = np.repeat(np.arange(len(counts)), counts)
        stock_indices = rng.integers(closes.shape[1], size=len(resample_ids))
        sums.append(
            [
                np.bincount(resample_ids, values[stock_indices], len(counts))
                for values in closes
            ]
        )
    return np.hstack(sums)


def industry_change_interval(
    quotes: DataFrame,
    coverage: float = 0.9,
    resamples: int = 299,
    seed: int = DEFAULT_SEED,
    stocks_per_chunk: int = STOCKS_PER_CHUNK,
) -> DataFrame:
    """Compute each industry's yearly change with a percentile bootstrap interval from resampling its stocks."""

    def resample_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first_sums, last_sums = zip(
                *(
                    _compute_bootstrap_sums(chunk, resamples, seed)
                    for chunk in batch.itertuples()
                ),
                strict=True,
            )
            sums = {
                "stocks": batch["firsts"].map(len),
                "firsts": list(first_sums),
                "lasts": list(last_sums),
            }
            yield batch[[*INDUSTRY_YEAR_KEY, "chunk"]].assign(**sums)

    def sum_elementwise(column: str) -> Column:
        zeros = array_repeat(lit(0.0), resamples + 1)
        return aggregate(
            column, zeros, lambda acc, part: zip_with(acc, part, lambda a, b: a + b)
        )

    groups = (
        _chunk_closes(quotes, stocks_per_chunk)
        .mapInPandas(resample_chunks, _SUMS_SCHEMA)
        .groupBy(*INDUSTRY_YEAR_KEY)
        .agg(
            F.sum("stocks").alias("stocks"),
            sort_array(collect_list(struct("chunk", "firsts", "lasts"))).alias("parts"),
        )
    )
    changes = zip_with(
        sum_elementwise("parts.firsts"),
        sum_elementwise("parts.lasts"),
        lambda first, last: pct_change(first, last),
    )
    sorted_changes = sort_array(F.slice("changes", 2, resamples))
    with_changes = groups.withColumn("changes", changes).withColumn(
        "ordered", sorted_changes
    )
    tail_rank = max(round((resamples + 1) * (1 - coverage) / 2), 1)
    return with_changes.select(
        *INDUSTRY_YEAR_KEY,
        "stocks",
        element_at("changes", 1).alias("industry_change"),
        element_at("ordered", tail_rank).alias("lower_bound"),
        element_at("ordered", -tail_rank).alias("upper_bound"),
    )
