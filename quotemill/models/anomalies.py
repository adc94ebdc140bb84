"""Anomaly detection that scores each quote against the normal range of its peer group.

A peer group (`kind`) combines sector and quote frequency. For each group and signal, the model estimates
the median and the width of the normal range from histogram counts, which are robust to outliers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    nullif,
    posexplode,
    when,
)

from quotemill.distributed.joins import join_lookup
from quotemill.functions.numbers import bucketize, is_positive
from quotemill.operators.selection import filter_valid_keys
from quotemill.storage.scratch import materialize

# Signals are natural log ratios, so they are comparable across price levels.
_SIGNALS = {
    "close_level": "ln_close - usual_close",
    "open_to_close": "ln_close - ln_open",
    "above_body": "ln_high - greatest(ln_open, ln_close)",
    "below_body": "least(ln_open, ln_close) - ln_low",
    "volume_level": "ln_volume - usual_volume",
}
_VALID_QUOTE_CONDITION = """ticker IS NOT NULL AND date IS NOT NULL AND ln_open + ln_close + ln_low + ln_high IS NOT NULL
    AND low <= least(open, close) AND high >= greatest(open, close) AND volume >= 0"""
# Maximum gap in days between consecutive quotes for each cadence.
_CADENCES = {"daily": 4, "weekly": 12, "monthly": 45}
# The normal range spans the 2% to 98% quantiles, or 2.05 standard deviations on either side of the median.
_QUANTILES = {"lower": 0.02, "median": 0.5, "upper": 0.98}
_TAIL_QUANTILE_Z_SCORE = 2.05
_MIN_DEVIATION = 0.001


def _compute_daily_baselines(log_quotes: DataFrame) -> DataFrame:
    """Compute the cadence and centred three-point rolling medians of log close and volume per ticker and date."""
    # With many venues reporting each day, some values are always wrong. They distort the maximum but not the mean.
    daily_means = (
        filter_valid_keys(log_quotes)
        .groupBy("ticker", "date")
        .agg(avg("ln_close").alias("ln_close"), avg("ln_volume").alias("ln_volume"))
    )
    window = Window.partitionBy("ticker").orderBy("date")

    def rolling_median(name: str) -> Column:
        # At either end of a series, replace the missing neighbour with the value two rows away on the other side.
        before, after = (
            coalesce(
                lead(name, offset).over(window),
                lead(name, -2 * offset).over(window),
                name,
            )
            for offset in (-1, 1)
        )
        return greatest(least(before, after), least(greatest(before, after), name))

    gap_days = least(
        datediff("date", lag("date").over(window)),
        datediff(lead("date").over(window), "date"),
    )
    cadence = coalesce(
        *(when(gap_days <= max_gap, name) for name, max_gap in _CADENCES.items()),
        lit("rarely"),
    )
    return daily_means.select(
        "ticker",
        "date",
        rolling_median("ln_close").alias("usual_close"),
        rolling_median("ln_volume").alias("usual_volume"),
        cadence.alias("cadence"),
    )


def _with_signals(quotes: DataFrame) -> DataFrame:
    log_columns = {
        f"ln_{name}": when(is_positive(name), log(name))
        for name in ("open", "close", "low", "high")
    }
    log_columns["ln_volume"] = log("volume")
    df = quotes.select(
        "ticker", "date", "open", "close", "low", "high", "volume", "sector"
    )
    with_baselines = join_lookup(
        df,
        _compute_daily_baselines(df.withColumns(log_columns)),
        ["ticker", "date"],
        "left",
    )
    peer_group = concat_ws(
        ", ", coalesce(nullif("sector", lit("")), lit("unclassified")), "cadence"
    )
    return with_baselines.withColumns(log_columns).select(
        *df.drop("sector").columns,
        peer_group.alias("kind"),
        expr(_VALID_QUOTE_CONDITION).alias("possible"),
        *(expr(formula).alias(name) for name, formula in _SIGNALS.items()),
    )


def fit_normal_ranges(signals: DataFrame) -> DataFrame:
    """Estimate each signal's lower, median and upper quantiles per `kind`, in columns like `close_level_median`."""
    values = signals.select(
        "kind", posexplode(array(*_SIGNALS)).alias("signal", "value")
    )
    bins = values.filter(isnotnull("value")).groupBy(
        "kind", "signal", bucketize(col("value") * 10).alias("bin")
    )
    histograms = bins.agg(
        count("*").alias("rows"), F.min("value").alias("value")
    ).repartition("kind")

    window = Window.partitionBy("kind", "signal")
    cumulative_fraction = F.sum("rows").over(window.orderBy("bin")) / F.sum(
        "rows"
    ).over(window)
    quantiles = (
        expr(
            f"min(if(signal = {index} AND share >= {level}, value, NULL)) AS {signal}_{name}"
        )
        for index, signal in enumerate(_SIGNALS)
        for name, level in _QUANTILES.items()
    )
    return (
        histograms.withColumn("share", cumulative_fraction)
        .groupBy("kind")
        .agg(*quantiles)
    )


def _robust_z_score(signal: str) -> Column:
    """Return a signal's distance from its median in standard deviations, estimated separately for each tail."""
    lower, median, upper = (col(f"{signal}_{name}") for name in _QUANTILES)
    deviation = col(signal) - median
    spread = when(deviation > 0, upper - median).otherwise(median - lower)
    return F.abs(deviation) / greatest(
        spread / _TAIL_QUANTILE_Z_SCORE, lit(_MIN_DEVIATION)
    )


def quote_anomaly_scores(quotes: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return each quote with its `kind`, `score`, highest-scoring `signal` and `anomalous` flag.

    Scores are in standard deviations. Quotes with a missing or invalid value get an infinite score.
    """
    signals = materialize(_with_signals(quotes))
    with_ranges = join_lookup(signals, fit_normal_ranges(signals), ["kind"], "left")
    z_scores = with_ranges.withColumns(
        {name: _robust_z_score(name) for name in _SIGNALS}
    )
    z_scores = z_scores.withColumn("worst", greatest(*_SIGNALS))
    top_signal = coalesce(*(when(col(name) == col("worst"), name) for name in _SIGNALS))
    score = when(col("possible"), col("worst")).otherwise(float("inf"))
    return z_scores.select(
        *signals.drop("possible", *_SIGNALS).columns,
        score.alias("score"),
        when(col("possible"), top_signal).otherwise("invalid_value").alias("signal"),
        (score >= threshold).alias("anomalous"),
    )
