"""Normalize tickers and resolve conflicting records into one valid quote per stock and date."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    translate,
    trim,
    upper,
    when,
)

from quotemill import schemas
from quotemill.distributed.copies import number_duplicates
from quotemill.distributed.joins import join_lookup
from quotemill.distributed.ordering import with_position
from quotemill.operators.quality import VALID_YEARS, get_rejection_reason
from quotemill.storage.scratch import stored

_DAY = ("symbol", "date")
_VALUE_COLUMNS = ("close", "volume", "open", "low", "high", *schemas.COMPANY_ATTRIBUTES)


def _normalize_ticker() -> Column:
    """Trim the ticker and uppercase its ASCII letters. ASCII-only tickers, the common case, skip the slow `translate`."""
    trimmed = trim("ticker")
    is_ascii = length(trimmed) == octet_length(trimmed)
    return when(is_ascii, upper(trimmed)).otherwise(
        translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    )


def _resolve_conflicts(conflicts: DataFrame, columns: list[str]) -> DataFrame:
    """Select one row per symbol and date, adding the `versions` count to all rows and a rejection `reason` to the rest.

    Versions are ordered by a single range-partitioned sort, so a skewed key (one reported by every venue) is spread
    across many tasks. The result is projected to `columns` and materialized.
    """
    versions = conflicts.groupBy(*_DAY, *_VALUE_COLUMNS).agg(
        F.min("ticker").alias("spelling")
    )
    ordered = with_position(versions, *_DAY, *map(asc_nulls_last, _VALUE_COLUMNS))
    median_position = expr("(min(position) + max(position)) div 2").alias("position")
    median_positions = (
        ordered.groupBy(*_DAY)
        .agg(median_position, count("*").alias("versions"))
        .drop(*_DAY)
    )
    selected = ordered.join(median_positions, "position").select(
        *_DAY, "versions", "spelling", struct(*_VALUE_COLUMNS).alias("chosen")
    )
    is_duplicate = (col("ticker") != col("spelling")) | (col("copy") > 0)
    reason = when(struct(*_VALUE_COLUMNS) != col("chosen"), "other_version").when(
        is_duplicate, "duplicate"
    )

    def materialize_with_reason(numbered: DataFrame) -> DataFrame:
        return stored(
            join_lookup(numbered, selected, _DAY)
            .withColumn("reason", reason)
            .select(*columns)
        )

    return number_duplicates(conflicts, store=materialize_with_reason)


def consolidate_quotes(
    quotes: DataFrame, year_range: tuple[int, int] = VALID_YEARS
) -> tuple[DataFrame, DataFrame]:
    """Return one quote per stock and date with its `versions` count, and the rejected rows with their `reason`.

    Among the distinct valid rows for a key, the one with the lower median close is selected, with ties broken by the
    remaining columns, so all values come from a single record. Tickers are normalized only in the selected rows.
    """
    columns = schemas.QUOTES.names
    validated = quotes.select(*columns, _normalize_ticker().alias("symbol")).withColumn(
        "reason", get_rejection_reason(year_range, ticker="symbol")
    )
    is_valid = isnull("reason")
    duplicate_keys = (
        validated.filter(is_valid)
        .groupBy(*_DAY)
        .agg(count("*").alias("reports"))
        .filter(col("reports") > 1)
    )
    with_counts = stored(join_lookup(validated, duplicate_keys, _DAY, "left"))
    has_conflict = is_valid & isnotnull("reports")
    non_conflicting = with_counts.filter(~has_conflict).select(
        *validated.columns, lit(1).cast("long").alias("versions")
    )
    resolved = non_conflicting.union(
        _resolve_conflicts(with_counts.filter(has_conflict), non_conflicting.columns)
    )
    clean_quotes = (
        resolved.filter(is_valid)
        .withColumn("ticker", col("symbol"))
        .select(*columns, "versions")
    )
    return clean_quotes, resolved.filter(~is_valid).select(*columns, "reason")
