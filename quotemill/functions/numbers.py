"""Price arithmetic that returns null instead of raising an error when a result is undefined."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, log, log1p, signum, try_divide, when

from quotemill.functions import ColumnOrName, as_column

_MAX_DOUBLE = sys.float_info.max


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite. Uses a range check to allow Parquet predicate pushdown."""
    return as_column(value).between(-_MAX_DOUBLE, _MAX_DOUBLE)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite numbers greater than zero."""
    value = as_column(value)
    return (value > 0) & (value <= _MAX_DOUBLE)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def pct_change(
    start: ColumnOrName, end: ColumnOrName, on_zero: float | None = None
) -> Column:
    """Return the percentage change from `start` to `end`, or `on_zero` if `start` is 0. Normalizes -0.0 to 0.0."""
    start, end = as_column(start), as_column(end)
    change = try_divide(end - start, start) * 100 + 0.0
    return change if on_zero is None else when(start == 0, on_zero).otherwise(change)


def log_return(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the natural logarithm of `end / start`."""
    return log(try_divide(end, start))


def round_to(value: ColumnOrName, digits: int | None) -> Column:
    """Round to `digits` decimal places, with ties away from zero. `None` leaves the value unrounded.

    The value is scaled, rounded to an integer and scaled back, because engines disagree on `round(1.005, 2)`
    but agree on integer rounding. This matters because rounding determines which stocks share a trend.
    """
    if digits is None:
        return as_column(value)
    scale = 10.0**digits
    return F.round(as_column(value) * scale) / scale


def bucketize(value: ColumnOrName) -> Column:
    """Return an order-preserving integer bucket ID. Buckets are 1/256 wide near zero and 0.4% wide far from it.

    All finite doubles map to fewer than 400,000 buckets, and bucket 0 contains only zero.
    """
    return (signum(value) * ceil(log1p(F.abs(value)) * 256)).cast("double")
