"""Date expressions that are independent of the session time zone."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, unix_date, year

from quotemill.functions import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400


def year_of(date: ColumnOrName = "date") -> Column:
    """Return the calendar year, aliased as `year`."""
    return year(date).alias("year")


def epoch_seconds(date: ColumnOrName) -> Column:
    """Convert a date to Unix epoch seconds at midnight UTC."""
    return unix_date(date).cast("long") * _SECONDS_PER_DAY


def date_from_epoch(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC date; the inverse of `epoch_seconds`."""
    return date_from_unix_date(floor(as_column(seconds) / _SECONDS_PER_DAY).cast("int"))


def count_distinct_days(date_col: str, span: int) -> Column:
    """Return an aggregate for the exact number of distinct dates in a group covering at most `span` days.

    Each date sets one bit in a bitmap of 64-bit words. Unlike a distinct count, the bitmap is aggregated
    map-side, so the daily rows are never shuffled.
    """
    num_words = -(-span // 64)
    bit_index = f"pmod(unix_date(`{date_col}`), {num_words * 64})"
    counts = (
        expr(
            f"bit_count(bit_or(if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)))"
        ).cast("long")
        for word in range(num_words)
    )
    return reduce(operator.add, counts)
