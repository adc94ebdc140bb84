"""Join prices and companies into the quotes table used by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from quotemill import schemas
from quotemill.distributed.joins import join_lookup
from quotemill.functions.dates import epoch_seconds
from quotemill.operators.selection import filter_since_year


def prepare_quotes(
    prices: DataFrame, companies: DataFrame, extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Drop the adjusted close and inner join company attributes on an exact ticker match.

    Unmatched rows on either side are dropped and no cleaning is applied. Any `extra_columns` from
    `prices` are passed through and come first in the result.
    """
    price_columns = [
        name for name in schemas.QUOTES.names if name in schemas.PRICES.names
    ]
    joined = join_lookup(
        prices.select(*extra_columns, *price_columns), companies, ["ticker"]
    )
    return joined.select(*extra_columns, *schemas.QUOTES.names)


def project_with_year(quotes: DataFrame, since: int = 2000) -> DataFrame:
    """Filter to year `since` onward, rename `date` to `stock_date`, and add `year` and `epoch_seconds`."""
    renamed = filter_since_year(quotes, since).withColumnRenamed("date", "stock_date")
    return renamed.withColumns(
        {"year": year("stock_date"), "epoch_seconds": epoch_seconds("stock_date")}
    )
