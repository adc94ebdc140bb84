"""Vectorised per-ticker time series computations, for recurrences that are hard to express with window functions."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.distributed.batches import rebatch_by_group

SeriesKernel = Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]]


def map_series(
    closes: DataFrame, kernel: SeriesKernel, output_cols: Sequence[str]
) -> DataFrame:
    """Add double columns computed by `kernel(series_ids, day, close)`; NaN becomes null.

    `closes` must have one row per ticker and date, so the date range bounds each series' length. The kernel receives
    many complete series per call, each in date order, identified by the zero-based `series_ids`.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, series_ids in rebatch_by_group(batches, "ticker"):
            results = kernel(
                series_ids,
                batch["date"].cast(pa.int32()).to_numpy(),
                batch["close"].to_numpy(),
            )
            output_arrays = [pa.array(values, from_pandas=True) for values in results]
            yield pa.record_batch(
                [*batch.columns, *output_arrays], [*batch.column_names, *output_cols]
            )

    ordered = (
        closes.select("ticker", "date", "close")
        .repartition("ticker")
        .sortWithinPartitions("ticker", "date")
    )
    output_ddl = ", ".join(f"{name} double" for name in output_cols)
    return ordered.mapInArrow(
        apply_kernel, f"ticker string, date date, close double, {output_ddl}"
    )
