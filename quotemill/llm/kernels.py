"""Utilities for applying NumPy kernels to text columns in slices of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2**20
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since each task holds several batches in off-heap memory."""
    if (
        not 0
        < spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        <= BATCH_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for kernels by converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each at most `max_bytes` in size excluding its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of a text column using an Arrow UDF."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            kernel(texts[text_slice])
            for texts in batches
            for text_slice in iter_text_slices(texts, max_bytes)
        )

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only to stop Spark from duplicating the expensive UDF call in a filter on its result.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(
        sanitize_text(text)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, along with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices from 0 to `count - 1` for each group size in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
