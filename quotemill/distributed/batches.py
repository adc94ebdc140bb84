"""Batch many small groups into one vectorised kernel call, which is far cheaper than one call per group."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _encode_group_ids(keys: pa.Array) -> np.ndarray:
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no group spans two batches. Groups must be of bounded size.

    Yields each batch with an array holding every row's zero-based group id.
    """
    buffer = []

    def flush() -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined, _encode_group_ids(combined[key])

    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start > 0 or (buffer and buffer[-1][key][-1] != batch[key][0]):
            buffer.append(batch[:last_group_start])
            yield flush()
        buffer.append(batch[last_group_start:])
    if buffer:
        yield flush()
