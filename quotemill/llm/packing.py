"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths, which has at most `capacity` entries. `packing_plan` builds a global plan
from it, and each piece's placement is looked up by its rank in length order. The result is therefore independent
of partitioning and as dense as packing a single partition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quotemill.distributed.ordering import with_position
from quotemill.llm.kernels import (
    BATCH_BYTES,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    indices_within_groups,
)
from quotemill.llm.packing_plan import Run, plan_sequences
from quotemill.llm.tokens import ID_TYPE, TokenEncoder
from quotemill.storage.scratch import stored


def split_into_pieces(
    documents: DataFrame, encoder: TokenEncoder, capacity: int
) -> DataFrame:
    """Tokenize and split documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    A document longer than `capacity` is split into full-length pieces, with any remainder in the first piece. Null
    or empty text produces one piece containing only the end token id. Duplicate rows and null ids are preserved;
    other columns are ignored.
    """

    def split_batch(texts: pa.Array) -> pa.Array:
        data, byte_offsets = flatten_bytes(encoder(texts))
        n_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize
        n_pieces = -(-n_tokens // capacity)
        starts = np.maximum(
            indices_within_groups(n_pieces) * capacity
            - np.repeat(-n_tokens % capacity, n_pieces),
            0,
        )
        bounds = np.append(
            np.repeat(byte_offsets[:-1], n_pieces) + starts * ID_TYPE.itemsize,
            len(data),
        )
        pieces = {
            "start": starts,
            "length": np.diff(bounds) // ID_TYPE.itemsize,
            "ids": unflatten_bytes(data, bounds),
        }
        return pa.ListArray.from_arrays(
            np.append(0, n_pieces.cumsum()), pa.record_batch(pieces).to_struct_array()
        )

    pieces = map_texts(
        split_batch,
        "array<struct<start: long, length: long, ids: binary>>",
        "text",
        BATCH_BYTES,
    )
    chunked = documents.select("doc_id", pieces.alias("pieces"))
    return chunked.select("doc_id", posexplode("pieces").alias("piece", "part")).select(
        "doc_id", "piece", "part.*"
    )


def _build_placement_table(runs: list[Run]) -> np.ndarray:
    """Build a lookup array with one column per layout entry, sorted by piece length.

    The five rows are first rank, piece length, pieces per sequence, first sequence id and offset.
    """
    entries, first_sequence = [], 0
    for run in runs:
        offset = 0
        for length, pieces_per_sequence in run.layout:
            entries.append(
                (
                    length,
                    pieces_per_sequence,
                    first_sequence,
                    offset,
                    pieces_per_sequence * run.sequences,
                )
            )
            offset += length * pieces_per_sequence
        first_sequence += run.sequences
    *columns, counts = np.array(sorted(entries), np.int64).reshape(-1, 5).T
    return np.stack([counts.cumsum() - counts, *columns])


def pack(
    pieces: DataFrame, capacity: int, n_groups: int = 256, small_fraction: float = 0.125
) -> DataFrame:
    """Assign each row a `sequence_id`, numbered consecutively from 0, and an `offset` within that sequence.

    Raises ValueError unless every row has a `length` from 1 to `capacity`. Rows of equal length are ordered
    by a hash of all their columns. Existing `sequence_id` and `offset` columns are replaced.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    placement_table = pieces.sparkSession.sparkContext.broadcast(
        _build_placement_table(
            plan_sequences(counts, capacity, n_groups, small_fraction)
        )
    )

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def lookup_placements(positions: pa.Array) -> pa.Array:
        ranks = positions.to_numpy() - 1
        entry_indices = (
            np.searchsorted(placement_table.value[0], ranks, side="right") - 1
        )
        first_rank, length, pieces_per_sequence, first_sequence, offset = (
            placement_table.value[:, entry_indices]
        )
        sequence_index, slot_index = np.divmod(ranks - first_rank, pieces_per_sequence)
        placements = {
            "sequence_id": first_sequence + sequence_index,
            "offset": offset + slot_index * length,
        }
        return pa.record_batch(placements).to_struct_array()

    rows = pieces.select("length", struct("*").alias("row"))
    ranked = with_position(rows.withColumn("draw", xxhash64("row")), "length", "draw")
    return ranked.select("row", lookup_placements("position").alias("place")).select(
        "row.*", "place.*"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into training rows of `sequence_id`, concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
