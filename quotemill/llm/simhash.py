"""Near-duplicate text detection using SimHash fingerprints and pivot distance tables.

A pivot table holds each fingerprint's Hamming distances to a set of reference fingerprints. By the triangle
inequality, the largest per-pivot difference is a lower bound on the distance between two fingerprints, so most
pairs are pruned before the exact comparison. One table is built per cell of a few hundred distinct fingerprints.
Cells overlap so that every matching pair shares at least one, which rules out false negatives.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from quotemill.distributed.components import (
    connected_components,
    label_local_components,
)
from quotemill.distributed.joins import join_lookup
from quotemill.llm.kernels import map_texts, indices_within_groups
from quotemill.session import get_shuffle_partitions
from quotemill.storage.scratch import stored

_SEED = 42
_BITS = 64
_HASHES_PER_COUNT = np.iinfo(np.uint16).max
_WORD_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_OVERSIZED_CELL_FACTOR = 4


@dataclass(frozen=True)
class PivotSearchConfig:
    """Fingerprints match at a Hamming distance of at most `max_distance`. Other settings only affect performance."""

    max_distance: int = 2
    pivots: int = 32
    cell_size: int = 512

    def links(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the matching pairs among one cell's fingerprints as an index array of shape (2, n)."""
        bits = fingerprints.view(np.uint64)
        pivots = np.random.default_rng(_SEED).integers(
            2**_BITS, size=self.pivots, dtype=np.uint64
        )
        pivot_table = np.bitwise_count(pivots[:, None] ^ bits).astype(np.int8)

        # Sort by distance to the first pivot so that the pairs it would prune are never generated.
        order = np.argsort(pivot_table[0])
        sorted_distances = pivot_table[0, order].astype(int)
        starts = np.arange(1, len(order) + 1)
        counts = (
            np.searchsorted(
                sorted_distances, sorted_distances + self.max_distance, side="right"
            )
            - starts
        )
        left = np.repeat(order, counts)
        right = order[np.repeat(starts, counts) + indices_within_groups(counts)]
        for distances in pivot_table[1:]:
            is_candidate = (
                np.abs(distances[left] - distances[right]) <= self.max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return np.stack([left, right])[
            :, np.bitwise_count(bits[left] ^ bits[right]) <= self.max_distance
        ]


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _WORD_CHUNK_PATTERN.finditer(text)
    )
    head = list(islice(words, shingle_words))
    shifted = (
        islice(stream, offset, None)
        for offset, stream in enumerate(tee(chain(head, words), len(head)))
    )
    return map(b" ".join, zip(*shifted, strict=False))


def _majority_bits(shingles: Iterator[bytes]) -> int:
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_hashes = 0
    while (batch := np.fromiter(islice(hashes, _HASHES_PER_COUNT), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += batch.size
    return np.packbits(2 * bit_counts > num_hashes).view(np.int64).item()


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Returns 0 for a null text or one with no words.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_majority_bits(_iter_shingles(value, shingle_words)) for value in encoded],
            pa.int64(),
        )

    return map_texts(kernel, "long", text)


def _split_oversized_cells(
    members: DataFrame, num_blocks: int, block_bits: int, cell_size: int
) -> DataFrame:
    """Hash-partition oversized cells into smaller ones, once for each disjoint block of the unused bits.

    There are `max_distance + 1` blocks, so a matching pair is identical in at least one and shares its subcell.
    """
    num_subcells = ceil(col("count") / cell_size)

    def assign_subcell(block: int) -> Column:
        bit_offset = block * block_bits
        shifted = shiftrightunsigned("unused", bit_offset)
        used_bits_hash = xxhash64("agreed", shifted.bitwiseAND(2**block_bits - 1))
        high_bits = shiftleft(shiftrightunsigned(shifted, block_bits), bit_offset)
        return struct(
            xxhash64("cell", lit(block), pmod(used_bits_hash, num_subcells)).alias(
                "cell"
            ),
            used_bits_hash.alias("agreed"),
            high_bits.bitwiseOR(col("unused").bitwiseAND(2**bit_offset - 1)).alias(
                "unused"
            ),
        )

    return members.select(
        "fingerprint", inline(array(*map(assign_subcell, range(num_blocks))))
    )


def _assign_cells(df: DataFrame, search: PivotSearchConfig) -> DataFrame:
    """Assign each distinct fingerprint to one or more cells, splitting cells until none is oversized."""
    zero = lit(0).cast("long")
    root_cell = {"cell": zero, "agreed": zero, "unused": col("fingerprint")}
    members = stored(
        df.select("fingerprint").dropna().distinct().withColumns(root_cell)
    )
    finalized = []
    num_blocks = search.max_distance + 1
    unused_bits = _BITS
    # Stop once few bits are unused: only 2**unused_bits distinct fingerprints can share all the other bits.
    while 2**unused_bits > search.cell_size and (
        block_bits := unused_bits // max(num_blocks, 2)
    ):
        oversized = stored(
            members.groupBy("cell")
            .count()
            .filter(col("count") > _OVERSIZED_CELL_FACTOR * search.cell_size)
        )
        if oversized.isEmpty():
            break
        finalized.append(join_lookup(members, oversized, ["cell"], "anti"))
        members = stored(
            _split_oversized_cells(
                join_lookup(members, oversized, ["cell"]),
                num_blocks,
                block_bits,
                search.cell_size,
            )
        )
        unused_bits -= block_bits
    cells = reduce(DataFrame.unionByName, finalized, members).select(
        "cell", "fingerprint"
    )
    return cells.repartition(get_shuffle_partitions(df.sparkSession), "cell")


def find_fingerprint_pairs(
    df: DataFrame, search: PivotSearchConfig = PivotSearchConfig()
) -> DataFrame:
    """Return each matching pair of distinct `fingerprint` values as `smaller`, `larger` and Hamming `distance`."""

    def find_cell_pairs(cell: pa.Table) -> pa.Table:
        values = cell["fingerprint"].to_numpy()
        return pa.table(
            list(np.sort(values[search.links(values)], axis=0)),
            names=["smaller", "larger"],
        )

    pairs = (
        _assign_cells(df, search)
        .groupBy("cell")
        .applyInArrow(find_cell_pairs, "smaller long, larger long")
        .distinct()
    )
    return pairs.withColumn(
        "distance", bit_count(col("smaller").bitwiseXOR(col("larger")))
    )


def with_duplicate_groups(
    df: DataFrame, search: PivotSearchConfig = PivotSearchConfig()
) -> DataFrame:
    """Add `group`, the smallest fingerprint in the connected component of each row's non-null `fingerprint`.

    The input is materialized, so it should not include the text column.
    """

    def build_star_edges(cell: pa.Table) -> pa.Table:
        values = np.sort(cell["fingerprint"].to_numpy())
        parents = values[label_local_components(search.links(values), len(values))]
        return pa.table({"node": values, "parent": parents}).filter(values != parents)

    df = stored(df.drop("group"))
    groups = connected_components(
        _assign_cells(df, search)
        .groupBy("cell")
        .applyInArrow(build_star_edges, "node long, parent long")
    )
    grouped = join_lookup(
        df, groups.toDF("fingerprint", "group"), ["fingerprint"], "left"
    )
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    search: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts with no words get fingerprint 0 and are matched as usual. Duplicate rows are preserved. Rows with a null
    id are matched too, but never determine the component id. Other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = stored(with_duplicate_groups(fingerprints, search))
    components = grouped.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("members")
    )
    labeled = join_lookup(
        grouped, components.filter(col("members") > 1), ["group"], "left"
    )
    return labeled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    search: PivotSearchConfig = PivotSearchConfig(),
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` (nulls last) from each near-duplicate group.

    Rows with the same id and text are deduplicated.
    """
    dedup_keys = {
        "no_id": isnull("doc_id"),
        "id": zeroifnull("doc_id"),
        "content": xxhash64("text"),
    }
    key_columns = [value.alias(name) for name, value in dedup_keys.items()]
    grouped = with_duplicate_groups(
        documents.select(
            *key_columns, fingerprint("text", shingle_words).alias("fingerprint")
        ),
        search,
    )
    canonical_keys = (
        grouped.groupBy("group")
        .agg(F.min(struct(*dedup_keys)).alias("first"))
        .select("first.*")
    )
    # Deduplication and the semi join partition by the same keys, so the texts are shuffled only once.
    deduplicated = documents.select(
        *key_columns, struct("*").alias("row")
    ).dropDuplicates(list(dedup_keys))
    return deduplicated.join(canonical_keys, list(dedup_keys), "semi").select("row.*")
