"""Tests that packing places every token exactly once, respects sequence capacity and needs little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import packing, queries
from quotemill.llm.packing_plan import plan_sequences
from quotemill.llm.tokens import TokenEncoder
from quotemill.session import create_small_dataframe
from tests.llm.corpus import (
    make_documents,
    id_bytes,
    get_reference_token_ids,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, load, collect_tuples

VOCABULARY_FILE = "byte_bpe_50k.json"


def reference_packed_segments(rows, capacity: int) -> list[tuple]:
    segments = []
    for (doc_id, _), token_ids in zip(
        rows,
        get_reference_token_ids(VOCABULARY_FILE, [text for _, text in rows], 0),
        strict=True,
    ):
        for segment_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            segments.append(
                (
                    doc_id,
                    segment_index,
                    start,
                    end - start,
                    id_bytes(token_ids[start:end]),
                )
            )
    return segments


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(
    counts: dict[int, int], capacity: int, groups: int = 256
) -> int:
    runs = plan_sequences(counts, capacity, groups, 0.125)
    planned_counts = Counter()
    for run in runs:
        assert (
            0
            <= run.free
            == capacity - sum(length * count for length, count in run.layout)
            < capacity
        )
        for length, count in run.layout:
            planned_counts[length] += count * run.sequences
    assert planned_counts == counts
    return sum(run.sequences for run in runs)


def test_sample_documents(spark, sample_dir):
    expected = reference_packed_segments(
        [
            (row["doc_id"], row["text"])
            for row in load(sample_dir, "documents").to_pylist()
        ],
        2048,
    )
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*segment[:4], zlib.crc32(segment[4])) for segment in expected],
    )
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    encoder = TokenEncoder(spark, queries.vocabulary_file(VOCABULARY_FILE), 0)
    rows = make_edge_case_rows() + [
        (n_tokens, " a" * (n_tokens - 1)) for n_tokens in (63, 64, 65, 128)
    ]
    packed_df = packing.pack(
        packing.split_into_pieces(make_documents(spark, rows), encoder, 64), 64
    )
    segments = packed_df.collect()
    sequences = {row.sequence_id: row for row in packing.sequences(packed_df).collect()}
    assert_same_rows([row[:5] for row in segments], reference_packed_segments(rows, 64))
    assert count_gapless_sequences(segments, 64) == len(sequences)
    for row in segments:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.usefixtures("as_if_large")
def test_packing_is_independent_of_partitioning_and_column_name_conflicts(spark):
    segments_df = spark.range(3000).selectExpr(
        "id AS position", "id % 90 + 1 AS length", "0 AS offset", "'x' AS row"
    )
    baseline_rows, repartitioned_rows = (
        sorted(packing.pack(segments_df.repartition(count), 100).collect())
        for count in (1, 7)
    )
    assert baseline_rows == repartitioned_rows
    assert [row.position for row in baseline_rows] == list(range(3000))
    count_gapless_sequences(baseline_rows, 100)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 48), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 20),
)
def test_plan_covers_any_length_histogram_exactly(counts, groups):
    count_planned_sequences(counts, 48, groups)


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    # Best-fit decreasing needs 11,000 sequences for this input.
    assert (
        count_planned_sequences(
            {510: 6000, 270: 6000, 260: 6000, 230: 12_000}, 1000, groups=5
        )
        == 9000
    )


def test_padding_is_under_half_a_percent_at_trillion_token_scale():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.9, 100_000).astype(int) % 2048 + 1
    )
    counts = {
        length: count * 20_000 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_planned_sequences(counts, 2048)
        < 1.005 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_reclaims_rounding_slack_without_short_segments():
    # Restricting each slot to its own length group would waste 1.2% of capacity.
    lengths = np.random.default_rng(0).integers(300, 900, 20_000)
    assert (
        count_planned_sequences(Counter(lengths.tolist()), 2048)
        < 1.006 * lengths.sum() / 2048
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_segment_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        packing.pack(
            create_small_dataframe(spark, [(length,), (3,)], "length long"), 10
        )


def test_empty_input(spark):
    assert queries.build_packing_index(make_documents(spark, [])).collect() == []
