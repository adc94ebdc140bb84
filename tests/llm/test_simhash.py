"""Tests that SimHash fingerprints match a reference and that pivot search finds the same pairs as brute force."""

import string
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quotemill.llm import queries, simhash
from quotemill.session import create_small_dataframe
from tests.llm.corpus import (
    WORD_PATTERN,
    find_connected_components,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, load, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_duplicate_groups(rows) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    group_ids = find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, doc_ids
    )
    return list(
        zip(
            doc_ids,
            (f"{value:016x}" for value in fingerprints.tolist()),
            group_ids,
            strict=True,
        )
    )


def test_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in load(sample_dir, "documents").to_pylist()
    ]
    assert_same_rows(
        collect_tuples(queries.simhash_near_duplicates(spark, sample_dir)),
        reference_duplicate_groups(rows),
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows(spark):
    actual = collect_tuples(
        simhash.near_duplicates(make_documents(spark, make_edge_case_rows()))
    )
    assert_same_rows(
        [
            (doc_id, f"{fingerprint % 2**64:016x}", group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        reference_duplicate_groups(make_edge_case_rows()),
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_splitting_oversized_cells_preserves_all_pairs(spark, max_distance):
    rng = np.random.default_rng(0)
    flip_masks = np.uint64(1) << rng.choice(
        np.arange(3, 64, 4, dtype=np.uint64), (900, 4)
    )
    dense_cluster = np.uint64(0xF00DFACE12345678) ^ np.bitwise_or.reduce(
        flip_masks, axis=1
    )
    random_values = rng.integers(2**64, size=300, dtype=np.uint64)
    fingerprints = np.unique(
        np.concatenate(
            [dense_cluster, random_values, random_values ^ np.uint64(2**63 + 1)]
        ).view(np.int64)
    ).tolist()
    distances = (
        (a, b, ((a ^ b) % 2**64).bit_count()) for a, b in combinations(fingerprints, 2)
    )
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints * 2], "fingerprint long"
    )
    pairs_df = simhash.find_fingerprint_pairs(
        fingerprints_df, simhash.PivotSearchConfig(max_distance, cell_size=8)
    )
    assert sorted(collect_tuples(pairs_df)) == [
        pair for pair in distances if pair[2] <= max_distance
    ]


def test_transitive_matches_form_one_group(spark):
    chain = [2**bits - 1 for bits in range(0, 62, 2)]
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in [*chain, -(2**40)]], "fingerprint long"
    )
    groups = dict(
        collect_tuples(
            simhash.with_duplicate_groups(
                fingerprints_df, simhash.PivotSearchConfig(cell_size=4)
            )
        )
    )
    assert groups == dict.fromkeys(chain, 0) | {-(2**40): -(2**40)}


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(7, 3000)
    rows = [
        (None, text),
        (9, text.upper()),
        (4, text + " more"),
        (4, text + " more"),
        (4, generate_text(8)),
        (None, generate_text(9)),
    ]
    docs = make_documents(spark, [*rows, (2, None), (1, "")])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")), [*rows[3:], (1, "")]
    )


def test_empty_input(spark):
    assert simhash.near_duplicates(make_documents(spark, [])).collect() == []
