"""Tests that token files round-trip every document in order and support zero-copy sequence reads."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries, task_files, token_files
from quotemill.llm.tokens import TokenEncoder
from tests.llm.corpus import (
    make_documents,
    id_bytes,
    get_reference_token_ids,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, load, collect_tuples

VOCABULARY_FILE = "word_bpe_49k.json"


def create_encoder(spark, end_id: int = 2) -> TokenEncoder:
    return TokenEncoder(spark, queries.vocabulary_file(VOCABULARY_FILE), end_id)


def test_sample_documents(spark, sample_dir):
    table = load(sample_dir, "documents").sort_by("doc_id").to_pydict()
    token_ids = get_reference_token_ids(VOCABULARY_FILE, table["text"], 2)
    checksums = (zlib.crc32(id_bytes(doc_token_ids)) for doc_token_ids in token_ids)
    expected = zip(
        table["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
        strict=False,
    )
    assert sorted(
        collect_tuples(queries.token_file_round_trip(spark, sample_dir))
    ) == list(expected)


@pytest.mark.parametrize(
    ("end_id", "id_type"), [(0, pa.uint16()), (70_000, pa.uint32())]
)
def test_edge_case_rows_round_trip_across_batches_and_files(
    spark, tmp_path, end_id, id_type
):
    path = str(tmp_path / "token files é")
    rows = make_edge_case_rows()
    layout = token_files.TokenFileLayout(
        sequence_length=50, sequences_per_batch=3, tokens_per_file=200
    )
    token_files.write_token_files(
        make_documents(spark, rows), path, create_encoder(spark, end_id), layout
    )

    actual = sorted(
        token_files.read_token_files(spark, path).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*rows, strict=True)
    expected = zip(
        doc_ids,
        map(id_bytes, get_reference_token_ids(VOCABULARY_FILE, texts, end_id)),
        strict=True,
    )
    assert_same_rows([(row.doc_id, row.ids) for row in actual], list(expected))
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    mapped_sequences = token_files.MappedSequences(path)
    allocated_before = pa.total_allocated_bytes()
    sequences = list(mapped_sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert sequences[0]["input_ids"].type == pa.list_(id_type, 50)
    unmasked_ids = [
        row["input_ids"].flatten().filter(row["attention_mask"].flatten())
        for row in sequences
    ]
    assert id_bytes(np.concatenate(unmasked_ids)) == b"".join(row.ids for row in actual)


def test_empty_input_and_existing_output_path(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(
        make_documents(spark, []), path, create_encoder(spark)
    )
    assert (
        token_files.read_token_files(spark, path).collect()
        == list(token_files.MappedSequences(path))
        == []
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_documents(spark, []), path, create_encoder(spark)
        )


def test_files_from_failed_task_attempts_are_not_published(spark, tmp_path):
    def write_partition(batches, new_path):
        for content in (b"left by a lost attempt", b"reported"):
            with task_files.open_output(file := new_path()) as sink:
                sink.write(content)
        yield file, [sum(map(len, batches))]

    with task_files.publishing_files(
        spark.range(0, 5, 1, 2), write_partition, str(tmp_path / "out"), ".bin"
    ) as (_, files):
        assert files == {"part-0000000.bin": [2], "part-0000001.bin": [3]}
        assert not (tmp_path / "out").exists()
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]
    assert [file.read_bytes() for file in (tmp_path / "out").glob("[!._]*")] == [
        b"reported"
    ] * 2
