"""Tests that each pipeline stage drops only the expected rows and that the stages run end to end."""

import pytest

import corpus_pipeline
from quotemill.llm.queries import read_corpus_table
from quotemill.storage.scratch import stored
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_quality import reference_quality_metrics
from tests.llm.test_simhash import reference_duplicate_groups
from tests.support import assert_same_rows, collect_tuples


def run_pipeline_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_sample_documents(spark, sample_dir):
    *stage_dfs, packed_df = run_pipeline_stages(
        spark, read_corpus_table(spark, sample_dir, "documents"), sample_dir
    )
    source, language_filtered, quality_filtered, deduplicated = (
        dict(collect_tuples(docs.select("doc_id", "text"))) for docs in stage_dfs
    )
    assert len(language_filtered) > 0.99 * len(source)

    metrics = [reference_quality_metrics(*row) for row in language_filtered.items()]
    passing_symbol_counts = {
        doc_id: n_symbols
        for doc_id, _, _, n_symbols, *_, base_failed in metrics
        if not base_failed
    }
    assert (
        {
            doc_id
            for doc_id, n_symbols in passing_symbol_counts.items()
            if n_symbols == 0
        }
        <= set(quality_filtered)
        < set(passing_symbol_counts)
    )
    assert (
        set(deduplicated)
        == {
            group_id
            for *_, group_id in reference_duplicate_groups(
                list(quality_filtered.items())
            )
        }
        < set(quality_filtered)
    )

    assert {row.doc_id for row in packed_df.collect()} == set(deduplicated)
    count_gapless_sequences(packed_df.collect(), 2048)
    assert_same_rows(
        collect_tuples(corpus_pipeline.run(spark, sample_dir)),
        collect_tuples(packed_df),
    )


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [(make_edge_case_rows(), [1012, 1013, 1013, None, -5]), ([], [])],
)
def test_edge_case_and_empty_input(spark, sample_dir, rows, survivors):
    packed_df = run_pipeline_stages(spark, make_documents(spark, rows), sample_dir)[-1]
    assert_same_rows(
        [row.doc_id for row in packed_df.filter("piece = 0").collect()], survivors
    )
