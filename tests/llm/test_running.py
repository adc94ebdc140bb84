"""Tests that corpus queries run from the CLI and that their results survive executor loss."""

import pytest

from quotemill.llm import queries
from quotemill.llm.__main__ import main
from tests.support import assert_same_rows, collect_tuples


def test_cli_writes_query_output(spark, sample_dir, tmp_path):
    main(["predicted_languages", sample_dir, str(tmp_path / "out")])
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()


@pytest.mark.parametrize(
    "query",
    [queries.simhash_near_duplicates, queries.packed_pieces, queries.warc_round_trip],
)
@pytest.mark.usefixtures("as_if_large")
def test_results_survive_loss_of_shuffle_outputs_and_cached_blocks(
    spark, sample_dir, query
):
    result_df = query(spark, sample_dir)
    expected = collect_tuples(result_df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(collect_tuples(result_df), expected)
