"""Tests that streaming matches batch results regardless of micro-batch boundaries or mid-batch failures."""

import pyarrow.parquet as pq
import pytest

from quotemill import schemas
from quotemill.session import create_small_dataframe
from quotemill.sources.tables import read_table, stream_parquet
from quotemill.streaming import reports
from quotemill.streaming.message_log import MessageLog
from tests.support import (
    create_arrow_table,
    load,
    make_quote,
    collect_tuples,
    make_yearly_quotes,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_batch(input_dir, arrow_table) -> None:
    pq.write_table(
        arrow_table, input_dir / f"delivery-{len(list(input_dir.iterdir()))}.parquet"
    )


def delete_batch_commit(job_dir, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between the write and the commit."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / file_name).unlink()


def test_stream_inserts_updates_and_deletes_trend_group(spark, inbox, tmp_path):
    job = reports.TrendGroups(spark, str(tmp_path / "job"))
    yearly_changes = {2000: 1.0, 2001: 2.0, 2002: 3.0}

    def ingest_and_collect_members(rows):
        write_input_batch(inbox, create_arrow_table(rows))
        return [
            row.members
            for row in job.catch_up(
                stream_parquet(spark, str(inbox), schemas.QUOTES)
            ).collect()
        ]

    assert ingest_and_collect_members(
        make_yearly_quotes("B", yearly_changes)
        + make_yearly_quotes("C", yearly_changes)
    ) == [["B", "C"]]
    assert ingest_and_collect_members(make_yearly_quotes("A", yearly_changes)) == [
        ["A", "B", "C"]
    ]
    assert ingest_and_collect_members([make_quote("B", "2001-12-31", 5.0)]) == [
        ["A", "C"]
    ]
    assert collect_tuples(job.windows.changes(2)) == [("B", 2000, 1.0, -95.0, 3.0)]
    assert ingest_and_collect_members([make_quote("C", "2002-01-01", 0.0)]) == []


def test_late_duplicate_lookup_scans_only_matching_file(spark, tmp_path):
    message_log = MessageLog(spark, str(tmp_path), "feed_id long", ids_per_file=100)
    for batch_id in range(7):
        batch_df = spark.range(max(batch_id * 100 - 5, 0), batch_id * 100 + 100).toDF(
            "feed_id"
        )
        assert message_log.append_new(batch_df, batch_id).count() == 100

    late_batch_df = create_small_dataframe(
        spark, [(3,), (700,), (701,), (701,)], message_log.schema
    )
    (candidate_file,) = message_log.files_to_search(late_batch_df, 7)
    stored_ids = pq.read_table(candidate_file)["feed_id"].to_pylist()
    assert 3 in stored_ids and len(stored_ids) <= 100
    assert message_log.files_to_search(late_batch_df.filter("feed_id > 3"), 7) == []
    assert sorted(collect_tuples(message_log.append_new(late_batch_df, 7))) == [
        (700,),
        (701,),
    ]
    assert message_log.read().count() == 702
