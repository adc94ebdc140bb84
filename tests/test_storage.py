"""Tests for output publishing, catalog tables, partition overwrites and scratch storage."""

import gzip
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from quotemill import schemas
from quotemill.sources import formats
from quotemill.storage import catalog, exports, folders, scratch
from tests.support import (
    assert_same_rows,
    create_df,
    make_quote,
    stopping_before_publishing,
    read_output_lines,
    collect_tuples,
)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        'a;"b"',
        " outer ",
        "tab\t",
        "\\",
        '\\"',
        '"',
        '""',
        "#",
        "株\U0001f4c8",
        "null",
    ]
    names += ["one\ntwo", "one\r\ntwo", "\r"]
    rows = [
        make_quote(
            name,
            "1970-01-02",
            11.579999923706055,
            name=name,
            industry=name,
            volume=2**62,
        )
        for name in names
    ]
    rows += [dict.fromkeys(schemas.QUOTES.names)] * 2 + [
        make_quote("N", "0001-01-01", float("nan"), low=-float("inf"))
    ]
    exports.write_csv(create_df(spark, rows), str(tmp_path / "out"))
    round_trip_df = exports.read_csv(
        spark, str(tmp_path / "out"), schemas.QUOTES, multi_line=True
    )
    assert_same_rows(
        round_trip_df.toArrow().to_pylist(),
        create_df(spark, rows).toArrow().to_pylist(),
    )


def test_csv_export_format(spark, tmp_path):
    row = make_quote(
        "A",
        "2010-01-04",
        1.5,
        volume=None,
        exchange="",
        name='x;"y"',
        sector=" s\\ ",
        industry="a\rb",
    )
    exports.write_csv(create_df(spark, [row]).coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("part-*")
    header = ";".join(schemas.QUOTES.names)
    assert (
        part_file.read_bytes().decode()
        == f'{header}\nA;1.5;1.5;1.5;1.5;;2010-01-04;;"x;""y""";" s\\ ";"a\rb"\n'
    )


@pytest.mark.parametrize("rows", [0, 11])
def test_every_exported_file_starts_with_the_header(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(exports, "_ROWS_PER_DATASET_FILE", 4)
    exports.write_csv(
        spark.range(0, 30, 1, 3).filter(f"id >= {30 - rows}"), str(tmp_path / "out")
    )
    lines_per_file = [
        part_file.read_text().split() for part_file in tmp_path.glob("out/part-*")
    ]
    assert {lines[0] for lines in lines_per_file} == {"id"}
    assert sorted(int(line) for lines in lines_per_file for line in lines[1:]) == list(
        range(30 - rows, 30)
    )


def test_empty_gzip_export_includes_header_for_validation(spark, tmp_path):
    exports.write_csv(create_df(spark, []), str(tmp_path / "out"), gzipped=True)
    (part_file,) = tmp_path.glob("out/part-*")
    assert (
        gzip.decompress(part_file.read_bytes()).decode()
        == ";".join(schemas.QUOTES.names) + "\n"
    )
    with pytest.raises(formats.FormatError, match="has the header"):
        formats.require_header(spark, str(tmp_path / "out"), schemas.QUOTES.names, ",")


def test_interrupted_overwrite_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "report")
    exports.write_tsv(spark.range(1), path)
    with stopping_before_publishing("report"), pytest.raises(InterruptedError):
        exports.write_tsv(spark.range(5, 6), path, replace=True)
    assert read_output_lines(path) == ["0"]
    assert [entry.name for entry in tmp_path.iterdir()] == ["report"]

    exports.write_tsv(spark.range(7, 8), path, replace=True)
    (backup_dir,) = tmp_path.glob(".report.replaced-*")
    assert (read_output_lines(path), read_output_lines(backup_dir)) == (["7"], ["0"])


def test_failed_swap_rolls_back_to_previous_output(spark, tmp_path):
    path = str(tmp_path / "report")
    exports.write_tsv(spark.range(1), path)
    with pytest.raises((OSError, Py4JJavaError)):
        folders.swap_in(spark, str(tmp_path / "vanished"), path)
    assert read_output_lines(path) == ["0"]


def test_overwrite_rejects_paths_that_are_not_previous_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            exports.write_tsv(spark.range(1), str(path), replace=True)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_year_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    rows = [
        make_quote("A", "2010-01-04", 1.0),
        make_quote("A", "2011-01-04", 2.0),
        make_quote("A", None, 3.0),
    ]
    exports.write_parquet_by_year(create_df(spark, rows), str(tmp_path))
    original_files = set(tmp_path.glob("year=2010/*"))
    stored_df = exports.write_parquet_by_year(
        create_df(spark, [make_quote("B", "2011-05-05", 4.0)] * 2), str(tmp_path)
    )
    assert_same_rows(
        collect_tuples(stored_df.select("year", "close")),
        [(2010, 1.0), (2011, 4.0), (2011, 4.0), (None, 3.0)],
    )
    assert set(tmp_path.glob("year=2010/*")) == original_files


def test_missing_year_partition_is_restored_after_interrupted_swap(spark, tmp_path):
    exports.write_parquet_by_year(
        create_df(spark, [make_quote("A", "2010-01-04", 1.0)]), str(tmp_path)
    )
    (tmp_path / "year=2010").rename(tmp_path / ".year=2010.outgoing")
    stored_df = exports.write_parquet_by_year(
        create_df(spark, [make_quote("A", "2011-01-04", 2.0)]), str(tmp_path)
    )
    assert sorted(collect_tuples(stored_df.select("year", "close"))) == [
        (2010, 1.0),
        (2011, 2.0),
    ]


def test_drop_table_is_idempotent_and_preserves_data_files(spark, tmp_path):
    assert (
        catalog.materialize_table(
            spark.range(3), "summary", str(tmp_path / "a summary")
        ).count()
        == 3
    )
    for _ in range(2):
        catalog.drop_table(spark, "summary")
        assert not spark.catalog.tableExists("summary")
    assert spark.read.parquet(str(tmp_path / "a summary")).count() == 3


def test_drop_table_rejects_managed_table(spark):
    spark.range(2).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_table(spark, "someone_elses")


def test_temp_views_are_scoped_to_sql_call(spark):
    spark.range(7).createTempView("mine")
    sql = "WITH both AS (SELECT * FROM mine UNION ALL SELECT * FROM extra) SELECT count(*) FROM both"
    assert collect_tuples(
        catalog.sql_over_views(spark, sql, mine=spark.range(1), extra=spark.range(2))
    ) == [(3,)]
    with pytest.raises(AnalysisException):
        catalog.sql_over_views(
            spark, "SELECT absent FROM extra", mine=spark.range(1), extra=spark.range(2)
        )
    assert not spark.catalog.tableExists("extra")
    assert spark.table("mine").count() == 7


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch.new_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(mock_spark)
