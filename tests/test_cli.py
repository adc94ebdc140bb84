"""End-to-end CLI tests, from raw input files to reports."""

import pytest

from quotemill import cli
from quotemill.storage import exports
from tests.support import create_df, read_output_lines, make_yearly_quotes


def test_prepare_then_report(spark, tmp_path, capsys):
    prices_path, companies_path, quotes_path, report_path = (
        str(tmp_path / name) for name in ("p.csv", "c.csv", "quotes", "report")
    )
    (tmp_path / "p.csv").write_text(
        "A,1,2,2,1,3,10,2010-01-04\nA,2,3,3,2,4,30,2010-02-04\nB,1,1,1,1,1,1,2010-01-04\n"
    )
    (tmp_path / "c.csv").write_text(
        'ticker,exchange,name,sector,industry\nA,NYSE,"Alpha, Inc.; Units",N/A,N/A\n'
    )
    cli.main(["prepare", prices_path, companies_path, quotes_path])
    cli.main(["stock-report", quotes_path, report_path, "--single-file"])
    assert read_output_lines(report_path)[1:] == [
        "A\tAlpha, Inc.; Units\t2010\t50.00\t1.0\t4.0\t20.00"
    ]

    with pytest.raises(SystemExit, match="1"):
        cli.main(["stock-report", quotes_path, report_path])
    assert "exists already" in capsys.readouterr().err


def test_writes_named_query_output(spark, sample_dir, tmp_path):
    cli.main(
        [
            "--show",
            "0",
            "query",
            "profile_table",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_list_and_help(capsys):
    cli.main(["list"])
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in ("trend_groups", *cli.JOBS, *cli.STREAMS))


def test_table_and_streaming_jobs_accept_csv_input_and_rule_options(
    spark, tmp_path, capsys
):
    quotes_path = str(tmp_path / "quotes")
    export_path = str(tmp_path / "export")
    rows = make_yearly_quotes("A", {1990: 1.2, 1991: 2.0}) + make_yearly_quotes(
        "B", {1990: 0.9, 1991: 2.0}
    )
    exports.write_csv(create_df(spark, rows), quotes_path)
    rule_args = ["--since", "1990", "--length", "2", "--digits", "0"]

    cli.main(["--show", "0", "export-trends", quotes_path, export_path, *rule_args])
    assert read_output_lines(export_path) == ["[A, B]\t[1, 2]\t[1990, 1991]"]
    cli.main(["stream-trends", quotes_path, str(tmp_path / "job"), *rule_args])
    assert "[A, B]" in capsys.readouterr().out


def test_report_runs_on_loaded_table(spark, tmp_path):
    quotes_path = str(tmp_path / "quotes")
    export_path = str(tmp_path / "export")
    exports.write_csv(
        create_df(spark, make_yearly_quotes("A", {2010: 5.0})), quotes_path
    )
    cli.main(["load", quotes_path, "command_line_quotes", str(tmp_path / "table")])
    cli.main(["export-industries", "table:command_line_quotes", export_path])
    assert read_output_lines(export_path)[1:] == [
        "TECH\tCHIPS\t2010\t5.0\tA\tA Inc.\t5.0\tA\tA Inc.\t300\t1"
    ]
    cli.main(["drop-table", "command_line_quotes"])
    assert not spark.catalog.tableExists("command_line_quotes")
