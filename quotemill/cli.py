"""Command-line interface: run a batch or streaming job on the given paths, or a named query on a data directory."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.jobs import ingest, profiles, reports, scaling, updates
from quotemill.jobs.loading import append_to_table, load_table
from quotemill.operators.trends import TrendRule
from quotemill.plans.registry import get_queries_by_name
from quotemill.session import build_session
from quotemill.sources.datasets import read_dataset, stream_dataset
from quotemill.sources.formats import FormatError
from quotemill.storage import catalog, exports
from quotemill.streaming import feed, loading
from quotemill.streaming import reports as live_reports

JOBS = {
    "prepare": ingest.prepare_quotes_from_csv,
    "load": load_table,
    "append": append_to_table,
    "export-quotes": ingest.export_quotes,
    "store-by-year": ingest.store_quotes_by_year,
    "store-summary": reports.store_ticker_year_summary,
    "drop-table": catalog.drop_table,
    "quarantine": ingest.quarantine_quote_lines,
    "clean": ingest.clean_prices,
    "consolidate": ingest.consolidate_quotes,
    "profile": profiles.profile_raw_files,
    "stock-report": reports.stock_report_from_text,
    "industry-report": reports.industry_report_from_text,
    "trend-report": reports.trend_report_from_text,
    "company-trend-report": reports.company_trend_report,
    "export-stocks": reports.publish_stock_report,
    "export-industries": reports.publish_industry_report,
    "export-open-close": reports.publish_open_close_report,
    "export-trends": reports.publish_trend_groups,
    "export-range-trends": reports.publish_range_trend_groups,
    "previews": reports.write_report_previews,
    "all-reports": reports.all_reports_from_raw,
    "merge-feed": updates.merge_price_feed,
    "refresh-stats": updates.refresh_yearly_stats,
    "resample": scaling.scaled_datasets,
    "scaling-study": scaling.reports_at_input_sizes,
}

# Maps each streaming command to its job class and input dataset type.
STREAMS = {
    "stream-load": (loading.QuoteLoader, "quote_lines"),
    "stream-prepare": (loading.QuotePreparer, "price_feed"),
    "stream-latest-prices": (feed.LatestPrices, "price_feed"),
    "stream-stocks": (feed.StockYearlyStats, "price_feed"),
    "stream-record-highs": (feed.RecordHighs, "price_feed"),
    "stream-lateness": (feed.FeedLateness, "price_feed"),
    "stream-industries": (live_reports.IndustryReport, "quotes"),
    "stream-trends": (live_reports.TrendGroups, "quotes"),
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add arguments from the job's signature: positionals for paths, names and input tables, options for the rest."""
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, str):
            parser.add_argument(
                "--" + name.replace("_", "-"), default=parameter.default
            )
        elif parameter.annotation in (str, DataFrame):
            parser.add_argument(name)
        elif parameter.annotation == Sequence[str]:
            parser.add_argument(name, nargs="+")
        elif parameter.annotation is bool:
            parser.add_argument("--" + name.replace("_", "-"), action="store_true")
        elif parameter.annotation in (int, TrendRule):
            defaults = (
                {name: parameter.default}
                if parameter.annotation is int
                else vars(parameter.default)
            )
            for option, default in defaults.items():
                parser.add_argument(
                    "--" + option.replace("_", "-"), type=int, default=default
                )


def _call_job(job: Callable, spark: SparkSession, args: argparse.Namespace):
    """Call a job with the parsed arguments that `_add_job_arguments` added for it."""
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            kwargs[name] = spark
        elif parameter.annotation is DataFrame:
            kwargs[name] = read_dataset(spark, getattr(args, name), name)
        elif parameter.annotation is TrendRule:
            kwargs[name] = TrendRule(
                *(getattr(args, field.name) for field in dataclasses.fields(TrendRule))
            )
        elif name in args:
            kwargs[name] = getattr(args, name)
    return job(**kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill",
        description="Daily stock price analytics on Spark.",
        epilog="An input may be Parquet or delimited text; its content decides. "
        "The arguments quotes, prices, companies and price_feed also take table:NAME for a catalog table.",
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default the submitted configuration decides",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="result rows to print (default 10)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )

    add_command("list", "List the named queries.")
    query_parser = add_command(
        "query", "Run a named query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=get_queries_by_name(), metavar="name")
    query_parser.add_argument(
        "data_dir",
        help=f"holds <table>.parquet for those it needs of: {', '.join(schemas.TABLES)}",
    )
    query_parser.add_argument(
        "--output", help="write the result to this new path as Parquet"
    )

    for name, job in JOBS.items():
        _add_job_arguments(add_command(name, _get_doc_summary(job)), job)
    for name, (job, _) in STREAMS.items():
        stream_parser = add_command(name, _get_doc_summary(job))
        stream_parser.add_argument(
            "input_path", help="the folder in which files arrive"
        )
        stream_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch such as every '1 minute'",
        )
        stream_parser.add_argument("--files-per-batch", type=int)
        _add_job_arguments(stream_parser, job)
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command in JOBS:
        return _call_job(JOBS[args.command], spark, args)
    if args.command in STREAMS:
        job_cls, table = STREAMS[args.command]
        job = _call_job(job_cls, spark, args)
        stream = stream_dataset(spark, args.input_path, table, args.files_per_batch)
        if args.every:
            job.start(stream, processingTime=args.every).awaitTermination()
            return job.result()
        return job.catch_up(stream)
    result = get_queries_by_name()[args.name](spark, args.data_dir)
    return exports.write_parquet(result, args.output) if args.output else result


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in get_queries_by_name().items():
            print(f"{name:28} {_get_doc_summary(query)}")
        return
    try:
        result = _run_command(build_session(args.master), args)
    except (FileExistsError, FormatError) as error:
        parser.exit(1, f"quotemill: {error}\n")
    if args.show and result is not None:
        result.show(args.show, truncate=60)
