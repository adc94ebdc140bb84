"""`python -m quotemill.llm QUERY DATA_DIR OUTPUT` runs a named corpus query and writes its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from quotemill.llm import queries
from quotemill.session import build_session
from quotemill.storage import exports, folders


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quotemill.llm", description="Training-data preparation on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master URL; by default the submitted configuration decides",
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "data_dir", help="holds the corpus tables as <table>.parquet"
            )
            subparser.add_argument("output", help="a new path for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    folders.require_writable(spark, args.output)
    exports.write_parquet(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
