"""Command-line interface for the corpus queries: ``python -m quotemill.llm QUERY DATA_DIR OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotemill.llm import queries
from quotemill.session import get_local_session
from quotemill.sources.panels import save_table


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if "sf_dir" in inspect.signature(query).parameters
    }
    parser = argparse.ArgumentParser(
        prog="quotemill.llm", description="Run a corpus query and save its result."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not as spark-submit says",
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and the other corpus tables"
    )
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = (
        get_local_session(args.local)
        if args.local
        else SparkSession.builder.appName("quotemill").getOrCreate()
    )
    save_table(queries_by_name[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
