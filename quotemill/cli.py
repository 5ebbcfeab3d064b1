"""Command-line interface with one subcommand per job, each taking path arguments."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from quotemill.models import forecasts
from quotemill.operators.reshape import side_by_side
from quotemill.plans.feature_store import refresh_features, series_table
from quotemill.plans.features import (
    build_features_from_folder,
    build_features_from_saved_panel,
)
from quotemill.plans.ingest import panel_from_folder
from quotemill.session import get_local_session
from quotemill.settings import FeatureSettings
from quotemill.sources.panels import load_panel, load_table, save_table
from quotemill.streaming.daily import watch_exports


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder of CSV exports, put all series on one calendar and save the panel."""
    panel_df, rejected_df = panel_from_folder(spark, args.root)
    save_table(panel_df, args.output)
    if args.rejected:
        save_table(rejected_df, args.rejected)


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature table, from a folder of CSV exports or from a saved panel, and save it."""
    if args.keep_extra_columns and (args.panel or args.side_by_side):
        raise ValueError(
            "extra columns come from --exports, and cannot be put side by side"
        )
    if args.exports:
        features_df = build_features_from_folder(
            spark, args.exports, args.settings, args.keep_extra_columns
        ).table
    else:
        features_df = build_features_from_saved_panel(spark, args.panel, args.settings)
    save_table(
        (
            side_by_side(features_df, args.side_by_side)
            if args.side_by_side
            else features_df
        ),
        args.output,
    )


def store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a saved panel's features as a table that can be refreshed."""
    series_table(spark, args.table).replace(
        build_features_from_saved_panel(spark, args.panel, args.settings)
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new days, new series and corrections to a stored feature table."""
    refresh_features(
        series_table(spark, args.table), load_table(spark, args.updates), args.settings
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the price forecaster on a saved panel and save the model."""
    forecasts.train_price_model(load_panel(spark, args.panel), args.before, args.model)


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast prices with a saved model and save the forecasts."""
    save_table(
        forecasts.forecast_prices(
            load_panel(spark, args.panel), args.since, args.model
        ),
        args.output,
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table of clean quotes current as CSV exports arrive."""
    watch_exports(spark, args.root, args.table, args.interval).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, named like gaps.fill_linear, on a data folder and save its result."""
    module, _, name = args.name.partition(".")
    save_table(
        pkgutil.resolve_name(f"quotemill.queries.{module}:{name}")(
            spark, args.data_dir
        ),
        args.output,
    )


def _settings_file(path: str) -> FeatureSettings:
    try:
        return FeatureSettings.from_dict(json.loads(Path(path).read_text()))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotemill", description="Turn raw futures quotes into features."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not as spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    positional_args = {
        ingest: ("root", "output"),
        features: ("output",),
        store: ("panel", "table"),
        refresh: ("table", "updates"),
        train: ("panel", "model"),
        forecast: ("panel", "model", "output"),
        watch: ("root", "table"),
        query: ("name", "data_dir", "output"),
    }
    commands = {}
    for job, names in positional_args.items():
        commands[job] = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        commands[job].set_defaults(job=job)
        for name in names:
            commands[job].add_argument(name)

    commands[ingest].add_argument(
        "--rejected", metavar="PATH", help="also save the list of rejected files"
    )
    source = commands[features].add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--exports",
        metavar="ROOT",
        help="a folder with one subfolder of CSV files per series",
    )
    source.add_argument("--panel", metavar="PATH", help="a panel that ingest saved")
    commands[features].add_argument(
        "--side-by-side", nargs="+", metavar="SERIES", help="give one row per day"
    )
    commands[features].add_argument(
        "--keep-extra-columns", action="store_true", help="such as open interest"
    )
    for job in (features, store, refresh):
        commands[job].add_argument(
            "--settings",
            type=_settings_file,
            default=FeatureSettings(),
            metavar="JSON_FILE",
        )
    commands[train].add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="first day not to learn from",
    )
    commands[forecast].add_argument(
        "--since", type=date.fromisoformat, required=True, help="first day to forecast"
    )
    commands[watch].add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = (
        get_local_session(args.local)
        if args.local
        else SparkSession.builder.appName("quotemill").getOrCreate()
    )
    try:
        args.job(spark, args)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"quotemill: {error}") from error
