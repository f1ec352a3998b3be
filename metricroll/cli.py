"""CLI for schedulers and ``spark-submit``. Exits with status 1 on a rejected batch and 2 on invalid input."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from metricroll.cluster import session_builder
from metricroll.operators.ordering import limit_rows
from metricroll.plans.ingest import LineIngest
from metricroll.plans.job import DeliveryError
from metricroll.plans.replay import replay
from metricroll.plans.scheduled import run_from_settings, stream_from_settings
from metricroll.settings import Settings
from metricroll.sinks.csv_export import write_csv_export, write_grid_csv_export
from metricroll.sinks.tables import Table
from metricroll.sources.archive import EventArchive
from metricroll.windows import TimeWindow, floor_hour


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "dry_run": args.dry_run,
        "limit": args.limit,
        "quarantine_statuses": args.quarantine,
    }
    for record in run_from_settings(
        spark, args.settings, args.clock, args.lag_hours, **options
    ):
        print(json.dumps(asdict(record), default=str))


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_from_settings(
        spark, args.settings, args.start, args.every
    ).awaitTermination()


def _ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    state = Settings.load(spark, args.settings).job().state
    state.run_ledger().orderBy("run_id", ascending=False).show(
        args.runs, truncate=False
    )
    print(f"pointer: {state.pointer.read()}")


def _cmd_set_pointer(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.to != floor_hour(args.to):
        raise ValueError(f"the pointer must be a whole hour, got {args.to}")
    pointer = Settings.load(spark, args.settings).job().state.pointer
    pointer.advance(args.to)
    print(f"pointer: {pointer.read()}")


def _cmd_preview(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings.load(spark, args.settings)
    points = settings.source().points(settings.spec, TimeWindow(args.start, args.end))
    preview_df = limit_rows(
        points, ["hour", *settings.spec.series], args.limit
    ).orderBy("row_no")
    print(*preview_df.columns, sep="\t")
    # Fetch one partition at a time so that --limit ALL can be piped without collecting every row on the driver.
    for row in preview_df.toLocalIterator():
        print(*row, sep="\t")


def _cmd_export(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings.load(spark, args.settings)
    window = TimeWindow(args.start, args.end)
    source, spec = settings.source(), settings.spec
    if spec.zero_fill:
        print(write_grid_csv_export(source.grid(spec, window), args.target))
    else:
        print(write_csv_export(source.points(spec, window), spec.series, args.target))


def _cmd_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings.load(spark, args.settings)
    replay(
        Table(spark, args.target),
        settings.source(),
        settings.spec,
        args.start,
        args.end,
        args.as_of,
    )


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest = LineIngest(spark, args.target)
    ingest.load_folder(args.folder)
    print(f"lines in quarantine: {ingest.quarantine().count()}")


def _cmd_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    EventArchive(spark, args.target, args.time_column).add(
        spark.read.parquet(args.folder), args.load_no
    )


def _parse_row_limit(text: str) -> int | str:
    return "ALL" if text.upper() == "ALL" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    time_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}
    settings = argparse.ArgumentParser(add_help=False)
    settings.add_argument("settings", help="the job's INI file")
    window = argparse.ArgumentParser(add_help=False)
    window.add_argument("--start", required=True, help="first hour", **time_kwargs)
    window.add_argument(
        "--end", required=True, help="end of the last hour", **time_kwargs
    )
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--target", required=True, help="folder of the table to write")

    parser = argparse.ArgumentParser(
        prog="metricroll", description="Zero-filled hourly metrics on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=list(parents)
        )
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_command(
        "run", _cmd_run, "ship the closed hours since the pointer", settings
    )
    subparser.add_argument(
        "--clock", help="the time to act at; by default now", **time_kwargs
    )
    subparser.add_argument("--lag-hours", type=int, help="overrides the settings")
    subparser.add_argument(
        "--dry-run", action="store_true", help="build every request but send none"
    )
    subparser.add_argument(
        "--limit",
        type=_parse_row_limit,
        default="ALL",
        help="a run takes only ALL; see preview",
    )
    status_kwargs = {
        "type": int,
        "action": "append",
        "default": [],
        "metavar": "STATUS",
    }
    subparser.add_argument(
        "--quarantine",
        help="give up batches that get this status, and go on",
        **status_kwargs,
    )

    subparser = add_command(
        "stream",
        _cmd_stream,
        "follow a folder of events and ship hours as they close",
        settings,
    )
    subparser.add_argument(
        "--start", help="first hour to ship, if the job has no pointer", **time_kwargs
    )
    subparser.add_argument(
        "--every", help='keep running with a period such as "10 minutes"'
    )

    subparser = add_command(
        "ledger", _ledger, "show the latest runs and the pointer", settings
    )
    subparser.add_argument("--runs", type=int, default=20)

    subparser = add_command(
        "set-pointer", _cmd_set_pointer, "move the pointer forward", settings
    )
    subparser.add_argument(
        "to", help="the first hour that is still to be shipped", **time_kwargs
    )

    subparser = add_command(
        "preview", _cmd_preview, "show the first points of a window", settings, window
    )
    subparser.add_argument(
        "--limit", type=_parse_row_limit, default=20, help="a number of rows, or ALL"
    )

    add_command(
        "export",
        _cmd_export,
        "write a window as sorted CSV files",
        settings,
        window,
        target,
    )

    subparser = add_command(
        "replay",
        _cmd_replay,
        "rebuild a window of a table of points",
        settings,
        window,
        target,
    )
    subparser.add_argument(
        "--as-of", required=True, help="ignore rows loaded later", **time_kwargs
    )

    subparser = add_command(
        "ingest", _cmd_ingest, "load a folder of text exports", target
    )
    subparser.add_argument("folder")

    subparser = add_command(
        "archive", _cmd_archive, "file a Parquet folder of events by their time", target
    )
    subparser.add_argument("folder")
    subparser.add_argument(
        "--load-no", type=int, required=True, help="a number that is filed only once"
    )
    subparser.add_argument("--time-column", default="served_ts")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    # Set the level for this package only: at DEBUG, Py4J would log every argument, including passwords.
    logging.getLogger("metricroll").setLevel(args.log_level)
    try:
        args.action(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except (DeliveryError, ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"metricroll: {type(error).__name__}: {error}", file=sys.stderr)
        return 1 if isinstance(error, DeliveryError) else 2
    return 0
