"""Load CRM target tables, deliver their feeds, and run the audits, reports and models around them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedwright.environment import QA, Environment
from feedwright.jobs import JOBS
from feedwright.loads.archive import rebuild_transactions
from feedwright.loads.bookings import BOOKINGS, booking_run
from feedwright.loads.loyalty import LOYALTY, loyalty_run
from feedwright.loads.nightly import finish_together
from feedwright.loads.pets import PETS, pet_run
from feedwright.loads.run import LOADED
from feedwright.loads.transactions import (
    TRANSACTIONS,
    load_into_existing,
    transaction_run,
)
from feedwright.periods import TimeWindow, parse_time, head_office_now
from feedwright.session import build_session
from feedwright.sinks.feed import EXACT, TIMESTAMP_FORMATS
from feedwright.sinks.versioned import VersionedTable
from feedwright.sources import Sources
from feedwright.streaming.arrivals import arriving
from feedwright.streaming.bookings import (
    BookingStream,
    BookingValueStream,
    StatusStream,
)
from feedwright.streaming.customers import LoyaltyStream, PetLinkStream
from feedwright.streaming.sales import StoreSalesStream, TransactionStream

# Each load's run, and the options that it takes; the first of them is required.
LOADS = {
    LOYALTY.job: (loyalty_run, ["run_time"]),
    PETS.job: (pet_run, ["run_time"]),
    BOOKINGS.job: (booking_run, ["booking_window"]),
    TRANSACTIONS.job: (transaction_run, ["sales_window", "stamp"]),
}
STREAMS = {
    stream.name: stream
    for stream in (
        TransactionStream,
        StoreSalesStream,
        LoyaltyStream,
        PetLinkStream,
        BookingStream,
        StatusStream,
        BookingValueStream,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Arguments are checked in full before Spark is started."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.environment = (
            Environment(options.root, options.env) if "root" in options else None
        )
    except ValueError as problem:
        parser.error(str(problem))
    for job in getattr(options, "jobs", ()):
        _, (required, *_) = LOADS[job]
        if getattr(options, required) is None:
            parser.error(f"{job} needs {_to_cli_flag(required)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedwright").setLevel(logging.INFO)
    return options.command(build_session(), options)


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    sources = Sources(spark, options.sources)
    switches = {
        name: getattr(options, name)
        for name in ("again", "keep_rejects", "single_file", "timestamp_form")
    }
    runs = [
        make_run(
            sources,
            options.environment,
            *(getattr(options, name) for name in parameters),
            **switches,
        )
        for job, (make_run, parameters) in LOADS.items()
        if job in options.jobs
    ]
    reports = finish_together(spark, runs)
    for report in reports:
        print(json.dumps(asdict(report)))
    return 0 if all(report.status == LOADED for report in reports) else 1


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    job = STREAMS[options.name](Sources(spark, options.sources), options.environment)
    if options.backfill:
        job.replay()
    inputs = [
        arriving(spark, table, f"{options.landing}/{table}", options.files_per_batch)
        for table in job.reads
    ]
    job.start(*inputs, every=options.every).awaitTermination()
    return 0


def _load_existing(spark: SparkSession, options: argparse.Namespace) -> int:
    sources = Sources(spark, options.sources)
    stamp = options.stamp or head_office_now()
    rewrite = load_into_existing(
        sources, options.environment, options.table, options.sales_window, stamp
    )
    print(json.dumps(asdict(rewrite)))
    return 0


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    version = rebuild_transactions(spark, options.environment)
    print(
        json.dumps(
            {
                "target_table": options.environment.table_name(TRANSACTIONS),
                "rows": version.inserted,
            }
        )
    )
    return 0


def _list_unused_files(spark: SparkSession, options: argparse.Namespace) -> int:
    for path in VersionedTable(spark, options.table).unused_folders(
        options.keep_versions
    ):
        print(path)
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    result = options.job(
        spark,
        options.sources,
        **{name: getattr(options, name) for name in _get_job_parameters(options.job)},
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    reading = argparse.ArgumentParser(add_help=False)
    writing = argparse.ArgumentParser(add_help=False)
    reading.add_argument(
        "--sources",
        required=True,
        help="folder of the source tables, or catalog:DATABASE",
    )
    writing.add_argument(
        "--root", required=True, help="folder under which all environments write"
    )
    writing.add_argument(
        "--env", default=QA, help="QA (default); any other name means production"
    )

    parser = argparse.ArgumentParser(
        prog="feedwright",
        description=__doc__,
        epilog="Times: yyyy-MM-dd HH:mm:ss, UTC.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, text: str, command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=text.partition("\n")[0], description=text, parents=shared
        )
        sub.set_defaults(command=command)
        return sub

    _add_load_options(
        add(
            "load",
            "Run the delta loads. Started again, do only what is left.",
            _load,
            reading,
            writing,
        )
    )
    _add_stream_options(
        add(
            "stream",
            "Keep a table current from arriving files.",
            _stream,
            reading,
            writing,
        )
    )
    existing = add(
        "load-existing",
        "Upsert till lines into another tool's table.",
        _load_existing,
        reading,
        writing,
    )
    existing.add_argument(
        "table", help="the name of a partitioned table in the catalog"
    )
    existing.add_argument(
        "--sales-window", required=True, **_build_window_option(ignore_suffix=True)
    )
    existing.add_argument(
        "--stamp", type=_time, help="default: the wall clock at UTC-7"
    )
    add(
        "rebuild",
        "Recover the transaction table from its delivered feeds.",
        _rebuild,
        writing,
    )
    unused = add(
        "unused-files",
        "List the data folders that a keyed table no longer needs.",
        _list_unused_files,
    )
    unused.add_argument("table", help="the table's folder")
    unused.add_argument("--keep-versions", type=int, default=2, help="default: 2")
    for job in JOBS:
        shared = (
            [reading, writing]
            if "environment" in _get_job_parameters(job)
            else [reading]
        )
        _add_job_options(
            add(job.__name__, inspect.getdoc(job).replace("``", ""), _run_job, *shared),
            job,
        )
    return parser


def _add_load_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--jobs",
        nargs="+",
        choices=LOADS,
        default=list(LOADS),
        help="default: all four",
    )
    command.add_argument(
        "--run-time", type=_time, help="the night of the loyalty and pet loads"
    )
    command.add_argument("--booking-window", **_build_window_option())
    command.add_argument("--sales-window", **_build_window_option(ignore_suffix=True))
    command.add_argument(
        "--stamp",
        type=_time,
        help="of the transaction load; default: the wall clock at UTC-7",
    )
    command.add_argument(
        "--again", action="store_true", help="repeat runs that have finished"
    )
    command.add_argument(
        "--keep-rejects",
        action="store_true",
        help="set competing rows aside instead of failing",
    )
    command.add_argument(
        "--single-file", action="store_true", help="deliver each feed as one file"
    )
    command.add_argument(
        "--timestamp-form",
        choices=TIMESTAMP_FORMATS,
        default=EXACT,
        help=f"default: {EXACT}",
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of arriving files for each table",
    )
    command.add_argument(
        "--backfill",
        action="store_true",
        help="first fill the table, once, from the stored sources",
    )
    command.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; default: catch up, stop",
    )


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """An option for each of the job's parameters. Times must be given, so that no run covers a stale period."""
    command.set_defaults(job=job)
    command.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    for name, default in _get_job_parameters(job).items():
        values = default if isinstance(default, tuple) else (default,)
        if isinstance(values[0], (date, TimeWindow)):
            command.add_argument(
                _to_cli_flag(name),
                required=True,
                help=f"such as {values[0]}",
                **_infer_option_kwargs(default),
            )
        elif name != "environment":
            shown = " ".join(map(str, values))
            command.add_argument(
                _to_cli_flag(name),
                default=default,
                help=f"default: {shown}",
                **_infer_option_kwargs(default),
            )


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """A job's parameters after the session and the sources, with their defaults."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _time(text: str) -> datetime:
    try:
        return parse_time(text)
    except ValueError as problem:
        raise argparse.ArgumentTypeError(str(problem)) from problem


def _infer_option_kwargs(default: Any) -> dict[str, Any]:
    """How to read a value of the same kind as ``default``."""
    if isinstance(default, TimeWindow):
        return _build_window_option()
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"nargs": "+", **_infer_option_kwargs(default[0])}
    return {
        "type": {datetime: _time, date: date.fromisoformat}.get(
            type(default), type(default)
        )
    }


def _build_window_option(ignore_suffix: bool = False) -> dict[str, Any]:
    class ReadWindow(argparse.Action):
        def __call__(self, parser, namespace, values, option_string=None) -> None:
            try:
                setattr(
                    namespace,
                    self.dest,
                    TimeWindow.parse(*values, ignore_suffix=ignore_suffix),
                )
            except ValueError as problem:
                raise argparse.ArgumentError(self, str(problem)) from problem

    return {"nargs": 2, "metavar": ("START", "END"), "action": ReadWindow}
