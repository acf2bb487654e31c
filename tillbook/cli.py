"""Validate, summarize and analyse sales transaction feeds on Spark."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillbook import commands
from tillbook.catalog import discover_queries
from tillbook.schema import HEADER
from tillbook.sources.sample import DEFAULT_ROW_COUNT, validate_row_count
from tillbook.warehouse.closing import CLOSE_DAY
from tillbook.warehouse.compaction import MAX_ROWS

DEFAULT_FEED = "data/transactions"
DEFAULT_SUMMARY = "data/daily-summary"

# For a session of the command's own: no web page, intermediate results are cleared away once
# unused, and a join's dominant keys are split even where that costs one more shuffle.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = vars(build_parser().parse_args(arguments))
    run = options.pop("run")
    master = options.pop("master", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    if run is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        with session(master) as spark:
            run(spark, **options)


@contextmanager
def session(master: str | None = None) -> Iterator[SparkSession]:
    """The active Spark session, or else one that lasts as long as the block."""
    if active := SparkSession.getActiveSession():
        yield active
    else:
        builder = SparkSession.builder.appName("tillbook").config(map=SESSION_SETTINGS)
        with (builder.master(master) if master else builder).getOrCreate() as spark:
            yield spark


def build_parser() -> ArgumentParser:
    """The commands, with arguments that are named after the parameters of their functions."""
    parser = ArgumentParser(
        "tillbook", description=__doc__, epilog=f"CSV header: {HEADER}"
    )
    parsers = parser.add_subparsers(title="commands", required=True)

    def command(run: Callable[..., None], **paths: str) -> ArgumentParser:
        added = parsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        added.add_argument(
            "--master", help="cluster address; by default that of spark-submit"
        )
        added.set_defaults(run=run)
        for name, meaning in paths.items():
            added.add_argument(name, help=meaning)
        return added

    feed = "CSV file or folder"
    summary = "published summary"
    tables = "folder of stored tables"
    optional = {"nargs": "?", "help": "default: %(default)s"}

    summarize = command(commands.summarize)
    summarize.add_argument("feed", default=DEFAULT_FEED, **optional)
    summarize.add_argument("summary", default=DEFAULT_SUMMARY, **optional)

    generate = command(commands.generate)
    generate.add_argument("feed", default=DEFAULT_FEED, **optional)
    generate.add_argument(
        "rows", type=_row_count, default=DEFAULT_ROW_COUNT, **optional
    )

    command(commands.export, feed=feed, output="folder to replace")
    command(commands.reconcile, feed=feed, summary=summary)
    backfill = command(commands.backfill, feed=feed, summary=summary)
    report = command(
        commands.report, summary=summary, output="new folder for the report"
    )
    for ranged in (backfill, report):
        ranged.add_argument("first_date", type=date.fromisoformat)
        ranged.add_argument("last_date", type=date.fromisoformat)

    refresh = command(
        commands.refresh, feed=feed, folder="holds the summary and its state"
    )
    refresh.add_argument(
        "delivery", type=datetime.fromisoformat, help="its date or time, in UTC"
    )
    command(commands.quarantine, tables=tables, folder="holds the quarantine")
    command(commands.restore, tables=tables, output="new folder for the files")
    merge = command(commands.merge, tables=tables, folder="holds the ledger")
    merge.add_argument(
        "--received-from", type=date.fromisoformat, help="skip earlier deliveries"
    )

    close = command(commands.close, tables=tables, folder="holds the books")
    close.add_argument(
        "last_month", type=date.fromisoformat, help="any day of that month"
    )
    close.add_argument(
        "--close-day", type=int, default=CLOSE_DAY, help="of the following month"
    )
    command(commands.mart, tables=tables, folder="holds the facts and dimensions")
    compact = command(commands.compact, folder="holds the store")
    compact.add_argument(
        "--add", metavar="TABLES", help="first append their valid records"
    )
    compact.add_argument("--max-rows", type=int, default=MAX_ROWS, help="per file")
    erase = command(
        commands.erase, tables="stored on the first run", folder="holds the archive"
    )
    erase.add_argument(
        "keep_from", type=date.fromisoformat, help="who was seen since then stays"
    )

    resumable = "holds the output and the stream's progress"
    watch = command(
        commands.watch, landing="folder in which CSV files land", folder=resumable
    )
    stream = command(commands.stream, tables=tables, folder=resumable)
    stream.add_argument("job", choices=commands.STREAMS)
    for continuous in (watch, stream):
        continuous.add_argument(
            "--interval", help="such as '1 minute'; else catch up and end"
        )
        continuous.add_argument("--files-per-batch", type=int, default=1000)

    query = command(commands.query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("tables", help=tables)
    query.add_argument("output", help="new folder for the result")
    query.add_argument("parameters", nargs="*", help="such as cutoff=2024-03-01")

    parsers.add_parser("list", help="Describe the named queries.").set_defaults(
        run=None
    )
    return parser


def _row_count(text: str) -> int:
    try:
        return validate_row_count(int(text))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None
