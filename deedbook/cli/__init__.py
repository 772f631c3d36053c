"""Load, update, repair, export and report on a property store."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deedbook import catalogue
from deedbook.cli.arguments import summary
from deedbook.cli.commands import add_commands
from deedbook.plans.loading.jobs import RejectedLinesError
from deedbook.session import build_session
from deedbook.sources.batches import MissingTableError, UnfinishedBatchError
from deedbook.sources.lines import UnknownMonthError
from deedbook.sources.scratch import tidy_run
from deedbook.streaming.feed import LostCheckpointError

_HANDLED_ERRORS = (
    LostCheckpointError,
    MissingTableError,
    RejectedLinesError,
    UnfinishedBatchError,
    UnknownMonthError,
)


def _list_queries() -> None:
    for area in catalogue.AREAS:
        print(area.removeprefix("plans."))
        for name, query in catalogue.get_area_queries(area).items():
            print(f"  {name}: {summary(query)}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deedbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    add_commands(subparsers.add_parser)
    subparsers.add_parser("list", help="List the ready-made queries.")
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with tidy_run(spark):
            args.run(spark, args)
    except _HANDLED_ERRORS as error:
        raise SystemExit(f"deedbook: {error}") from error
