"""The options of each command."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from zoneinfo import available_timezones

from tillstream.cli import commands
from tillstream.functions.calendar import UTC
from tillstream.plans.catalog import JOBS
from tillstream.search.browse import PAGE_SIZE
from tillstream.search.console import NEWEST_FIRST
from tillstream.sinks.bulk import DEFAULT_INDEX, DEFAULT_LIMITS
from tillstream.sinks.targets import ALL_OUTPUTS
from tillstream.sources.topic import DEFAULT_PARTITIONS, DEFAULT_TOPIC
from tillstream.streaming.runner import DEFAULT_INTERVAL_SECONDS
from tillstream.streaming.takeover import DEFAULT_GROUP

_OptionGroup = Callable[[ArgumentParser], None]


def build_parser() -> ArgumentParser:
    """A parser whose result holds the function to call as `command`."""
    parser = ArgumentParser(
        prog="tillstream", description="Transaction analytics on Spark."
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None], *groups: _OptionGroup) -> None:
        summary = command.__doc__
        own = choices.add_parser(command.__name__, help=summary, description=summary)
        own.set_defaults(command=command)
        for add_options in groups:
            add_options(own)

    add(commands.stream, _stream, _topic, _folder, _targets, _schedule)
    add(commands.backfill, _stored, _topic, _folder, _targets)
    add(commands.publish, _publish, _topic)
    add(commands.live, _live, _topic, _folder, _schedule)
    add(commands.prices, _stored, _topic, _folder, _schedule)
    add(commands.feed, _time_zone, _topic, _folder, _schedule)
    add(commands.archive, _topic, _folder, _schedule)
    add(commands.search, _search)
    add(commands.run, _run)
    add(commands.jobs)
    return parser


def _topic(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    place = group.add_mutually_exclusive_group(required=True)
    place.add_argument("--kafka", metavar="HOST:PORT", help="the bootstrap servers")
    place.add_argument(
        "--topic-folder", metavar="PATH", help="Parquet files in place of Kafka"
    )
    group.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    group.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="default: %(default)s",
    )
    group.add_argument(
        "--kafka-option", help="passed on to Spark's connector", **_pairs()
    )


def _folder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        help="shared folder for the job's tables and its progress",
    )


def _time_zone(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time-zone",
        type=_zone,
        default=UTC,
        help="where days begin (default: %(default)s)",
    )


def _targets(parser: ArgumentParser) -> None:
    _time_zone(parser)
    database = parser.add_argument_group("PostgreSQL, in place of tables in the folder")
    database.add_argument("--db-host")
    database.add_argument("--db-port", type=int, default=5432)
    database.add_argument("--db-name", default="postgres")
    database.add_argument("--db-user", default="postgres")
    database.add_argument(
        "--db-password",
        default=os.environ.get("PGPASSWORD"),
        help="default: $PGPASSWORD",
    )
    index = parser.add_argument_group("search index")
    index.add_argument(
        "--index-url", help="a service in place of a table in the folder"
    )
    index.add_argument("--index-name", default=DEFAULT_INDEX)
    index.add_argument("--bulk-bytes", type=int, default=DEFAULT_LIMITS.max_bytes)
    index.add_argument(
        "--bulk-documents", type=int, default=DEFAULT_LIMITS.max_documents
    )


def _schedule(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        metavar="SECONDS",
        help="how often a batch starts and progress is saved (default: %(default)s)",
    )
    parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="end when no message is left, instead of running until stopped",
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--outputs",
        nargs="+",
        choices=ALL_OUTPUTS,
        default=ALL_OUTPUTS,
        metavar="OUTPUT",
        help="any of %(choices)s (default: all)",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on the first bad message"
    )
    parser.add_argument(
        "--print", action="store_true", help="log each transaction on its executor"
    )
    parser.add_argument(
        "--commits", metavar="PATH", help="a log of offsets at which to start"
    )
    parser.add_argument(
        "--group", default=DEFAULT_GROUP, help="whose offsets to use and record"
    )


def _stored(parser: ArgumentParser) -> None:
    parser.add_argument(
        "stored", help="the transaction table before the messages, as Parquet"
    )


def _publish(parser: ArgumentParser) -> None:
    parser.add_argument("purchases", help="the waiting purchases, as Parquet")
    parser.add_argument(
        "--unsent", required=True, help="folder for those that cannot be sent"
    )
    parser.add_argument(
        "--reports", help="folder for a delivery report on each purchase"
    )


def _live(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=commands.LIVE_TABLES)


def _search(parser: ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--folder", help="the folder of a job that keeps the index there"
    )
    place.add_argument(
        "--export", metavar="PATH", help="doc_id and doc_source, as Parquet"
    )
    parser.add_argument("--index-name", default=DEFAULT_INDEX)
    parser.add_argument("--where", default="true", help="a SQL condition")
    parser.add_argument(
        "--score", default=NEWEST_FIRST, help="a SQL expression; highest first"
    )
    parser.add_argument(
        "--size", type=int, default=PAGE_SIZE, help="how many hits to list"
    )
    parser.add_argument("--group-by", help="a SQL expression", **_pairs())
    parser.add_argument("--metric", help="a SQL aggregate", **_pairs())
    _add_output_options(parser)


def _run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="see the command `jobs`"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("--output-dir", help="where a job that writes keeps its tables")
    parser.add_argument(
        "--set", help="a parameter; dates in ISO 8601, lists by commas", **_pairs()
    )
    _add_output_options(parser)


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="or print this many"
    )


def _pairs() -> dict:
    return {"type": _pair, "action": "append", "default": [], "metavar": "NAME=VALUE"}


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _zone(name: str) -> str:
    if name != UTC and name not in available_timezones():
        raise ArgumentTypeError(f"unknown time zone {name!r}")
    return name
