"""CLI that exposes each function in `commands` as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from skyrisk.catalog import named_queries
from skyrisk.cli.commands import BATCH_COMMANDS, STREAM_COMMANDS
from skyrisk.functions.geo import BoundingBox
from skyrisk.session import build_session
from skyrisk.sources.topics import STARTS, Topic, open_topic
from skyrisk.streaming.job import await_all


def parse_box(text: str) -> BoundingBox | None:
    """Parse a bounding box from `MIN_LAT,MAX_LAT,MIN_LON,MAX_LON`; return None for `none`."""
    return None if text == "none" else BoundingBox(*map(float, text.split(",")))


_TOPIC_HELP = "a folder or kafka://host:port/name"
_OPTIONS = {
    "name": {"help": "a query, as shown by the list command"},
    "data": {"help": "the folder that holds the input tables"},
    "output": {"help": "where to write the result"},
    "folder": {"help": "the job's own folder; run the job on it again to continue"},
    "polls": {"help": "a table of raw position answers"},
    "answers": {"help": "a table of raw weather answers"},
    "states": {"help": "a table of stored flight records"},
    "weather": {"help": "a table of weather observations"},
    "plans": {"help": "a table of flight plans"},
    "table": {"help": "the folder of a job's table that only grows"},
    "airports": {"help": "a table of airports"},
    "archives": {"help": "a folder of saved collection runs"},
    "model": {"help": "the folder of a saved risk model"},
    "raw": {"type": open_topic, "help": f"the raw topic: {_TOPIC_HELP}"},
    "enriched": {"type": open_topic, "help": f"the enriched topic: {_TOPIC_HELP}"},
    "box": {"type": parse_box, "help": "MIN_LAT,MAX_LAT,MIN_LON,MAX_LON, or none"},
    "sample_size": {
        "type": int,
        "help": "flights to enrich per poll (default: %(default)s)",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "leave the days before YYYY-MM-DD as they are",
    },
    "start": {
        "choices": STARTS,
        "help": "where the first run begins (default: %(default)s)",
    },
    "console": {
        "action": "store_true",
        "help": "also print the results as they change",
    },
    "wall_clock": {
        "action": "store_true",
        "help": "window by processing time, not by arrival",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in named_queries().items():
            print(f"{name}: {_get_help_summary(query)}")
        return
    if "name" in options and options["name"] not in named_queries():
        parser.error(f"there is no query called {options['name']}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyrisk").setLevel(logging.INFO)
    topics = [value for value in options.values() if isinstance(value, Topic)]
    settings = dict(
        setting for topic in topics for setting in topic.session_settings().items()
    )
    spark = build_session(f"skyrisk {command.__name__}", settings=settings)
    if command in BATCH_COMMANDS:
        command(spark, **options)
        return
    once = options.pop("once")
    interval = options.pop("interval")
    job = command(spark, **options)
    if once:
        job.catch_up().show(truncate=False)
    else:
        await_all(job.start(interval))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "skyrisk", description="Flight delay risk on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in (*BATCH_COMMANDS, *STREAM_COMMANDS):
        name = command.__name__.replace("_", "-")
        summary = _get_help_summary(command)
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        kwargs = {"required": True} if is_required else {"default": parameter.default}
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, **kwargs, **_OPTIONS[parameter.name])
    if command in STREAM_COMMANDS:
        group = parser.add_mutually_exclusive_group()
        group.add_argument(
            "--once", action="store_true", help="process what has arrived and stop"
        )
        group.add_argument(
            "--interval", help="time between batches, such as '30 seconds'"
        )


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("%", " percent")
