"""Command-line interface. Functions in `batch` and `streaming` become subcommands, with their parameters as options."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from streamlens.cli import batch, streaming
from streamlens.session import build_session
from streamlens.streaming.runner import Mode, Schedule


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# Option value parsers, keyed by the parameter's type annotation.
_PARSERS = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": _instant,
    "timedelta": _seconds,
    "Mode": Mode,
}

_HELP = {
    "allowance": "seconds that a health window waits for late reports",
    "captures": "root of a folder tree of <stream id>/<image file>",
    "chat_topic": "the chat topic",
    "data": "folder with the service's tables",
    "day": "the UTC day, as YYYY-MM-DD; all days if omitted",
    "folder": "the job's own folder, for its output and checkpoint; use it again to resume",
    "fps": "frames per second and stream; 0 or less for no limit",
    "jitter_samples": "latencies that jitter is measured over",
    "lateness": "seconds that a periodic report waits for late frames before it goes out",
    "limit": "messages per stream or page",
    "load_id": "a name for this load; a name that was applied before is skipped",
    "load_number": "the number of this load, above those before it; one that was published before is skipped",
    "metrics_topic": "the metrics topic",
    "mode": "backlog (input is complete), catch-up (more will follow) or live (keep running)",
    "name": "one of the names that list-queries prints",
    "output": "where to write the result",
    "partitions": "partitions of a Parquet topic",
    "period": "seconds between a stream's reports",
    "quarantine": "table for the records that cannot be stored",
    "rows": "rows to print",
    "since": "first instant, in ISO 8601 (UTC unless it says otherwise)",
    "slide": "seconds between the starts of health windows",
    "source": "Parquet file or folder to read",
    "start": "where a first run begins: earliest, latest, or a Parquet table with the log positions already read",
    "stream_id": "the exact stream id",
    "table": "the Parquet table that the command maintains or reads",
    "target": "kafka://host:port/name to publish to; a Parquet topic in the job's folder if omitted",
    "threshold": "seconds of silence that make a stall",
    "topic": "kafka://host:port/name, or a Parquet file or folder of records",
    "train_before": "end of the training period, in ISO 8601 (UTC unless it says otherwise)",
    "trigger": "seconds between live micro-batches",
    "until": "first instant that is left out, in ISO 8601 (UTC unless it says otherwise)",
    "viewer_counts": "the folder of a track-viewers job",
    "viewer_events": "Parquet file or folder of viewer events",
    "window": "length of a health window in seconds",
}


def _add_options(parser: ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        if name == "schedule":
            _add_options(parser, Schedule)
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                "--" + name.replace("_", "-"),
                type=_PARSERS[parameter.annotation.removesuffix(" | None")],
                required=is_required,
                default=None if is_required else parameter.default,
                help=_HELP[name],
            )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(
        "streamlens", description="Telemetry, audience and chat jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *streaming.COMMANDS):
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streamlens").setLevel(logging.INFO)
    parameters = inspect.signature(command).parameters
    if "schedule" in parameters:
        options["schedule"] = Schedule(
            **{field.name: options.pop(field.name) for field in fields(Schedule)}
        )
    if "spark" in parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session(
            f"streamlens {command.__name__}"
        )
    command(**options)
