"""Command-line interface: `python -m feedwarden <job> <data folder> [options]`.

Every public function in `feedwarden.plans` is exposed as a job, with its parameters as command-line options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from feedwarden.plans import (
    inspection,
    learning,
    live,
    loading,
    monitoring,
    publishing,
    punctuality,
    record_quality,
)
from feedwarden.session import start_session
from feedwarden.sources.tables import Days
from feedwarden.streaming.runner import Schedule

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        inspection,
        monitoring,
        record_quality,
        punctuality,
        live,
        learning,
        publishing,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def count_or_forever(text: str) -> int | None:
    return None if text == "forever" else int(text)


# Keyword arguments for `add_argument`, keyed by the parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    datetime
    | None: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "default": None,
        "help": "default: now",
    },
    Sequence[str]: {"nargs": "+"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "nargs": "*",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    show_rows = options.pop("show")
    save_path = options.pop("save")
    if "runs" in options:
        options["schedule"] = Schedule(
            options.pop("interval_seconds"), options.pop("runs")
        )
    if "first_day" in options:
        options["days"] = Days(options.pop("first_day"), options.pop("last_day"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedwarden").setLevel(logging.INFO)
    result_df = job(start_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(show_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "feedwarden",
        description="Load transport feeds and tell if they can be trusted.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (default: 20)",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new Parquet folder instead",
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    help_text = "default: %(default)s"
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is Schedule:
        parser.add_argument(
            "--interval-seconds",
            type=int,
            default=default.interval_seconds,
            help=help_text,
        )
        parser.add_argument(
            "--runs",
            type=count_or_forever,
            default=default.runs,
            metavar="N|forever",
            help=help_text,
        )
    elif parameter.annotation is Days:
        for flag, day in (("--first-day", default.first), ("--last-day", default.last)):
            parser.add_argument(
                flag,
                type=date.fromisoformat,
                default=day,
                metavar="DAY",
                help="default: no limit",
            )
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            **{
                "default": default,
                "help": help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            },
        )
