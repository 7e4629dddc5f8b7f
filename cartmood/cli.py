"""The command line: ``cartmood JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import get_args, get_type_hints

from cartmood.catalog import JOB_GROUPS, JOBS, Job
from cartmood.learning.forest import NoTrainingRowsError
from cartmood.session import get_session
from cartmood.sources.csv_files import MalformedCsvError
from cartmood.sources.exports import FORMATS, OccupiedPathError, export
from cartmood.sources.tables import ChangedInputsError, MissingColumnsError

log = logging.getLogger(__name__)

# What each optional argument of a job means.
OPTION_HELP = {
    "output_dir": "where the job saves its results (default: a new folder in the shared one)",
    "basetable_dir": "a saved training base table to use instead of building it",
    "holdout_dir": "a saved holdout base table to use instead of building it",
    "model_dir": "a saved model to use instead of training one",
    "features_dir": "a saved feature space to use instead of fitting one",
    "predictions_dir": "saved predictions of a forest to measure instead of the baseline's",
    "delivery_dir": "a folder with new shop_orders and order_reviews to merge",
    "file_format": f"the format of the export: {', '.join(FORMATS)}",
    "cutoff": "the time from which orders and reviews count as newly delivered",
    "num_trees": "how many trees to grow",
    "max_depth": "how deep a tree may grow",
    "min_node_rows": "the fewest training rows that a tree node may hold",
    "negative_weight": "how many positive reviews one negative review weighs",
    "keep": "how many levels to keep",
    "count": "how many rows to list",
    "stop_after": "the number of the last stage to run",
}

# Faults in what the user gave, which need no stack trace.
_USER_ERRORS = (
    ChangedInputsError,
    FileNotFoundError,
    MalformedCsvError,
    MissingColumnsError,
    NoTrainingRowsError,
    OccupiedPathError,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and show or save the table it returns. The result is the exit status."""
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartmood").setLevel(logging.INFO)

    job = JOBS[given.job]
    spark = get_session(given.master, dict(given.conf))
    try:
        result = job(
            spark,
            given.data_dir,
            **{name: vars(given)[name] for name in _get_job_options(job)},
        )
        if given.save:
            row_count = export(result, given.save, given.save_format)
            log.info("saved the result's %d rows to %s", row_count, given.save)
        else:
            result.show(given.show, truncate=40)
    except _USER_ERRORS as error:
        print(f"cartmood: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, with the job's optional arguments as options."""
    layout = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        prog="cartmood", epilog=_format_job_listing(), **layout
    )
    commands = parser.add_subparsers(
        dest="job",
        required=True,
        metavar="JOB",
        help="one of the jobs below; see JOB --help",
    )
    for name, job in JOBS.items():
        command = commands.add_parser(name, description=inspect.getdoc(job), **layout)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        for option, details in _get_job_options(job).items():
            command.add_argument(f"--{option.replace('_', '-')}", **details)
        _add_shared_options(command)
    return parser


def _get_job_options(job: Job) -> dict[str, dict]:
    """What argparse needs to know about the job's arguments after the session and data folder."""
    hints = get_type_hints(job)
    _, _, *optional = inspect.signature(job).parameters.values()

    def details(name: str, default: object) -> dict:
        meaning = OPTION_HELP[name] + (
            "" if default is None else f" (default: {default})"
        )
        return {
            "type": _resolve_option_type(hints[name]),
            "default": default,
            "help": meaning,
        }

    return {
        parameter.name: details(parameter.name, parameter.default)
        for parameter in optional
    }


def _resolve_option_type(hint: type) -> type:
    """The type itself, or the first of a union such as ``int | None``."""
    return next(iter(get_args(hint)), hint)


def _add_shared_options(command: argparse.ArgumentParser) -> None:
    result = command.add_argument_group("the returned table")
    result.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    result.add_argument(
        "--save", metavar="FOLDER", help="save all rows instead of printing some"
    )
    result.add_argument("--save-format", choices=FORMATS, default="parquet")
    session = command.add_argument_group("the Spark session")
    session.add_argument(
        "--master", help="such as local[*]; not needed under spark-submit"
    )
    session.add_argument(
        "--conf", action="append", type=_setting, default=[], metavar="KEY=VALUE"
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _format_job_listing() -> str:
    def entry(job: Job) -> str:
        return f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"

    groups = (
        "\n".join([f"{title}:", *map(entry, jobs)])
        for title, jobs in JOB_GROUPS.items()
    )
    return "\n\n".join(groups)
