"""CLI: `python -m quarterbook JOB --data-dir FOLDER [options]`. Options map to the job's keyword arguments."""

import argparse
import datetime
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence

from quarterbook.errors import QuarterbookError
from quarterbook.plans.catalog import JOBS, get_job_options
from quarterbook.session import build_session

log = logging.getLogger("quarterbook")


class _KeyValueAction(argparse.Action):
    """Parse `KEY=VALUE` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes KEY=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    datetime.date: {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: {
        "nargs": "+",
        "action": _KeyValueAction,
        "metavar": "KEY=VALUE",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quarterbook",
        description="Run one job. Arguments, such as passwords, can also be read from a file named as @FILE.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        for option in get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_get_argparse_kwargs(option)
            )
        subparser.add_argument(
            "--save-result",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine instead of a cluster"
        )
    return parser


def _get_argparse_kwargs(option: inspect.Parameter) -> dict:
    option_type = option.annotation
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    # Override the Python API defaults where CLI users expect different behavior.
    cli_defaults = {
        "output": option.empty,
        "as_of": datetime.date.today(),
        "search": None,
        "page": 1,
    }
    default = cli_defaults.get(option.name, option.default)
    if default is option.empty:
        return {**_ARGPARSE_KWARGS_BY_TYPE[option_type], "required": True}
    return {
        **_ARGPARSE_KWARGS_BY_TYPE[option_type],
        "default": default,
        "help": "default: %(default)s",
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in `argv` and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    job = JOBS[args.job]
    spark = build_session(args.local_cores)
    try:
        result = job(
            spark,
            args.data_dir,
            **{
                option.name: getattr(args, option.name)
                for option in get_job_options(job)
            },
        )
    except (QuarterbookError, ValueError) as exc:
        log.error("%s", exc)
        return 1
    if args.save_result:
        result.write.parquet(args.save_result)
        result = spark.read.parquet(args.save_result)
    if args.show:
        result.show(args.show, truncate=60)
    return 0
