"""Run any job from the command line. Options are derived from the job function's parameters."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tallyloom.plans.covid import queries as covid
from tallyloom.plans.crops import queries as crops
from tallyloom.plans.housing import queries as housing
from tallyloom.plans.reviews import queries as reviews
from tallyloom.session import build_session
from tallyloom.sources.stored import StoredTable
from tallyloom.streaming import covid as covid_streams
from tallyloom.streaming import crops as crop_streams
from tallyloom.streaming import housing as housing_streams
from tallyloom.streaming import reviews as review_streams

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules``. Each takes a session and a source and returns a DataFrame."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    covid,
    housing,
    crops,
    reviews,
    covid_streams,
    housing_streams,
    crop_streams,
    review_streams,
)


def _get_option_params(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def get_required_options(job: Job) -> list[str]:
    """Return the names of the job's parameters that have no default, excluding the session and the source."""
    return [
        option.name
        for option in _get_option_params(job)
        if option.default is option.empty
    ]


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="folder of the input tables, or catalog:<namespace>"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the whole result as a table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        for option in _get_option_params(job):
            flag = f"--{option.name.replace('_', '-')}"
            value_type = (get_args(option.annotation) or [option.annotation])[0]
            kwargs = {
                "type": value_type,
                "nargs": "+" if get_origin(option.annotation) is Sequence else None,
            }
            if value_type is bool:
                subparser.add_argument(flag, action="store_true")
            elif option.name in get_required_options(job):
                subparser.add_argument(flag, required=True, **kwargs)
            else:
                subparser.add_argument(
                    flag,
                    default=option.default,
                    help="(default: %(default)s)",
                    **kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    spark = build_session(args.job)
    result = job(
        spark,
        args.source,
        **{
            option.name: getattr(args, option.name)
            for option in _get_option_params(job)
        },
    )
    if args.save:
        result = StoredTable(spark, args.save).replace(result)
    if args.show:
        result.show(args.show, truncate=40)
