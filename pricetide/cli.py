"""Run a job: ``python -m pricetide JOB INPUT_DIR [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.jobs import (
    datasets,
    diagnostics,
    downloads,
    features,
    forecasts,
    imports,
    index_series,
    inspection,
    leaderboards,
    market,
    pooled,
    publishing,
    sectors,
    training,
)
from pricetide.models.learner import Model
from pricetide.sources.csv_tables import write_csv
from pricetide.sources.folders import exists

_MODULES = (
    training,
    datasets,
    downloads,
    imports,
    index_series,
    market,
    sectors,
    inspection,
    features,
    forecasts,
    pooled,
    leaderboards,
    diagnostics,
    publishing,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return a job's parameter defaults, skipping the session, input directory and ``Model`` values (Python API only)."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if not isinstance(parameter.default, Model)
    }


def _add_options(parser: argparse.ArgumentParser, defaults: dict[str, object]) -> None:
    """Add an option per parameter, inferring its type from the default. Dataclasses expand to one option per field."""
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        option_kwargs = {"default": default, "help": "default: %(default)s"}
        if dataclasses.is_dataclass(default):
            _add_options(parser, vars(default))
        elif default is inspect.Parameter.empty:
            parser.add_argument(flag, required=True)
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **option_kwargs
            )
        elif isinstance(default, tuple):
            parser.add_argument(flag, nargs="+", type=type(default[0]), **option_kwargs)
        elif isinstance(default, datetime.date):
            parser.add_argument(flag, type=datetime.date.fromisoformat, **option_kwargs)
        elif not isinstance(default, dict):
            parser.add_argument(
                flag, type=int if isinstance(default, int) else str, **option_kwargs
            )


def _resolve_job_arguments(
    defaults: dict[str, object], args: argparse.Namespace
) -> dict[str, object]:
    job_kwargs = {}
    for name, default in defaults.items():
        if dataclasses.is_dataclass(default):
            job_kwargs[name] = dataclasses.replace(
                default, **_resolve_job_arguments(vars(default), args)
            )
        else:
            value = getattr(args, name, default)
            job_kwargs[name] = tuple(value) if isinstance(value, list) else value
    return job_kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="pricetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument(
            "input_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="a new folder for the main result, instead of showing it",
        )
        _add_options(job_parser, _get_job_defaults(job))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Cluster settings come from ``spark-submit`` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    spark = SparkSession.builder.appName(f"pricetide {args.job}").getOrCreate()
    if args.save and exists(spark, args.save):
        raise FileExistsError(f"{args.save} exists already; --save needs a new folder.")
    result_df = job(
        spark, args.input_dir, **_resolve_job_arguments(_get_job_defaults(job), args)
    )
    if args.save:
        write_csv(result_df, args.save)
    else:
        result_df.show(truncate=False)
