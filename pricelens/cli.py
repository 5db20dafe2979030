"""Command-line entry point for running a job: `python -m pricelens JOB --data FOLDER [--output FOLDER]`."""

import argparse
import difflib
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException

from pricelens.plans.registry import discover_jobs
from pricelens.session import build_session
from pricelens.settings import Settings, load_settings

_OPTION_PARSERS = {
    date: date.fromisoformat,
    Decimal: Decimal,
    float: float,
    int: int,
    str: str,
}


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name:28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="pricelens",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", help="one of the jobs below")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output",
        dest="output_dir",
        help="where the job keeps its tables; else a new scratch folder",
    )
    parser.add_argument(
        "--settings", help="a TOML file of settings, which the options here override"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day to report on, as yyyy-MM-dd; else today",
    )
    parser.add_argument("--own-shop", help="the own shop's id on the comparison site")
    parser.add_argument("--input-format", choices=["parquet", "orc", "json", "csv"])
    parser.add_argument(
        "--compact",
        action="store_true",
        help="first rewrite the job's incremental tables whole",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print if the result isn't saved",
    )
    return parser


def _build_settings(args: argparse.Namespace) -> Settings:
    settings = Settings(run_date=date.today())
    if args.settings:
        settings = load_settings(args.settings, settings)
    setting_names = ("output_dir", "run_date", "input_format", "compact")
    overrides = {
        name: value for name in setting_names if (value := getattr(args, name))
    }
    return replace(
        settings,
        **overrides,
        shops=replace(settings.shops, own=args.own_shop or settings.shops.own),
    )


def _parse_job_options(job: Callable, assignments: Sequence[str]) -> dict:
    """Parse `NAME=VALUE` strings into job-specific options, converting each value to its annotated type."""
    job_params = list(inspect.signature(job).parameters.values())[3:]
    parsers = {
        p.name: _OPTION_PARSERS[p.annotation]
        for p in job_params
        if p.annotation in _OPTION_PARSERS
    }
    options = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has {sorted(parsers) or 'none'}"
            )
        options[name] = parsers[name](raw_value)
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in the arguments, then save or print its result."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.job not in jobs:
        (closest_match,) = difflib.get_close_matches(args.job, jobs, n=1, cutoff=0)
        parser.error(f"there is no job {args.job!r}; the nearest is {closest_match!r}")
    job = jobs[args.job]
    try:
        settings = _build_settings(args)
        options = _parse_job_options(job, args.set)
    except (ArithmeticError, OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    try:
        result_df = job(build_session(), args.data, settings, **options)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(args.show, truncate=60)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.error(str(error))
