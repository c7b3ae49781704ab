"""Command-line interface: ``seqgrid list`` and ``seqgrid run JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Mapping, Sequence
from datetime import date

from seqgrid.jobs.catalog import Job, all_jobs, parameters, summary
from seqgrid.plans.scratch import scratch_scope
from seqgrid.session import build_session
from seqgrid.sources.tables import publish_table

_JOB_OPTIONS = ("seed", "training_ends")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, defaulting to the process arguments."""
    run_command("seqgrid", all_jobs(), argv)


def run_command(
    program: str, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    """List the available jobs, or run the selected ones and write their output tables."""
    parser = _build_parser(program, list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:28}{summary(job)}" for name, job in jobs.items()))
        return

    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    for option in options:
        if not any(option in parameters(jobs[name]) for name in args.jobs):
            parser.error(f"none of the named jobs takes --{option.replace('_', '-')}")

    spark = build_session(f"{program} {' '.join(args.jobs)}")
    options["output_dir"] = args.output
    for name in args.jobs:
        job_kwargs = {
            option: value
            for option, value in options.items()
            if option in parameters(jobs[name])
        }
        with scratch_scope(spark):
            result = jobs[name](spark, args.input, **job_kwargs)
            published = (
                result
                if "output_dir" in job_kwargs
                else publish_table(result, args.output, name)
            )
            published.show(args.show, truncate=False)


def _build_parser(program: str, job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run jobs and store their tables")
    run_parser.add_argument("jobs", nargs="+", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--input",
        required=True,
        help="folder with the input tables, each named <table>.parquet",
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="folder below which each job writes its own table",
    )
    run_parser.add_argument(
        "--seed", type=int, help="seed of the jobs that draw at random"
    )
    run_parser.add_argument(
        "--training-ends",
        type=date.fromisoformat,
        help="first day that the game models predict",
    )
    run_parser.add_argument(
        "--show", type=int, default=10, help="number of result rows to print"
    )
    return parser
