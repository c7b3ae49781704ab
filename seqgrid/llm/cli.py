"""CLI entry point: ``python -m seqgrid.llm list`` and ``python -m seqgrid.llm run JOB --input ... --output ...``."""

from __future__ import annotations

from collections.abc import Sequence

from seqgrid.cli import run_command
from seqgrid.jobs.catalog import jobs_in
from seqgrid.llm import jobs

JOBS = jobs_in(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, defaulting to the command-line arguments."""
    run_command("seqgrid.llm", JOBS, argv)
