"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

import seqgrid.jobs

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in this package, keyed by name."""
    modules = pkgutil.iter_modules(seqgrid.jobs.__path__, f"{seqgrid.jobs.__name__}.")
    return dict(
        sorted(
            job
            for module in modules
            for job in jobs_in(importlib.import_module(module.name)).items()
        )
    )


def jobs_in(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    members = inspect.getmembers(
        module, lambda member: inspect.getmodule(member) is module
    )
    public_functions = (
        (name, member)
        for name, member in members
        if inspect.isfunction(member) and name[0] != "_"
    )
    return {
        name: function
        for name, function in public_functions
        if parameters(function)[:2] == ["spark", "data_dir"]
    }


def parameters(job: Job) -> list[str]:
    """Return a job's parameter names."""
    return list(inspect.signature(job).parameters)


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
