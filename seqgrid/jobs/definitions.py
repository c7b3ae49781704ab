"""Reference implementations of the jobs in plain DuckDB SQL.

The queries deliberately favor brevity over speed. They serve as documentation and as an independent check
of the Spark jobs on small datasets, and expect each input table to be registered as a view of the same name.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("seqgrid.jobs") / "sql"
_USES_PREFIX = "-- uses:"


def list_sql_jobs() -> list[str]:
    """Return the names of jobs that have an exact SQL equivalent."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def sql_definition(job_name: str) -> str:
    """Build a self-contained query for a job, including its ``uses`` dependencies as CTEs."""
    statement = (_SQL_DIR / f"{job_name}.sql").read_text()
    dependencies = {}
    _collect_dependencies(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name.rpartition('/')[2]} AS (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for line in statement.splitlines():
        if line.startswith(_USES_PREFIX):
            for name in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                sql = (_SQL_DIR / "parts" / f"{name}.sql").read_text()
                _collect_dependencies(sql, dependencies)
                dependencies.setdefault(name, sql)
