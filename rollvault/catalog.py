"""Registry of jobs by name, with reference SQL for the jobs that have it."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from rollvault.jobs import (
    audits,
    calls,
    deletions,
    loading,
    models,
    protection,
    reads,
    releases,
    reports,
    writes,
)
from rollvault.streaming import monitors
from rollvault.streaming import writes as write_streams

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    loading,
    writes,
    deletions,
    reads,
    calls,
    protection,
    releases,
    audits,
    reports,
    models,
)

JOBS: dict[str, Job] = {
    name: member
    for module in (*_BATCH_MODULES, write_streams, monitors)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with default options, or None if there is none.

    The queries favor readability over scalability. The tests use them as reference implementations.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
