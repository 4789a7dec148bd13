"""Job registry: look up jobs by name and load their equivalent SQL queries, where available."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from fitloom import plans

_JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function that takes ``(spark, data_dir)`` as a job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_job_sql(function: Callable) -> str | None:
    """Return the DuckDB query from ``<job name>.sql`` in the job's package, or None if there is no such file."""
    if not (package := function.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
