"""Discover built-in jobs and load their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallymark import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of each subpackage's ``jobs`` module, in definition order."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            module = importlib.import_module(f"{module_info.name}.jobs")
            for name, member in vars(module).items():
                is_local_function = (
                    inspect.isfunction(member) and member.__module__ == module.__name__
                )
                if is_local_function and not name.startswith("_"):
                    jobs[name] = member
    return jobs


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default settings, or None if it has none.

    The query expects one view per dataset table. It favors readability over performance.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    shared_views = (resources.files(plans) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_views}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
