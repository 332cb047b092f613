"""Discover jobs and load the reference SQL that defines their expected output."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from reeltally import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Map names to public ``plans`` and ``streaming`` functions that take ``spark, data_dir``."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if not module_info.name.startswith("_")
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if there is none.

    Reference queries are stored in the ``sql`` directory next to the jobs. They favour clarity
    over scalability, and the tests compare each job's output against them.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = (
        resources.files(package) / "sql" / f"{job.__name__}.sql" if package else None
    )
    if sql_file is None or not sql_file.is_file():
        return None
    is_ratings_job = package in (plans.__name__, streaming.__name__)
    query = sql_file.read_text("utf-8")
    return with_shared_definitions(query) if is_ratings_job else query


def with_shared_definitions(query: str) -> str:
    """Prepend the shared SQL definitions, such as ``valid`` and ``favourites``, to a query."""
    definitions_file = resources.files(plans) / "sql" / "shared_definitions.sql"
    return f"{definitions_file.read_text('utf-8')}SELECT * FROM (\n{query})"
