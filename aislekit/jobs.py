"""Job discovery and reference SQL lookup."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from aislekit import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in ``plans`` and ``streaming`` that require only ``spark`` and ``data_dir``."""
    return {
        name: function
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name and _is_job(function)
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB query from the adjacent ``sql`` folder, or ``None`` if it has no SQL equivalent."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
