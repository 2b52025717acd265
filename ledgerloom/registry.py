"""Registry of the library's jobs, discovered by function signature."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from ledgerloom import models, plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs() -> dict[str, Job]:
    """Return public functions that take `spark` and `data_dir` or `extract_dir`, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs_by_name[name] = function
    return jobs_by_name


def _is_job(function: Callable) -> bool:
    positional_args = inspect.getfullargspec(function).args
    has_job_signature = positional_args in (
        ["spark", "data_dir"],
        ["spark", "extract_dir"],
    )
    return has_job_signature and not function.__name__.startswith("_")
