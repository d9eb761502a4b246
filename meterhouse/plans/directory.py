"""Discovery of the built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from meterhouse import plans

Job = Callable[[SparkSession, str], DataFrame]

SUPPORT_MODULES = ("directory", "inputs", "statements")


def all_jobs() -> dict[str, Job]:
    """Return the public functions of all job modules in this package."""
    modules = (
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.name not in SUPPORT_MODULES
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
