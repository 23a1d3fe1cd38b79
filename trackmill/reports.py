"""Registry of the reports that can be computed from a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "catalogue",
    "marts",
    "serving",
    "plans",
    "incremental",
    "quality",
    "analytics",
    "graph",
    "similarity",
    "models",
)


def discover_reports() -> dict[str, Report]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"trackmill.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
