"""Registry of the built-in queries, each a function of ``(spark, data_dir)``."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "cdc.queries",
    "cdc.steps",
    "vault.queries",
    "vault.steps",
    "quality.queries",
    "marts.queries",
    "marts.steps",
    "reports.queries",
    "network.queries",
    "models.queries",
    "streaming.queries",
    "plans.queries",
)


def queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` and ``steps`` modules, by name."""
    modules = (importlib.import_module(f"skyledger.{name}") for name in _QUERY_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
