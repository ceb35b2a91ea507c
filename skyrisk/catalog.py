"""Registry of named queries: public functions that map `(spark, data_dir)` to a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("skyrisk.plans", "skyrisk.streaming", "skyrisk.models")


@cache
def named_queries() -> dict[str, Query]:
    """Discover all named queries and return them sorted by name."""
    queries = {}
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            for name, member in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if member.__module__ == module.name and _is_query_function(member):
                    queries[name] = member
    return dict(sorted(queries.items()))


def _is_query_function(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
