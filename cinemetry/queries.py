"""Discovery of named queries: public functions that take ``(spark, data_dir)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cinemetry import jobs, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, sorted by name."""
    queries = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries.update(
                get_module_queries(importlib.import_module(module_info.name))
            )
    return dict(sorted(queries.items()))


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the named queries in ``module``."""
    return dict(inspect.getmembers(module, _is_query))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
