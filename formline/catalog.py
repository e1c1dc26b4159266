"""Query discovery: maps names to the public functions that take ``(spark, tables_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from formline import plans, stages, streaming

type Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, streaming, stages):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "tables_dir",
                ]:
                    queries[name] = function
    return queries
