"""Query discovery."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from linkloom import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Index by name every function in this package that takes ``spark`` and ``data_dir`` and returns a DataFrame."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            if (
                list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                queries_by_name[name] = function
    return queries_by_name
