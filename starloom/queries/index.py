"""Discovery of the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom import queries

_HELPER_MODULES = ("common", "index")


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name not in _HELPER_MODULES
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
