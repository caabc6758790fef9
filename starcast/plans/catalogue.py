"""Discovery of the built-in queries by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from starcast import plans

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions in this package that take ``(spark, data_dir)`` and return a DataFrame."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }


def accepts_store(query: Query) -> bool:
    """Return whether the query takes a ``store`` parameter for persisting tables between runs."""
    return "store" in inspect.signature(query).parameters


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
