"""Registry of predefined queries by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmill import plans


@dataclass(frozen=True)
class Query:
    """A query function with its one-line description and optional DuckDB reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Discover all public functions in this package with the signature ``(spark, data_dir)``, sorted by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[name] = Query(
                    function,
                    function.__doc__,
                    getattr(module, f"{name.upper()}_SQL", None),
                )
    return dict(sorted(queries.items()))
