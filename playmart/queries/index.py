"""Discovery of built-in queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.queries import (
    estimates,
    graphs,
    jobs,
    maintenance,
    models,
    quality,
    reports,
    staging,
    star,
    stations,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    staging,
    tables,
    star,
    quality,
    maintenance,
    reports,
    stations,
    streams,
    estimates,
    graphs,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
