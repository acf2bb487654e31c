"""Registry of named queries. Each takes a session and a tables directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "tillbook.plans.queries",
    "tillbook.plans.steps",
    "tillbook.quality.queries",
    "tillbook.corrections.queries",
    "tillbook.warehouse.queries",
    "tillbook.revenue.queries",
    "tillbook.customers.queries",
    "tillbook.audits.queries",
    "tillbook.baskets.queries",
    "tillbook.estimates.queries",
    "tillbook.models.queries",
    "tillbook.streaming.queries",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all query modules, keyed by name."""
    modules = map(import_module, QUERY_MODULES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and name[0] != "_"
    }
