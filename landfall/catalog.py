"""Discovery of built-in queries by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("sources", "plans", "jobs", "operators", "audits", "ledger", "models")

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"landfall.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def purpose(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def parse_query_arguments(
    query: Query, as_of: datetime, overrides: Mapping[str, str]
) -> dict[str, object]:
    """Parse string overrides for a query's optional parameters into keyword arguments.

    A query parameter named ``as_of`` or ``clock`` is set to ``as_of`` unless overridden.
    """
    _, _, *optional_params = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if unknown_names := overrides.keys() - defaults.keys():
        raise ValueError(
            f"{query.__name__} takes {sorted(defaults)}, not {sorted(unknown_names)}"
        )
    arguments: dict[str, object] = dict.fromkeys(
        defaults.keys() & {"as_of", "clock"}, as_of
    )
    for name, value in overrides.items():
        param_type = type(defaults[name])
        arguments[name] = (
            param_type.fromisoformat(value)
            if issubclass(param_type, date)
            else param_type(value)
        )
    return arguments
