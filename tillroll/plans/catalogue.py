"""Discovery of the named queries that the CLI lists and runs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    business,
    deliveries,
    evaluation,
    loading,
    models,
    orders,
    quality,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions, keyed by name. Each function's docstring describes its query."""
    return {
        name: function
        for module in (
            loading,
            quality,
            business,
            orders,
            models,
            evaluation,
            deliveries,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
