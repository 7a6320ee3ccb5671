"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartcast.plans import (
    baskets,
    candidates,
    deliveries,
    evaluation,
    history,
    learning,
    quality,
    streams,
)

_MODULES = (
    history,
    candidates,
    quality,
    baskets,
    evaluation,
    learning,
    deliveries,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
