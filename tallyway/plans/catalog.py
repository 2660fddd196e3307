"""Registry of the built-in reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyway.plans import graph, outputs, ratings, text

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (text, ratings, graph, outputs)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
