"""Predefined searches and jobs on a collection of equipment messages (see :mod:`~facetframe.queries.tables`).

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write output also accept an
``out_dir``, defaulting to a new directory under ``spark.checkpoint.dir``; the tables in ``data_dir`` are never
modified.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds the equivalent DuckDB
query, as an independent check.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPIC_MODULES = (
    "matching",
    "projections",
    "facets",
    "statistics",
    "groups",
    "paging",
    "relevance",
    "requests",
    "federation",
    "updates",
    "layouts",
    "streams",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of all topic modules, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{topic}") for topic in TOPIC_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
