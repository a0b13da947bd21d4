"""Named queries: each takes a session and a folder of Parquet tables, and returns a DataFrame.

The queries run the library against the tables listed in :mod:`byline.sources.tables`. Those that exercise a job
first write its input files to the shared checkpoint folder, then read back and return the job's output.
The source tables are never modified.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from byline.graph import Person

# Default author and category code for the reports.
AUTHOR = Person("P. C.", "Quorvane")
CODE = "stat.CO"

MODULES = ("preparation", "loading", "streams", "analytics", "network", "learning")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{module}") for module in MODULES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
