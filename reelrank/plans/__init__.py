"""Named queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries run the operators and jobs with default parameters. The input directory is read-only: jobs
that write use scratch storage, which lasts until the application ends. Each module has a matching
``<module>_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = ("training", "serving", "traffic", "evaluation", "reports")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's queries, keyed by the names exposed in the CLI."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
