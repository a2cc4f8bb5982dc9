"""Named queries over a directory of exported tables: ``query(spark, data_dir) -> DataFrame``.

A query that writes data runs its job on a scratch warehouse in the cluster's shared directory, so the
export is never modified. Where a query can be expressed in plain SQL, a reference statement is defined next to it as
``<NAME>_SQL``. It is deliberately naive DuckDB SQL, and the tests compare the query's result against it.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable


def named_queries() -> dict[str, Callable]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
