"""Row-level SQL expression builders.

Each takes and returns Spark SQL expression strings, so they can be composed, passed directly to
``selectExpr`` and ``where``, and evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns, for methods such as ``agg`` that do not accept strings."""
    return [F.expr(expression) for expression in expressions]


def once(**columns: str) -> str:
    """Wrap expensive columns in a generator so Spark does not re-evaluate them in every downstream filter."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return f"inline(array(struct({fields})))"
