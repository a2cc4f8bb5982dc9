"""Helpers for comparing actual and expected results, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def run_sql(data_dir: Path | str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    connection = connect(data_dir)
    for name, table in extra_tables.items():
        connection.register(name, table)
    return pa.table(connection.sql(statement))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as UTC datetimes."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sort_nulls_first(tuple(row.values()) for row in table.to_pylist())


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows read by its scans. AQE must be disabled because it hides the scan nodes."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan")
    )


def sort_nulls_first(tuples) -> list[tuple]:
    """Sort tuples in ascending order with None values first."""
    return sorted(
        tuples,
        key=lambda row: [(value is not None, _to_sortable(value)) for value in row],
    )


def _to_sortable(value):
    return repr(value) if isinstance(value, (list, dict)) or value is None else value


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance because summation order may differ."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), _describe_first_difference(
                actual, expected, name
            )


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _describe_first_difference(
    actual: pa.Table, expected: pa.Table, column: str
) -> str:
    row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return next(
        f"{column}: got {row}, expected {expected_row}"
        for row, expected_row in row_pairs
        if row[column] != expected_row[column]
    )
