"""Helpers for comparing results against expected rows and SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for float summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result, connection, sql: str):
    """Assert that a DataFrame or ``run_concurrently`` result has the query's columns, types and rows."""
    expected = connection.sql(sql).to_arrow_table()
    expected_dtypes = [
        (f.name, f.dataType.simpleString())
        for f in from_arrow_schema(expected.schema, True)
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(
        result if isinstance(result, DataFrame) else result.rows, expected.to_pylist()
    )


def connect_duckdb(data_dir=None, **tables):
    """Open an in-process DuckDB with a view for each table in ``data_dir`` and each Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet") if data_dir else ():
        connection.read_parquet(str(path)).create_view(path.stem)
    for name, table in tables.items():
        connection.from_arrow(table).create_view(name)
    return connection


def _sort_rows(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    rows = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        float_values = [row[i] for i in float_indices]
        float_keys = [
            (v is None, v != v, v if v and v == v else 0) for v in float_values
        ]
        return [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ], float_keys

    return sorted(rows, key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right
