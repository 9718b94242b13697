"""Helpers for comparing Spark results with DuckDB reference queries."""

import importlib
import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_reference_sql(query):
    """Return a query's reference SQL from its sibling ``_sql`` module, or ``None`` if undefined."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, query.__name__.upper(), None)


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(actual_df, sql, data_dir, ordered=False):
    """Assert that the column names, types and rows match the DuckDB result."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = list(
        zip(expected.columns, (_SPARK_TYPES[str(dtype)] for dtype in expected.types))
    )
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two lists of rows are equal within floating-point tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _same(own, other):
    if isinstance(own, float) and isinstance(other, float):
        return repr(own) == repr(other) or math.isclose(
            own, other, rel_tol=1e-9, abs_tol=1e-9
        )
    return own == other
