"""Helpers for comparing query results against reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row.values()) for row in to_records(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        _sort_rows(rows if isinstance(rows, list) else to_records(rows))
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys() and all(
            _values_match(row[name], expected_row[name]) for name in row
        ), (row, expected_row)
    assert len(actual) == len(expected)


def _sort_rows(rows: list[dict]) -> list[dict]:
    float_columns = {
        name for row in rows for name, value in row.items() if isinstance(value, float)
    }

    def sort_key(row: dict) -> list:
        exact_values = [
            repr(row[name]) for name in sorted(row) if name not in float_columns
        ]
        return exact_values + [
            -math.inf if row[name] is None else row[name]
            for name in sorted(float_columns)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
