"""Helpers for order-independent row comparison with floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual = to_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{len(actual_rows)} for {len(expected_rows)} rows: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, to_rows(expected))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the rows."""
    values = list(_flatten(row))
    exact_values = [
        (value is None, str(value)) for value in values if type(value) is not float
    ]
    return exact_values, [value for value in values if type(value) is float]


def _flatten(value: object) -> Iterable:
    if isinstance(value, (list, tuple)):
        yield len(value)
        for element in value:
            yield from _flatten(element)
    else:
        yield value


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-11)
    return got == wanted
