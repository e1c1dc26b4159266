"""Helpers for comparing results regardless of row order and running the queries' reference SQL."""

import math
from collections.abc import Iterable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from formline.catalog import Query


def to_row_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(to_row_tuples(result), key=_exact_values_first)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def _exact_values_first(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, tables_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, tables_dir)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
