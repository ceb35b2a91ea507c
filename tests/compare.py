"""Helpers for comparing query results with each other and with their SQL definitions."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyrisk.definitions import load_sql_definition
from skyrisk.schemas import TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps normalized to naive UTC."""
    table = _to_normalized_arrow(result)
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a result has the expected rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the SQL definition of the query `name`."""
    actual = _to_normalized_arrow(result)
    expected = _to_normalized_arrow(run_sql(load_sql_definition(name), data_dir))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows(actual, collect_sorted_rows(expected))


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [round(value, 6) for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
