"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from peakrisk.schemas import INPUT_SCHEMAS


def connect_duckdb(source_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    sort_key_indices = sorted(
        range(len(columns)),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        zip(*columns),
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_key_indices
        ],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(
    result: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can differ.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (result, expected)
    )
    schemas = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} is not {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
