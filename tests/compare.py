"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from tremorlake.sources.dataset import TABLES, table_path


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts. Timestamps are in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def rows(df: DataFrame) -> list[tuple]:
    return _sort_rows(tuple(record.values()) for record in records(df))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual_rows = rows(actual)
    expected_rows = (
        rows(expected) if isinstance(expected, DataFrame) else _sort_rows(expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            _is_close(a, b, tolerance) for a, b in zip(got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(unsorted_rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        (tuple(map(_normalize_value, row)) for row in unsorted_rows), key=sort_key
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
    return a == b
