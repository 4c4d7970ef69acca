"""Compare Spark results with expected rows from DuckDB or plain Python."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_to_tables(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as Python tuples, using Arrow so timestamps do not depend on the local time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_counts = Counter(collect_tuples(actual_df))
    expected_counts = Counter(map(tuple, expected))
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    message = f"{len(extra)} extra rows, such as {extra[:3]}; {len(missing)} missing, such as {missing[:3]}"
    assert len(extra) == len(missing), message
    assert all(
        row == tuple(map(_approx_if_float, expected_row))
        for row, expected_row in zip(extra, missing)
    ), message


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connection.sql(sql).to_arrow_table()
    schema = actual_df.limit(0).toArrow().schema
    assert list(zip(schema.names, schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(actual_df, collect_tuples(expected))


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
