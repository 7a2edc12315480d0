"""Helpers for comparing Spark results with each other and with DuckDB."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.plans.sql import duckdb_sql
from touchline.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def run_sql(query_name: str, tables_dir) -> pa.Table:
    """Run the named query in DuckDB against the tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = tables_dir / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(duckdb_sql(query_name)))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if actual_col.equals(expected_col):
            continue
        for row_index, pair in enumerate(
            zip(actual_col.to_pylist(), expected_col.to_pylist())
        ):
            assert _values_match(
                *pair, tolerance
            ), f"{name} should be {pair[1]!r} in {actual.slice(row_index, 1).to_pylist()}"
