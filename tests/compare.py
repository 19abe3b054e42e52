"""Helpers for comparing a DataFrame with the result of a DuckDB reference query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.sources.tables import TABLE_SCHEMAS


def run_reference_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql).arrow())


def _sort_by_keys(table: pa.Table, keys: list[str]) -> pa.Table:
    return table.sort_by([(key, "ascending") for key in keys]) if keys else table


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths of {name}"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.cast(pa.float64()).to_numpy(),
            1e-9,
            1e-9,
            err_msg=name,
        )
    elif not actual.equals(expected.cast(actual.type)):
        assert actual.to_pylist() == expected.to_pylist(), name


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = _sort_by_keys(actual, sort_keys), _sort_by_keys(
        expected, sort_keys
    )
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])
