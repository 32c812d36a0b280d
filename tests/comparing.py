"""Helpers for comparing results with each other and with their reference SQL queries."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bracketloom.definitions import build_reference_query
from bracketloom.sources.schemas import SCHEMAS

TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB over the tables of an archive."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_columns = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    # The irrational offset moves simple fractions off rounding boundaries, where floating-point error could reorder rows.
    rounded_columns = {
        name: pc.round(pc.add(table[name], 1e-7 * np.pi), 6)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Duplicates count, and null differs from NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"other columns: {actual.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"other types: {actual.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        assert actual_column.is_null().equals(
            expected_column.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_floating(actual_column.type):
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                TOLERANCE,
                TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual_column.equals(expected_column), f"{name} differs"


def assert_matches_sql_definition(
    actual: DataFrame, query_name: str, data_dir: str
) -> None:
    assert_same_rows(actual, run_sql(data_dir, build_reference_query(query_name)))


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns into a dict, asserting that the key column is unique."""
    pairs = df.select(key, value).collect()
    assert len(pairs) == len(dict(pairs)), f"{key} repeats"
    return dict(pairs)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
