"""Helpers for comparing Spark and DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidelex.queries.definitions import expand_dependencies
from tidelex.sources.dataset import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query against a dataset's tables and any named Spark DataFrames."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(name)
        for name, df in dataframes.items():
            conn.register(name, to_arrow_table(df))
        return conn.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str, **dataframes: DataFrame) -> list[tuple]:
    """Return :func:`run_sql` results as tuples, expanding any leading ``-- uses:`` directive."""
    table = run_sql(expand_dependencies(sql.lstrip()), data_dir, **dataframes)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to an Arrow table with naive UTC timestamps to match DuckDB."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys, rounded_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            rounded_keys[name] = column.cast(pa.float32(), safe=False)
        elif not pa.types.is_nested(column.type):
            exact_keys[name] = column
    keys = pa.table({**exact_keys, **rounded_keys})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance 1e-9)."""
    actual = to_arrow_table(df)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(expected_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )
