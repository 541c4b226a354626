"""Helpers for comparing tables, ignoring row order and floating-point summation error."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleflow.sources.tables import SCHEMAS
from tests.builders import make_arrow_table


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, query: str) -> pa.Table:
    return connection.sql(query).to_arrow_table()


def to_normalized_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps and all fields nullable."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return pa.table(dict(zip(table.column_names, columns)))


def records(table: DataFrame | pa.Table, *sort_cols: str) -> list[dict]:
    table = to_normalized_arrow(table)
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, with a small relative tolerance for floats only."""
    actual = to_normalized_arrow(actual)
    expected = to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"\n{actual.schema}\n-- is not --\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=0,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {field.name}, first:\n"
                f"{actual.slice(first_mismatch, 1).to_pylist()}\n{expected.slice(first_mismatch, 1).to_pylist()}"
            )


def assert_rows_equal(
    actual: DataFrame | pa.Table, schema: str, expected: list[dict]
) -> None:
    """Assert that a table matches rows given as dicts, ignoring keys that are not in ``schema``."""
    assert expected
    assert_tables_equal(actual, make_arrow_table(schema, expected))
