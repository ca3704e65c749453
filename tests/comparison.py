"""Helpers for comparing results with expected rows and with each job's reference SQL."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsieve.statements import load_statement
from tests.rows import INPUT_TABLES


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting only `columns`."""
    if columns:
        result = result.select(list(columns))
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.rename_columns([str(index) for index in range(table.num_columns)])
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_statement(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that columns and rows match the reference SQL, with a float tolerance of 1e-9."""
    expected_table = run_sql(load_statement(name), data_dir)
    assert actual_df.columns == expected_table.column_names
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = collect_sorted_rows(expected_table)
    for actual, expected in zip(actual_rows, expected_rows):
        if not all(map(_is_close, actual, expected)):
            assert actual == expected
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
