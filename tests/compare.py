"""Helpers for comparing results with expected rows or with a job's reference SQL in DuckDB."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.plans import sql
from tillstream.plans.catalog import JOBS

STATEMENTS = sql.load_statements()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps as timezone-aware UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding error."""
    expected_rows = rows_of(expected) if isinstance(expected, DataFrame) else expected
    actual_rows = rows_of(actual)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[:10],
        expected_rows[:10],
    )
    for got, want in zip(
        sorted(actual_rows, key=_order), sorted(expected_rows, key=_order), strict=True
    ):
        assert len(got) == len(want)
        assert all(map(_values_match, got, want)), f"{got} != {want}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def query_tables(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_job_matches_sql(spark, data_dir: str, job_name: str) -> None:
    """Assert that the job returns the same columns and rows as its reference SQL."""
    actual = JOBS[job_name](spark, data_dir)
    expected = query_tables(data_dir, STATEMENTS[job_name])
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, rows_of(expected))


def _order(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding error does not reorder rows."""
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-7)
    return got == want
