"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from deedbook.crosscheck import load_sql

_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(folder: str):
    """Open a DuckDB connection with each Parquet table in `folder` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def query_shared_table(
    folder: str, sql_name: str, cte_name: str | None = None
) -> pd.DataFrame:
    """Evaluate a CTE shared by the SQL statements, such as `live_sales`, in DuckDB."""
    return (
        connect_duckdb(folder)
        .execute(f"WITH {load_sql(sql_name)} FROM {cte_name or sql_name}")
        .df()
    )


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first. Floats may have rounding errors, so they only break ties."""
    floats = [f"{value:.6e}" for value in row if type(value) is float]
    return repr([value for value in row if type(value) is not float]), floats


def _sort_rows(rows) -> list[tuple]:
    return sorted(map(plain, rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, optionally only the given columns, sorted deterministically by value."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, primitive types and rows match the SQL result; return the row count."""
    result = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in result.description]
    for (name, spark_type), column in zip(df.dtypes, result.description):
        sql_type = str(column[1]).lower()
        assert "<" in spark_type or spark_type == _TYPE_NAMES.get(
            sql_type, sql_type
        ), name
    expected = result.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)
