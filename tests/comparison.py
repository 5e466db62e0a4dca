"""Helpers for comparing Spark results with DuckDB query results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with a null-safe key that compares floating-point values last."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (cell is None, str(cell)) for cell in row if not isinstance(cell, float)
        ]
        return non_float_key, [f"{cell:.6e}" for cell in row if isinstance(cell, float)]

    return sorted(rows, key=sort_key)


def same_cell(found: object, expected: object) -> bool:
    """Compare two values, using a tolerance for floats and treating NaNs as equal."""
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows(df: DataFrame, expected: list[tuple], ordered: bool = False) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates."""
    found = collect_rows(df)
    if not ordered:
        found = sort_rows(found)
        expected = sort_rows(expected)
    for left, right in zip(found, expected, strict=False):
        assert len(left) == len(right) and all(
            map(same_cell, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, expected, ordered)
