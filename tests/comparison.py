"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from consensa.plans.sql import prepend_ctes


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def query(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql``, which may reference the package's CTEs, and return its rows."""
    return to_tuples(run_sql(prepend_ctes(sql), data_dir))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists have the same rows, including duplicates, in any order. Floats use a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as ``sql`` run over the tables in ``data_dir``."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple[str, list[str]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.7e}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
