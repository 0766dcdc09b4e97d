"""Compare Spark results with reference SQL and with each other, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfcast.plain_sql import load_plain_sql

Rows = DataFrame | pa.Table | pd.DataFrame


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return conn.sql(load_plain_sql(name)).to_arrow_table()


def to_pandas(rows: Rows) -> pd.DataFrame:
    """Convert ``rows`` to a pandas DataFrame, with dates as ``datetime.date``."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pandas() if isinstance(rows, pa.Table) else rows


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles must be within ``tolerance``."""
    pd.testing.assert_frame_equal(
        _sort_rows(to_pandas(actual)),
        _sort_rows(to_pandas(expected)),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def assert_rows(actual: DataFrame, columns: str, expected: list[tuple]) -> None:
    """Assert that the selected columns, sorted nulls first, approximately equal ``expected``."""
    actual_rows = actual.select(*columns.split()).orderBy(*columns.split()).collect()
    assert [tuple(row) for row in actual_rows] == [
        tuple(pytest.approx(v) if type(v) in (int, float) else v for v in row)
        for row in expected
    ]


def assert_matches_sql(actual: DataFrame | pa.Table, name: str, data_dir: str) -> None:
    """Assert that rows and column types match the named query, distinguishing null from NaN."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(name, data_dir)
    assert _column_summary(actual_table) == _column_summary(expected)
    assert_same_rows(actual_table, expected)


def _column_summary(table: pa.Table) -> list[tuple]:
    return [
        (name, table[name].type, table[name].null_count) for name in table.column_names
    ]


def _sort_rows(df: pd.DataFrame) -> pd.DataFrame:
    columns_floats_last = sorted(
        df.columns, key=lambda name: df[name].dtype.kind == "f"
    )
    return df.sort_values(columns_floats_last, ignore_index=True)
