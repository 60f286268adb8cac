"""Compare tables as multisets of rows, regardless of which engine produced them."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tracesift.schema import INPUT_SCHEMAS


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of `df` as dicts, with timestamps as naive UTC datetimes."""
    return _strip_timezones(df.toArrow()).to_pylist()


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1.5e-6)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_as_dicts(df)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual_rows) == len(expected_rows)


def assert_dataframes_equal(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_rows_equal(
        actual_df,
        (
            tuple(row.values())
            for row in collect_as_dicts(expected_df.select(*actual_df.columns))
        ),
    )


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return _strip_timezones(pa.table(connection.sql(sql)))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, (tuple(row.values()) for row in expected.to_pylist()))
