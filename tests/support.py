"""Helpers for reading test tables without Spark and comparing results."""

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.awkward import CORRUPTORS_BY_TABLE


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in CORRUPTORS_BY_TABLE:
            if name in statement:
                connection.from_arrow(table(data_dir, name)).create(name)
        return connection.sql(statement).to_arrow_table()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, str(value)
    return 1, float(f"{value:.6g}") if isinstance(value, float) else value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _to_sorted_tuples(rows) -> list[tuple]:
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    rows = (
        zip(*(column.to_pylist() for column in rows.columns))
        if isinstance(rows, pa.Table)
        else rows
    )
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, ignoring order. Accepts DataFrames, Arrow tables or iterables of tuples."""
    actual = _to_sorted_tuples(actual)
    expected = _to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_knn(queries, query_ids, points, point_ids, k: int) -> list[list[int]]:
    neighbours = []
    for query, query_id in zip(queries, query_ids):
        distances = np.sqrt(
            sum((column - value) ** 2 for column, value in zip(points.T, query))
        )
        sorted_ids = point_ids[np.lexsort((point_ids, distances))]
        neighbours.append(sorted_ids[sorted_ids != query_id][:k].tolist())
    return neighbours
