"""Helpers for comparing query results with expected rows or DuckDB output, and for inspecting query plans."""

import io
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from functools import partial
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closebook.distributed.actions import run_concurrently
from closebook.plans.catalog import Query
from closebook.sources.tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(conn.sql(statement))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence[Any]) -> list[tuple]:
    """Build a sort key that uses doubles only as tie-breakers, since their last digits may differ."""
    exact_keys = [
        (False, 0) if value is None or isinstance(value, float) else (True, value)
        for value in row
    ]
    return [
        *exact_keys,
        *((f"{value:.6e}" if isinstance(value, float) else "",) for value in row),
    ]


def _are_close(one: np.ndarray | float, other: np.ndarray | float) -> np.ndarray:
    return np.isclose(
        one, other, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE, equal_nan=True
    )


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return bool(_are_close(one, other))
    return one == other


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that rows match in any order, comparing doubles to nine digits and other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    if not all(map(_columns_match, actual.columns, expected.columns)):
        assert_same_rows(to_tuples(actual), to_tuples(expected))


def _columns_match(one: pa.ChunkedArray, other: pa.ChunkedArray) -> bool:
    """Compare whole columns as a fast path for large results. On a mismatch, the caller compares row by row."""
    if one.type == other.type == pa.float64():
        return (
            one.is_null().equals(other.is_null())
            and _are_close(one.to_numpy(), other.to_numpy()).all()
        )
    return one.equals(
        other.cast(one.type) if pa.types.is_timestamp(other.type) else other
    )


def assert_query_matches_sql(
    spark: SparkSession, query: Query, statement: str, data_dirs: Sequence[str]
) -> None:
    """Check the query against SQL on all datasets concurrently, since one small query leaves most cores idle."""

    def run_and_verify(data_dir: str) -> DataFrame:
        try:
            result = query(spark, data_dir)
            assert_matches_sql(result, statement, data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise
        return result

    for result in run_concurrently(
        spark, *(partial(run_and_verify, data_dir) for data_dir in data_dirs)
    ):
        assert_no_cross_join(result)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_no_cross_join(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
