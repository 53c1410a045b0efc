"""Helpers for building small test inputs."""

import re
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from closebook.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12, 2)": pa.decimal128(12, 2),
    "decimal(12, 4)": pa.decimal128(12, 4),
    "decimal(28, 4)": pa.decimal128(28, 4),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

day = date.fromisoformat


def instant(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def days_between(start: str, end: str) -> list[date]:
    return [
        day(start) + timedelta(offset)
        for offset in range((day(end) - day(start)).days + 1)
    ]


def weekdays_between(start: str, end: str) -> list[date]:
    return [
        calendar_date
        for calendar_date in days_between(start, end)
        if calendar_date.weekday() < 5
    ]


def calendar_rows(days: Sequence[date]) -> list[tuple]:
    return [(trade_date, instant(f"{trade_date}T21:00")) for trade_date in days]


def price_rows(ticker: str, closes: Mapping[str | date, float | None]) -> list[tuple]:
    return [
        (ticker, ticker, day(str(trade_date)), close)
        for trade_date, close in closes.items()
    ]


def to_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or a DDL string such as ``"name string, size int"``."""
    fields = [
        column.split(" ", 1)
        for column in re.split(r", (?!\d)", SCHEMAS.get(schema, schema))
    ]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)
