"""Date expressions that are independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_set,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    month,
    trunc,
    unix_date,
    year,
)

from closebook.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
MILLIS_PER_DAY = 86_400_000
MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def holds(self, date_col: ColumnOrName = "trade_date") -> Column:
        return as_column(date_col).between(self.start, self.end)


def collect_epoch_days(date_col: ColumnOrName) -> Column:
    """Aggregate distinct dates as epoch days. Unlike very old dates, integers convert to Python unchanged."""
    return collect_set(unix_date(date_col))


def is_in_epoch_days(date_col: str, epoch_days: Iterable[int]) -> Column:
    """Like ``isin`` for hundreds of ``collect_epoch_days`` values, but in one JVM call instead of several per value."""
    in_list = ", ".join(
        f"date_from_unix_date({epoch_day:d})" for epoch_day in sorted(epoch_days)
    )
    return expr(f"`{date_col}` IN ({in_list})") if in_list else lit(False)


def start_of_week(date_col: ColumnOrName) -> Column:
    """Truncate a date to the start of its Monday-to-Sunday week."""
    return trunc(date_col, "week")


def month_index(date_col: ColumnOrName) -> Column:
    """Return months since year 0, so that consecutive months differ by one across year boundaries."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    index = as_column(index)
    return make_date(floor(index / 12), index % 12 + 1, lit(1))


def utc_date(epoch_millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if out of range."""
    return date_from_unix_date(
        floor(as_column(epoch_millis) / MILLIS_PER_DAY).try_cast("int")
    )
