"""Trading calendar lookups as column expressions."""

from bisect import bisect_right
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    get,
    greatest,
    least,
    lit,
    unix_date,
)

from closebook.functions.arrays import constant_array, count_at_most
from closebook.functions.columns import ColumnOrName, as_column

# Calendars that span more days than this use binary search instead of a per-day lookup array.
MAX_INDEXED_DAYS = 40_000

_EPOCH = date(1970, 1, 1)


class TradingCalendar:
    """The trading days, numbered from 1 as *sessions*.

    The calendar has at most one row per day regardless of the size of the other tables, so it is embedded
    in expressions as constant arrays rather than joined.
    """

    def __init__(self, days: Iterable[date]) -> None:
        self.days = sorted(set(days))
        epoch_days = [(day - _EPOCH).days for day in self.days]
        self._span = range(
            min(epoch_days, default=0) - 1, max(epoch_days, default=0) + 1
        )
        self._day_by_session = constant_array(epoch_days, "int")
        self._session_by_day = None
        if len(self._span) <= MAX_INDEXED_DAYS:
            self._session_by_day = constant_array(
                (bisect_right(epoch_days, epoch_day) for epoch_day in self._span), "int"
            )

    @classmethod
    def load(cls, trading_days: DataFrame) -> "TradingCalendar":
        return cls(
            row.trade_date for row in trading_days.select("trade_date").collect()
        )

    def last_session(self, day: ColumnOrName) -> Column:
        """Return the last session on or before ``day``, or 0 before the calendar begins."""
        if self._session_by_day is None:
            return count_at_most(self._day_by_session, unix_date(day))
        lower_bound = lit(self._span[0])
        upper_bound = lit(self._span[-1])
        return self._session_by_day[
            least(greatest(unix_date(day), lower_bound), upper_bound) - lower_bound
        ]

    def next_session(self, day: ColumnOrName) -> Column:
        """Return the first session on or after ``day``, or the last session plus one after the calendar ends."""
        return self.last_session(date_sub(day, 1)) + 1

    def date_of(self, session: ColumnOrName) -> Column:
        """Return the date of a session, or null if the session number is out of range."""
        return date_from_unix_date(get(self._day_by_session, as_column(session) - 1))

    def is_open(self, day: ColumnOrName) -> Column:
        return self.date_of(self.last_session(day)) == as_column(day)
