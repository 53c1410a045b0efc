"""Edge-case tests for the shared column expressions."""

from bisect import bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, struct

from closebook.functions import arrays, dates, prices, text
from closebook.operators.calendar import TradingCalendar
from tests.building import day, days_between, instant


@pytest.fixture
def applied(frame):
    """Return a helper that evaluates an expression on the ``value`` column, preserving input order."""

    def evaluate(expression, data_type, values):
        df = frame(f"place int, value {data_type}", list(enumerate(values))).select(
            "place", expression
        )
        return [result for _, result in sorted(df.collect())]

    return evaluate


def test_to_share_price_rounds_decimal_half_up_and_never_to_zero(applied):
    expected = {
        1.00005: "1.0001",
        2.67495: "2.6750",
        0.00004: "0.0001",
        1e-300: "0.0001",
        123456.78: "123456.78",
    }
    assert applied(prices.to_share_price("value"), "double", [*expected, None]) == [
        *map(Decimal, expected.values()),
        None,
    ]


def test_divide_money_rounds_down(applied):
    amounts = [Decimal("2"), Decimal("0.0002"), Decimal("299999999999999999999.9999")]
    quotients = applied(prices.divide_money("value", lit(3)), "decimal(28, 4)", amounts)
    assert quotients == [Decimal("0.6666"), 0, Decimal("99999999999999999999.9999")]


def test_affordable_quantity_is_zero_when_cash_is_just_below_a_high_price(applied):
    cost = prices.to_money(lit(10**12))
    cash = [Decimal("999999999999.9999"), Decimal(10**12)]
    assert applied(
        prices.affordable_quantity("value", cost), "decimal(28, 4)", cash
    ) == [0, 1]


def test_format_decimal_avoids_scientific_notation(applied):
    expected = {
        10.0: "10.0",
        100.5: "100.5",
        1.2e7: "12000000.0",
        5e-4: "0.0005",
        0.00005: "0.0001",
        None: None,
    }
    assert applied(text.format_decimal("value", 4), "double", expected) == list(
        expected.values()
    )


def test_utc_date_ignores_session_time_zone(applied):
    times = ["2025-01-02T00:00", "2025-01-02T23:59:59.999", "1969-12-31T23:59:59.999"]
    millis = [round(instant(time).timestamp() * 1000) for time in times]
    assert applied(dates.utc_date("value"), "bigint", [*millis, 2**62]) == [
        *(day(time[:10]) for time in times),
        None,
    ]


def test_week_and_month_start_handle_year_boundary(applied):
    days = [day("2024-12-29"), day("2024-12-30"), day("2025-01-05")]
    assert applied(dates.start_of_week("value"), "date", days) == [
        day("2024-12-23"),
        day("2024-12-30"),
        day("2024-12-30"),
    ]
    next_month = dates.month_start(dates.month_index("value") + 1)
    assert applied(next_month, "date", days) == [
        day("2025-01-01"),
        day("2025-01-01"),
        day("2025-02-01"),
    ]


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9, 64])
def test_count_at_most_matches_bisect_right(applied, length):
    sorted_values = [2 * (i // 2) for i in range(length)]
    bounds = range(-1, length + 1)
    counts = applied(
        arrays.count_at_most(arrays.constant_array(sorted_values, "int"), "value"),
        "int",
        bounds,
    )
    assert counts == [bisect_right(sorted_values, bound) for bound in bounds]


@pytest.mark.parametrize(
    "open_days",
    [
        [],
        ["2025-01-03"],
        ["2025-01-07", "2025-01-02", "2025-01-03", "2025-01-07"],
        ["0001-01-01", "2025-01-03", "9999-12-31"],
    ],
)
def test_calendar_resolves_sessions_before_within_and_after_its_range(
    applied, open_days
):
    sessions = sorted(set(map(day, open_days)))
    days = days_between("2024-12-30", "2025-01-10")
    calendar = TradingCalendar(map(day, open_days))
    nearest_sessions = struct(
        calendar.date_of(calendar.last_session("value")),
        calendar.date_of(calendar.next_session("value")),
    )
    assert applied(nearest_sessions, "date", days) == [
        (
            max((session for session in sessions if session <= date), default=None),
            min((session for session in sessions if session >= date), default=None),
        )
        for date in days
    ]
    assert list(map(bool, applied(calendar.is_open("value"), "date", days))) == [
        date in sessions for date in days
    ]
