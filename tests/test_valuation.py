"""Tests for daily portfolio values and value at risk: shuffle volume and edge-case inputs."""

import re
from decimal import Decimal
from random import Random

import pytest

from closebook.defaults import CHEAPEST_FIRST
from closebook.distributed.skew import GROUP_LIMIT
from closebook.operators.histories import price_histories
from closebook.operators.portfolio.book import PortfolioBook
from closebook.operators.portfolio.valuation import daily_values, values_at_risk
from tests.building import calendar_rows, day, price_rows, weekdays_between
from tests.comparing import assert_same_rows, get_query_plan
from tests.measuring import measure_shuffle_write_bytes, measure_shuffle_write_rows

DAYS = weekdays_between("2025-01-06", "2025-12-31")


@pytest.fixture
def trading_days(frame):
    return frame("trading_days", calendar_rows(DAYS))


@pytest.fixture
def book_of(frame):
    """Build a PortfolioBook that allocates 100 dollars to each portfolio member."""

    def build_book(prices, periods, members, group_limit=GROUP_LIMIT):
        portfolios = [
            (i, Decimal(100), CHEAPEST_FIRST, day(start), day(end))
            for i, start, end in periods
        ]
        tables = (
            frame("daily_prices", prices),
            frame("portfolios", portfolios),
            frame("portfolio_members", members),
        )
        return PortfolioBook(*tables, group_limit)

    return build_book


@pytest.mark.parametrize(
    "operator, row_count", [(daily_values, 100 * len(DAYS)), (values_at_risk, 100)]
)
def test_daily_portfolio_rows_are_not_shuffled(
    spark, book_of, trading_days, operator, row_count
):
    prices = price_rows("A", {date: 10.0 + i % 7 for i, date in enumerate(DAYS)})
    periods = [(i, "2025-01-01", "2025-12-31") for i in range(100)]
    result_df = operator(
        book_of(prices, periods, [(i, "A") for i in range(100)]), trading_days
    )
    rows = []
    assert (
        measure_shuffle_write_rows(spark, lambda: rows.extend(result_df.collect()))
        < 100 * len(DAYS) / 10
    )
    assert len(rows) == row_count


def test_last_bar_of_week_is_not_shuffled_as_an_extra_column(frame):
    closes = {
        "2025-01-06": 1,
        "2025-01-08": 2,
        "2025-01-10": None,
        "2025-01-13": 3,
        "2025-01-19": 4,
    }
    histories = price_histories(frame("daily_prices", 2 * price_rows("A", closes)))
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(histories)
    )
    assert [columns.count("#") for columns in exchange_inputs] == [2 + 7, 2 + 1]
    assert histories.select("week_days", "week_closes").collect() == [
        ([day("2025-01-08"), day("2025-01-19")], [2, 4])
    ]


def test_salting_a_skewed_ticker_does_not_reshuffle_all_histories(
    spark, book_of, trading_days
):
    rng, ids = Random(1), range(200)
    closes = {f"T{i}": {date: rng.uniform(10, 10.01) for date in DAYS} for i in ids}
    prices = [row for ticker in closes for row in price_rows(ticker, closes[ticker])]
    periods = [(i, "2025-01-01", "2025-12-31") for i in ids]
    members = [(i, ticker) for i in ids for ticker in ("T0", f"T{i}")]
    unsalted, salted = (
        book_of(prices, periods, members, group_limit)
        for group_limit in (GROUP_LIMIT, 50)
    )
    assert salted.popular_tickers and not unsalted.popular_tickers

    risk_dfs = [values_at_risk(book, trading_days) for book in (unsalted, salted)]
    unsalted_bytes, salted_bytes = (
        measure_shuffle_write_bytes(spark, df.collect) for df in risk_dfs
    )
    assert salted_bytes < 1.1 * unsalted_bytes
    assert_same_rows(*(df.collect() for df in risk_dfs))


@pytest.mark.parametrize(
    "group_limit", [GROUP_LIMIT, 2, 1], ids=["whole", "salted", "bundled"]
)
def test_one_value_per_trading_day_despite_gaps_weekends_duplicates_and_nulls(
    book_of, trading_days, group_limit
):
    prices = [
        *2
        * price_rows(
            "GAPS",
            {"2025-01-07": 10, "2025-01-09": 8, "2025-01-11": 30, "2025-01-12": 9},
        ),
        *price_rows("GAPS", {"2025-01-08": None, "2025-01-09": 7}),
        *price_rows("DEAR", {"2025-01-04": 50, "2025-01-05": 51, "2025-01-08": 52}),
        *price_rows(None, {"2025-01-07": 1}),
        ("GAPS", "GAPS", None, 99.0),
    ]
    periods = [
        (1, "2025-01-04", "2025-01-14"),
        (2, "2025-01-08", "2025-01-10"),
        (3, "2025-01-09", "2025-01-09"),
        (4, "2025-01-11", "2025-01-12"),
        (5, "2025-01-14", "2025-01-04"),
        (6, "2025-01-04", "2025-01-14"),
    ]
    members = [
        (1, "DEAR"),
        (1, "DEAR"),
        (1, None),
        (6, "UNPRICED"),
        *((i, "GAPS") for i in range(1, 6)),
    ]
    book = book_of(prices, periods, [*members, (None, "GAPS")], group_limit)

    values = [(202, 0), (202, 0), (204, 0), (184, 20), (184, 20), (194, 10), (194, 10)]
    expected = [(1, date, *value) for date, value in zip(DAYS, values)]
    expected += [(2, date, 96, 0) for date in DAYS[2:5]] + [(3, DAYS[3], 96, 0)]
    assert_same_rows(daily_values(book, trading_days).collect(), expected)
    assert_same_rows(
        values_at_risk(book, trading_days, one_day_in=2).collect(),
        [(1, 6, 0, 20 / 3), (2, 2, 0, 0.0)],
    )


def test_large_value_changes_do_not_lose_precision(book_of, trading_days):
    highs = {
        "BELOW": Decimal("99999999999999.98"),
        "AT": Decimal("1e14"),
        "ABOVE": Decimal("3e17"),
    }
    closes = {
        ticker: dict(zip(DAYS, [100, float(high), 0.0001]))
        for ticker, high in highs.items()
    }
    prices = [row for ticker in closes for row in price_rows(ticker, closes[ticker])]
    book = book_of(
        prices, [(1, "2025-01-06", "2025-01-08")], [(1, ticker) for ticker in closes]
    )
    values = [
        row.holdings_value for row in sorted(daily_values(book, trading_days).collect())
    ]
    assert values == [300, sum(highs.values()), Decimal("0.0003")]
