"""Test portfolio jobs with no SQL equivalent, and all portfolio jobs with lists and tickers treated as hot keys."""

from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from closebook.defaults import MOST_EXPENSIVE_FIRST
from closebook.distributed.skew import GROUP_LIMIT
from closebook.operators.portfolio import overlap, summaries, valuation
from closebook.operators.portfolio.book import PortfolioBook
from closebook.operators.portfolio.rebalance import quarterly_rebalance
from closebook.operators.portfolio.reports import portfolio_metrics
from closebook.plans import portfolios as statements
from closebook.plans.reports import PORTFOLIO_REPORTS_SQL
from closebook.sources.tables import read_table, read_tables
from tests import brute_force
from tests.building import day
from tests.comparing import assert_matches_sql, assert_same_rows

BOOK_TABLES = ["daily_prices", "portfolios", "portfolio_members"]


@pytest.fixture(scope="module")
def hot_book(spark, awkward_dir):
    book = PortfolioBook(*read_tables(spark, awkward_dir, *BOOK_TABLES), group_limit=8)
    assert book.long_lists and book.popular_tickers
    return book


@pytest.mark.parametrize(
    "operator, statement",
    [
        (summaries.portfolio_totals, statements.PORTFOLIO_SUMMARY_SQL),
        (summaries.against_benchmark, statements.PORTFOLIO_VS_BENCHMARK_SQL),
        (summaries.strategy_comparison, statements.LEFTOVER_STRATEGY_COMPARISON_SQL),
        (portfolio_metrics, PORTFOLIO_REPORTS_SQL),
    ],
    ids=["summaries", "against_benchmark", "strategies", "answers"],
)
def test_results_match_sql_with_hot_keys(hot_book, awkward_dir, operator, statement):
    assert_matches_sql(operator(hot_book), statement, awkward_dir)


def test_daily_values_match_sql_with_hot_keys(spark, hot_book, awkward_dir):
    values = valuation.daily_values(
        hot_book, read_table(spark, awkward_dir, "trading_days")
    )
    assert_matches_sql(values, statements.PORTFOLIO_DAILY_VALUE_SQL, awkward_dir)


def compute_reference_rebalancing(prices, portfolios, members):
    histories = brute_force.histories(prices)
    ticker_lists = brute_force.ticker_lists(members)
    for portfolio_id, allocation, strategy, start, end in portfolios:
        closes_by_quarter = defaultdict(lambda: defaultdict(list))
        for ticker in ticker_lists[portfolio_id] if allocation > 0 else []:
            for trade_date, close in histories[ticker].items():
                if start <= trade_date <= end:
                    quarter = date(
                        trade_date.year,
                        trade_date.month - (trade_date.month - 1) % 3,
                        1,
                    )
                    closes_by_quarter[quarter][ticker].append(
                        brute_force.share_price(close)
                    )
        portfolio_value = None
        for quarter, closes in sorted(closes_by_quarter.items()):
            capital = (
                allocation * len(closes) if portfolio_value is None else portfolio_value
            )
            entry_prices = {symbol: closes[symbol][0] for symbol in closes}
            shares, cash = brute_force.buy(
                entry_prices, capital, strategy == MOST_EXPENSIVE_FIRST
            )
            portfolio_value = cash + sum(
                shares[symbol] * closes[symbol][-1] for symbol in closes
            )
            yield portfolio_id, quarter, len(closes), capital, cash, portfolio_value


def test_rebalancing_carries_portfolio_value_across_quarters(
    spark, awkward, awkward_dir
):
    expected = compute_reference_rebalancing(
        awkward["daily_prices"], awkward["portfolios"], awkward["portfolio_members"]
    )
    assert_same_rows(
        quarterly_rebalance(PortfolioBook.open(spark, awkward_dir)).collect(), expected
    )


def test_rebalancing_matches_reference_for_large_portfolios(frame, awkward):
    prices = [
        row
        for row in awkward["daily_prices"]
        if row[2] and day("2024-11-01") <= row[2] <= day("2025-06-30")
    ]
    tables = {name: awkward[name] for name in BOOK_TABLES} | {"daily_prices": prices}
    book = PortfolioBook(
        *(frame(name, rows) for name, rows in tables.items()), group_limit=8
    )
    assert_same_rows(
        quarterly_rebalance(book).collect(),
        compute_reference_rebalancing(*tables.values()),
    )


@pytest.mark.parametrize(
    "min_overlap, group_limit, part_size",
    [
        (Fraction(4, 5), GROUP_LIMIT, overlap.PART_SIZE),
        (Fraction(4, 5), 10, 4),
        (Fraction(1, 2), 50, 7),
        (Fraction(1), 50, 7),
    ],
)
def test_overlap_finds_all_pairs_meeting_jaccard_threshold(
    frame, monkeypatch, min_overlap, group_limit, part_size
):
    monkeypatch.setattr(overlap, "PART_SIZE", part_size)
    rng = Random(5)
    tickers = [f"T{i}" for i in range(120)]
    portfolios = [{"HOT"}] * 30 + [
        {"HOT", *rng.sample(tickers, rng.choice([2, 3, 4, 9, 19, 80]))}
        for _ in range(40)
    ]
    for _ in range(150):
        base_tickers = sorted(rng.choice(portfolios[25:]))
        shared_tickers = rng.sample(
            base_tickers, max(1, len(base_tickers) - rng.randrange(3))
        )
        portfolios.append({*shared_tickers, *rng.sample(tickers, rng.randrange(3))})
    members = [
        (i, ticker)
        for i, portfolio in enumerate(portfolios)
        for ticker in [*portfolio, *portfolio, None]
    ]
    expected = [
        (
            left_id,
            right_id,
            len(left & right),
            len(left | right),
            len(left & right) / len(left | right),
        )
        for (left_id, left), (right_id, right) in combinations(enumerate(portfolios), 2)
        if len(left & right) >= min_overlap * len(left | right)
    ]
    actual = overlap.find_overlapping_portfolios(
        frame("portfolio_members", members), min_overlap, group_limit
    )
    assert_same_rows(actual.collect(), expected)
