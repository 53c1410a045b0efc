"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from closebook.operators.bars import bars_with_symbol
from closebook.operators.portfolio.book import PortfolioBook
from closebook.operators.portfolio.valuation import daily_values
from closebook.plans.catalog import discover_queries
from closebook.sources.tables import read_table, read_tables
from tests.comparing import get_query_plan

QUERIES = discover_queries()


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("period_filter", 0),
        ("monthly_cagr", 1),
        ("trailing_returns", 1),
        ("weekly_close", 1),
        ("weekly_returns", 2),
        ("losing_week_streaks", 2),
        ("monthly_return_grid", 2),
        ("max_drawdown", 2),
        ("rolling_volatility", 2),
        ("moving_average_crossovers", 2),
        ("forward_filled_closes", 2),
        ("stale_price_runs", 2),
    ],
)
def test_ticker_queries_use_one_scan_expected_shuffles_and_no_python_udfs(
    spark, sample_dir, name, shuffles
):
    nodes = operators(get_query_plan(QUERIES[name](spark, sample_dir)))
    assert nodes.count("Scan") == 1 and nodes.count("Exchange") == shuffles
    assert not any("Python" in node or "Arrow" in node for node in nodes)
    if shuffles:
        assert nodes[nodes.index("Exchange") - 1].endswith("Aggregate")


def test_vendor_symbols_are_resolved_before_final_shuffle_by_ticker(spark, sample_dir):
    nodes = operators(
        get_query_plan(bars_with_symbol(read_table(spark, sample_dir, "daily_prices")))
    )
    after_last_shuffle = " ".join(nodes).rpartition("Exchange")[2]
    assert "Generate" in after_last_shuffle and "Aggregate" not in after_last_shuffle


@pytest.mark.parametrize(
    "name", ["period_filter", "max_monthly_cagr", "trend_growth_fit"]
)
def test_date_filters_are_pushed_down_to_scan(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(trade_date,2025-01-01), LessThanOrEqual(trade_date,2025-06-30)"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["max_relative_gain", "max_weekly_drop", "split_adjusted_worst_weeks"]
)
def test_top_n_queries_avoid_global_sort_and_prune_vendor_symbol(
    spark, sample_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert (
        "ReadSchema: struct<requested_symbol:string,trade_date:date,close_price:double>"
        in plan
    )


@pytest.mark.parametrize("name", ["quarterly_gain_leaders", "weekly_top_losers"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert (
        operators(get_query_plan(QUERIES[name](spark, sample_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["ticker_scorecard", "portfolio_summary", "quarterly_rebalance"]
)
def test_multi_metric_queries_scan_prices_once(spark, sample_dir, name):
    assert (
        get_query_plan(QUERIES[name](spark, sample_dir)).count("daily_prices.parquet")
        == 1
    )


def test_daily_values_filter_by_book_dates_and_tickers_and_scan_prices_once(
    spark, sample_dir
):
    table_names = "daily_prices", "portfolios", "portfolio_members", "trading_days"
    prices, portfolios, members, trading_days = read_tables(
        spark, sample_dir, *table_names
    )
    book = PortfolioBook(
        prices,
        portfolios.filter("start_date = '2025-01-01' AND end_date = '2025-12-31'"),
        members,
    )
    values = daily_values(book, trading_days)
    assert (
        "GreaterThanOrEqual(trade_date,2025-01-01), LessThanOrEqual(trade_date,2025-12-31)"
        in get_query_plan(values)
    )
    assert "LeftSemi" in get_query_plan(values) and values.collect()

    # Purchase and valuation both read the price histories; the executed plan shares one scan via exchange reuse.
    executed_plan, _, operator_details = get_query_plan(values).partition(
        "== Initial Plan =="
    )
    price_scan_ids = re.findall(
        r"\((\d+)\) Scan parquet \n.*close_price", operator_details
    )
    assert (
        sum(f"({scan_id})" in executed_plan for scan_id in price_scan_ids) == 1
        and "ReusedExchange" in executed_plan
    )
