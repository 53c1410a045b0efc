"""Test the four report metrics on small inputs with hand-calculated results."""

import math

import pytest
from pyspark.sql.functions import add_months

from closebook.functions.dates import Period
from closebook.operators import answers, weekly
from closebook.sources.tables import read_table
from tests.building import day, price_rows
from tests.comparing import get_query_plan

DAYS = [
    "2025-01-02",
    "2025-01-31",
    "2025-02-28",
    "2025-06-30",
    "2025-07-04",
    "2025-07-11",
    "2025-12-31",
]
CLOSES = {"AAA": [10, 12, 15, 18, 16, 12, 25], "BBB": [100, 98, 96, 95, 90, 70, 90]}


@pytest.fixture
def prices(frame):
    return frame(
        "daily_prices",
        [
            row
            for ticker in CLOSES
            for row in price_rows(ticker, dict(zip(DAYS, CLOSES[ticker])))
        ],
    )


@pytest.fixture
def companies(frame):
    return frame("companies", [(f"{ticker} Corp", ticker) for ticker in CLOSES])


def get_single_row(result):
    (row,) = result.collect()
    return row


def test_max_relative_gain(prices, companies):
    row = get_single_row(answers.max_relative_gain(prices, companies))
    assert row[:6] == (
        "max_relative_gain",
        "AAA",
        "AAA Corp",
        1.5,
        "2025-01-02",
        "2025-12-31",
    )
    assert row.details == "start_close=10.0 | end_close=25.0"


def test_max_monthly_cagr(prices, companies):
    row = get_single_row(answers.max_monthly_cagr(prices, companies))
    assert row[:6] == (
        "max_monthly_cagr_jan_to_jun",
        "AAA",
        "AAA Corp",
        0.102924,
        "2025-01-02",
        "2025-06-30",
    )
    assert row.details == "start_close=10.0 | end_close=18.0 | months=6"


def test_max_weekly_drop(prices, companies):
    row = get_single_row(answers.max_weekly_drop(prices, companies))
    assert row[:6] == (
        "max_single_week_drop",
        "AAA",
        "AAA Corp",
        -0.25,
        "2025-07-07",
        "2025-07-11",
    )
    assert row.details == "previous_week_close=16.0 | week_close=12.0"


def test_portfolio_value(prices):
    row = get_single_row(answers.equal_weight_end_value(prices))
    assert row[:6] == (
        "equal_weight_portfolio_end_value",
        None,
        None,
        34_000.0,
        None,
        None,
    )
    assert row.details == (
        "total_invested=20000.0 | cash_remaining=0.0 | total_shares=1100"
        " | extra_share_strategy=maximize_utilization | extra_share_buys=none"
    )


def test_single_scan_report_matches_individual_metrics(prices, companies):
    metric_dfs = [
        answers.max_relative_gain(prices, companies),
        answers.equal_weight_end_value(prices),
        answers.max_monthly_cagr(prices, companies),
        answers.max_weekly_drop(prices, companies),
    ]
    assert sorted(
        answers.compute_report(prices, companies).results.collect()
    ) == sorted(map(get_single_row, metric_dfs))


@pytest.mark.parametrize(
    "strategy, value, totals, buys",
    [
        (
            "maximize_utilization",
            328,
            "total_invested=300.0 | cash_remaining=0.0 | total_shares=8",
            "A:2",
        ),
        (
            "expensive_first",
            312,
            "total_invested=280.0 | cash_remaining=20.0 | total_shares=7",
            "B:1",
        ),
    ],
)
def test_strategies_allocate_leftover_cash_differently(
    frame, strategy, value, totals, buys
):
    closes = {"A": (30, 33), "B": (40, 50), "C": (70, 63)}
    df = frame(
        "daily_prices",
        [
            row
            for ticker in closes
            for row in price_rows(ticker, dict(zip(DAYS, closes[ticker])))
        ],
    )
    row = get_single_row(answers.equal_weight_end_value(df, 100, strategy))
    assert (row.value, row.details) == (
        value,
        f"{totals} | extra_share_strategy={strategy} | extra_share_buys={buys}",
    )


def test_range_partitioned_extra_buys_text_matches_single_task(
    spark, frame, sample_dir, monkeypatch
):
    prices_df = read_table(spark, sample_dir, "daily_prices")
    single_task_row = get_single_row(answers.equal_weight_end_value(prices_df))
    monkeypatch.setattr(answers, "GROUP_LIMIT", 0)
    partitioned_df = answers.equal_weight_end_value(prices_df)
    assert (
        get_single_row(partitioned_df) == single_task_row
        and single_task_row.details.count(";") > 100
    )
    assert "rangepartitioning(requested_symbol" in get_query_plan(partitioned_df)
    no_leftover_df = frame("daily_prices", price_rows("A", {DAYS[0]: 10}))
    assert get_single_row(
        answers.equal_weight_end_value(no_leftover_df)
    ).details.endswith("extra_share_buys=none")


def test_monthly_cagr_supports_custom_period_and_top_n(prices, companies):
    second_half = Period(day("2025-07-01"), day("2025-12-31"))
    rows = answers.max_monthly_cagr(
        prices, companies, second_half, months=2, places=2
    ).collect()
    assert {row.symbol: row.value for row in rows} == {"AAA": 0.25, "BBB": 0.0}


def test_growth_year_is_configurable(prices, companies):
    def get_growth_values(**kwargs):
        prior_year_df = prices.withColumn("trade_date", add_months("trade_date", -12))
        rows = answers.compute_report(
            prior_year_df, companies, **kwargs
        ).results.collect()
        return [row.value for row in rows if row.metric == answers.GROWTH]

    assert get_growth_values() == [] and get_growth_values(growth_year=2024) == [
        0.102924
    ]


def test_weekly_returns_span_gaps_unless_limited(prices):
    def get_returns(**kwargs):
        rows = (
            weekly.weekly_returns(prices.filter("requested_symbol = 'AAA'"), **kwargs)
            .orderBy("week_start")
            .collect()
        )
        return [round(row.weekly_return, 6) for row in rows]

    assert get_returns() == [0.2, 0.25, 0.066667, -0.25, 1.083333]
    assert get_returns(max_weeks_apart=1) == [-0.25]


def test_skips_invalid_closes_and_breaks_ties(frame, companies):
    closes = dict(zip(DAYS, [math.nan, 0, 4, 8, None, math.inf]))
    rows = [
        *price_rows("ZZ", closes),
        *price_rows("YY", closes),
        *price_rows("YY", {DAYS[2]: 1, DAYS[3]: 7}),
    ]
    report = answers.compute_report(frame("daily_prices", rows), companies)
    gain = get_single_row(report.results.filter("metric = 'max_relative_gain'"))
    assert (gain.symbol, gain.company_name, gain.value, report.rejected_count) == (
        "YY",
        None,
        1.0,
        8,
    )


def test_reports_only_portfolio_value_when_all_rows_are_rejected(frame, companies):
    report = answers.compute_report(
        frame("daily_prices", price_rows("A", {DAYS[0]: -1, DAYS[1]: None})), companies
    )
    assert (get_single_row(report.results).value, report.rejected_count) == (0, 2)


def test_details_do_not_use_scientific_notation(frame, companies):
    df = frame("daily_prices", price_rows("A", {DAYS[0]: 0.00045, DAYS[1]: 12_000_000}))
    assert (
        get_single_row(answers.max_relative_gain(df, companies)).details
        == "start_close=0.0005 | end_close=12000000.0"
    )
