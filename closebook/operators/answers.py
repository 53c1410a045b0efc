"""The report's four metrics: highest gain, portfolio value, highest monthly growth and worst week.

Each result is a row of ``csv_files.RESULT_SCHEMA``. Ties are broken by ticker, then by week, both ascending.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, zeroifnull

from closebook.defaults import ALLOCATION, CHEAPEST_FIRST, FIRST_HALF, GROWTH_MONTHS
from closebook.distributed.checkpoints import (
    checkpoint_counted,
    checkpoint_with_metrics,
)
from closebook.distributed.skew import GROUP_LIMIT
from closebook.functions.columns import alias_columns
from closebook.functions.dates import Period
from closebook.functions.text import details, format_money, format_decimal
from closebook.operators.companies import with_company_name
from closebook.operators.growth import monthly_cagrs, relative_gains, span_endpoints
from closebook.operators.portfolio import totals
from closebook.operators.portfolio.universe import AllocationScenario, universe_holdings
from closebook.operators.scorecards import ticker_metrics
from closebook.operators.weekly import weekly_returns

GAIN = "max_relative_gain"
PORTFOLIO = "equal_weight_portfolio_end_value"
GROWTH = "max_monthly_cagr_jan_to_jun"
WEEKLY_DROP = "max_single_week_drop"

# Output order of the report's metrics.
METRICS = (GAIN, PORTFOLIO, GROWTH, WEEKLY_DROP)

VALUE_DECIMALS = 6
CLOSE_DECIMALS = 4


@dataclass(frozen=True)
class Report:
    """Results for the four metrics, and the number of rejected price rows or input lines."""

    results: DataFrame
    rejected_count: int


def max_relative_gain(
    prices: DataFrame, companies: DataFrame, places: int = 1
) -> DataFrame:
    """Return the top ``places`` tickers by relative gain from first to last close."""
    return _with_company_names(
        _top_gain_rows(relative_gains(prices), places), companies
    )


def max_monthly_cagr(
    prices: DataFrame,
    companies: DataFrame,
    period: Period = FIRST_HALF,
    months: int = GROWTH_MONTHS,
    places: int = 1,
) -> DataFrame:
    """Return the top ``places`` tickers by compound monthly growth within the period."""
    return _with_company_names(
        _top_growth_rows(monthly_cagrs(prices, period, months), months, places),
        companies,
    )


def max_weekly_drop(
    prices: DataFrame, companies: DataFrame, places: int = 1
) -> DataFrame:
    """Return the ``places`` lowest week-over-week returns across all tickers, even if they are positive."""
    return _with_company_names(
        _worst_week_rows(weekly_returns(prices), places), companies
    )


def equal_weight_end_value(
    prices: DataFrame,
    allocation: Decimal | int = ALLOCATION,
    leftover_strategy: str = CHEAPEST_FIRST,
) -> DataFrame:
    """Value the portfolio of all tickers at their last closes, excluding cash. Always returns one row."""
    scenario = AllocationScenario(allocation, leftover_strategy)
    return _portfolio_value_row(*checkpoint_counted(span_endpoints(prices)), scenario)


def compute_report(
    prices: DataFrame,
    companies: DataFrame,
    allocation: Decimal | int = ALLOCATION,
    leftover_strategy: str = CHEAPEST_FIRST,
    growth_year: int = FIRST_HALF.start.year,
    share_ends: DataFrame | None = None,
) -> Report:
    """Compute the four metrics and the rejected row count in a single scan of the prices.

    Growth is measured from January to June of ``growth_year``; the other metrics use all dates.
    If ``prices`` are not as-traded prices, ``share_ends`` supplies each ticker's as-traded endpoints for the portfolio.
    """
    scenario = AllocationScenario(allocation, leftover_strategy)
    tickers, counts = checkpoint_with_metrics(
        ticker_metrics(
            prices, Period(date(growth_year, 1, 1), date(growth_year, 6, 30))
        ),
        tickers=count("requested_symbol"),
        rejected=zeroifnull(F.sum("rejected_rows")),
    )
    gains, growth, weeks = (
        tickers.select("requested_symbol", f"{metric}.*").dropna()
        for metric in ("gain", "growth", "worst_week")
    )
    top_rows = (
        _top_gain_rows(gains, 1)
        .union(_top_growth_rows(growth, GROWTH_MONTHS, 1))
        .union(_worst_week_rows(weeks, 1))
    )
    portfolio = _portfolio_value_row(
        gains if share_ends is None else share_ends, counts["tickers"], scenario
    )
    return Report(
        _with_company_names(top_rows, companies).unionByName(portfolio),
        counts["rejected"],
    )


def build_gain_results(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return a relative gain result row for every ticker, not just the top one."""
    return _with_company_names(
        _format_gain_rows(relative_gains(prices), "relative_gain"), companies
    )


def _top_gain_rows(gains: DataFrame, places: int) -> DataFrame:
    return _format_gain_rows(
        gains.orderBy(desc("relative_gain"), "requested_symbol").limit(places), GAIN
    )


def _format_gain_rows(gains: DataFrame, metric: str) -> DataFrame:
    return _format_ticker_rows(
        gains,
        metric,
        "relative_gain",
        details(**_format_closes("start_close", "end_close")),
    )


def _top_growth_rows(growth: DataFrame, months: int, places: int) -> DataFrame:
    top_rows = growth.orderBy(desc("monthly_cagr"), "requested_symbol").limit(places)
    details_col = details(
        **_format_closes("start_close", "end_close"), months=lit(months)
    )
    return _format_ticker_rows(top_rows, GROWTH, "monthly_cagr", details_col)


def _worst_week_rows(returns: DataFrame, places: int) -> DataFrame:
    worst_weeks = returns.orderBy(
        "weekly_return", "requested_symbol", "week_start"
    ).limit(places)
    renamed = worst_weeks.withColumnsRenamed(
        {"week_start": "start_date", "week_end": "end_date"}
    )
    return _format_ticker_rows(
        renamed,
        WEEKLY_DROP,
        "weekly_return",
        details(**_format_closes("previous_week_close", "week_close")),
    )


def _format_closes(*closes: str) -> dict[str, Column]:
    return {close: format_decimal(close, CLOSE_DECIMALS) for close in closes}


def _format_ticker_rows(
    rows: DataFrame, metric: str, value: str, details_col: Column
) -> DataFrame:
    return rows.select(
        "requested_symbol",
        "start_date",
        "end_date",
        *alias_columns(
            metric=lit(metric),
            value=F.round(value, VALUE_DECIMALS),
            details=details_col,
        ),
    )


def _with_company_names(rows: DataFrame, companies: DataFrame) -> DataFrame:
    return with_company_name(rows, companies).selectExpr(
        "metric",
        "requested_symbol AS symbol",
        "company_name",
        "value",
        "string(start_date) AS start_date",
        "string(end_date) AS end_date",
        "details",
    )


def _portfolio_value_row(
    ends: DataFrame, ticker_count: int, scenario: AllocationScenario
) -> DataFrame:
    details_col = details(
        total_invested=format_money("total_invested"),
        cash_remaining=format_money("cash_remaining"),
        total_shares="total_shares",
        extra_share_strategy=lit(scenario.leftover_strategy),
        extra_share_buys="extra_share_buys",
    )
    null_string = lit(None).cast("string")
    result_cols = alias_columns(
        metric=lit(PORTFOLIO),
        symbol=null_string,
        company_name=null_string,
        value=col("end_value").cast("double"),
        start_date=null_string,
        end_date=null_string,
        details=details_col,
    )
    holdings = universe_holdings(ends, ticker_count, [scenario], GROUP_LIMIT)
    return totals.summarise_holdings(
        holdings, [], has_long_lists=ticker_count > GROUP_LIMIT
    ).select(*result_cols)
