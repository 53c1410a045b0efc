"""Queries for equal-weight, whole-share portfolios, covering the full ticker universe or custom ticker lists."""

from pyspark.sql import DataFrame, SparkSession

from closebook.defaults import CHEAPEST_FIRST, MOST_EXPENSIVE_FIRST
from closebook.operators.portfolio import (
    backtest,
    overlap,
    rebalance,
    summaries,
    universe,
    valuation,
)
from closebook.operators.portfolio.book import PortfolioBook
from closebook.plans import shared_sql as sql
from closebook.sources.tables import read_table, read_tables

_LEFTOVER_PURCHASES = """
SELECT portfolio_id, requested_symbol, start_close, base_shares, extra_shares, cash_remaining FROM holdings"""

_DAILY_VALUES = f"""held_days AS (
    SELECT portfolio_id, requested_symbol, shares, start_close, trade_date
    FROM holdings JOIN portfolios USING (portfolio_id) JOIN trading_days ON trade_date BETWEEN start_date AND end_date),
daily_values AS (
    SELECT portfolio_id, trade_date,
           sum(shares * coalesce({sql.as_money("close_price")}, start_close))::DECIMAL(28, 4) AS holdings_value
    FROM held_days ASOF LEFT JOIN member_bars USING (portfolio_id, requested_symbol, trade_date) GROUP BY ALL)"""


def universe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings of the full-universe portfolio."""
    return universe.universe_positions(read_table(spark, data_dir, "daily_prices"))


UNIVERSE_POSITIONS_SQL = f"""
WITH RECURSIVE {sql.BARS}, {sql.GAINS}, {sql.UNIVERSE_POSITIONS}, {sql.HOLDINGS}
SELECT requested_symbol, start_close, end_close, base_shares, extra_shares,
       (shares * end_close)::DECIMAL(28, 4) AS end_value
FROM holdings"""


def allocation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both leftover cash strategies at three allocation sizes for the full-universe portfolio."""
    return universe.allocation_sweep(read_table(spark, data_dir, "daily_prices"))


ALLOCATION_SWEEP_SQL = f"""
WITH RECURSIVE {sql.BARS}, {sql.GAINS},
scenarios AS (
    SELECT number AS portfolio_id, [1000, 10000, 100000][number // 2 + 1]::BIGINT AS allocation,
           ['maximize_utilization', 'expensive_first'][number % 2 + 1] AS leftover_strategy
    FROM range(6) AS numbers(number)),
positions AS (
    SELECT portfolio_id, requested_symbol, allocation, leftover_strategy = 'expensive_first' AS dearest_first,
           {sql.as_money("start_close")} AS start_close, {sql.as_money("end_close")} AS end_close
    FROM (SELECT *, unnest(range(6)) AS portfolio_id FROM gains) JOIN scenarios USING (portfolio_id)),
{sql.HOLDINGS}
SELECT allocation, leftover_strategy, total_shares, extra_shares, total_invested, cash_remaining, end_value
FROM (SELECT allocation, leftover_strategy, coalesce(sum(extra_shares), 0)::BIGINT AS extra_shares, {sql.HOLDING_TOTALS}
      FROM scenarios LEFT JOIN holdings USING (portfolio_id, allocation) GROUP BY ALL)"""


def base_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole shares purchased and the leftover cash for each portfolio member's allocation."""
    return summaries.base_allocations(PortfolioBook.open(spark, data_dir))


BASE_ALLOCATION_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()}
SELECT portfolio_id, requested_symbol, start_close, base_shares,
       (base_shares * start_close)::DECIMAL(28, 4) AS spent, leftover
FROM lots"""


def leftover_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each portfolio's leftover cash after the base whole-share purchases."""
    return summaries.leftover_pools(PortfolioBook.open(spark, data_dir))


LEFTOVER_POOL_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()}
SELECT portfolio_id, count(turn) AS positions,
       coalesce(sum(base_shares * start_close), 0)::DECIMAL(28, 4) AS base_invested,
       coalesce(sum(leftover), 0)::DECIMAL(28, 4) AS pooled_cash
FROM portfolios LEFT JOIN lots USING (portfolio_id) GROUP BY ALL"""


def leftover_maximize_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinvest each portfolio's leftover cash round-robin, cheapest ticker first."""
    return summaries.leftover_purchases(
        PortfolioBook.open(spark, data_dir), CHEAPEST_FIRST
    )


LEFTOVER_MAXIMIZE_UTILIZATION_SQL = (
    f"WITH RECURSIVE {sql.portfolio_holdings('false')} {_LEFTOVER_PURCHASES}"
)


def leftover_expensive_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinvest each portfolio's leftover cash round-robin, most expensive ticker first."""
    return summaries.leftover_purchases(
        PortfolioBook.open(spark, data_dir), MOST_EXPENSIVE_FIRST
    )


LEFTOVER_EXPENSIVE_FIRST_SQL = (
    f"WITH RECURSIVE {sql.portfolio_holdings('true')} {_LEFTOVER_PURCHASES}"
)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each portfolio's end-of-period value and extra share purchases."""
    return summaries.portfolio_totals(PortfolioBook.open(spark, data_dir))


PORTFOLIO_SUMMARY_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()}
SELECT portfolio_id, count(turn) AS positions, {sql.HOLDING_TOTALS}, {sql.EXTRA_SHARE_BUYS}
FROM portfolios LEFT JOIN holdings USING (portfolio_id) GROUP BY ALL"""


def leftover_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which leftover strategy would have left each portfolio wealthier, and how much cash each leaves idle."""
    return summaries.strategy_comparison(PortfolioBook.open(spark, data_dir))


_OUTCOMES = """
SELECT portfolio_id, max(cash_remaining), (sum(shares * end_close) + max(cash_remaining))::DECIMAL(28, 4)
FROM holdings GROUP BY ALL"""

LEFTOVER_STRATEGY_COMPARISON_SQL = f"""
SELECT portfolio_id, cheapest_first_cash, dearest_first_cash, cheapest_first_wealth, dearest_first_wealth,
       CASE WHEN cheapest_first_wealth > dearest_first_wealth THEN 'maximize_utilization'
            WHEN cheapest_first_wealth < dearest_first_wealth THEN 'expensive_first' END AS better_strategy
FROM (WITH RECURSIVE {sql.portfolio_holdings("false")} {_OUTCOMES})
     AS cheapest(portfolio_id, cheapest_first_cash, cheapest_first_wealth)
JOIN (WITH RECURSIVE {sql.portfolio_holdings("true")} {_OUTCOMES})
     AS dearest(portfolio_id, dearest_first_cash, dearest_first_wealth) USING (portfolio_id)"""


def portfolio_top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's top three holdings by absolute profit or loss."""
    return summaries.top_contributors(PortfolioBook.open(spark, data_dir))


PORTFOLIO_TOP_CONTRIBUTORS_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()}
SELECT portfolio_id,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY abs(profit) DESC, requested_symbol)::INTEGER AS place,
       requested_symbol, shares, profit
FROM (SELECT *, (shares * (end_close - start_close))::DECIMAL(28, 4) AS profit FROM holdings) QUALIFY place <= 3"""


def portfolio_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each portfolio's return with the benchmark fund's over the same period."""
    return summaries.against_benchmark(PortfolioBook.open(spark, data_dir))


PORTFOLIO_VS_BENCHMARK_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()},
wealth AS (
    SELECT portfolio_id, sum(allocation)::DECIMAL(28, 4) AS capital,
           (sum(shares * end_close) + max(cash_remaining))::DECIMAL(28, 4) AS end_wealth
    FROM holdings GROUP BY ALL),
fund AS (
    SELECT portfolio_id, arg_min(price, trade_date) AS first_price, arg_max(price, trade_date) AS last_price
    FROM (SELECT trade_date, {sql.as_money("close_price")}::DOUBLE AS price FROM bars WHERE requested_symbol = 'MKTIDX')
    JOIN portfolios ON trade_date BETWEEN start_date AND end_date GROUP BY ALL)
SELECT wealth.*, (end_wealth - capital) / capital AS portfolio_return,
       (last_price - first_price) / first_price AS benchmark_return
FROM wealth LEFT JOIN fund USING (portfolio_id)"""


def ticker_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings by ticker across all portfolios."""
    return summaries.ticker_exposures(PortfolioBook.open(spark, data_dir))


TICKER_EXPOSURE_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()}
SELECT * EXCLUDE (cash_remaining)
FROM (SELECT requested_symbol, count(*) AS portfolio_count, {sql.HOLDING_TOTALS},
             first(portfolio_id ORDER BY shares DESC, portfolio_id) AS largest_holder
      FROM holdings WHERE shares > 0 GROUP BY ALL)"""


def portfolio_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's value on every trading day of its period."""
    return valuation.daily_values(
        PortfolioBook.open(spark, data_dir), read_table(spark, data_dir, "trading_days")
    )


PORTFOLIO_DAILY_VALUE_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()}, {_DAILY_VALUES}
SELECT *, (max(holdings_value) OVER (PARTITION BY portfolio_id ORDER BY trade_date) - holdings_value)::DECIMAL(28, 4)
          AS below_peak
FROM daily_values"""


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's historical one-day 95% value at risk and expected shortfall."""
    return valuation.values_at_risk(
        PortfolioBook.open(spark, data_dir), read_table(spark, data_dir, "trading_days")
    )


PORTFOLIO_VALUE_AT_RISK_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()}, {_DAILY_VALUES},
changes AS (
    SELECT portfolio_id,
           holdings_value - lag(holdings_value) OVER (PARTITION BY portfolio_id ORDER BY trade_date) AS change
    FROM daily_values QUALIFY change IS NOT NULL)
SELECT portfolio_id, change_count, (-worst[-1])::DECIMAL(28, 4) AS value_at_risk, -list_avg(worst) AS expected_shortfall
FROM (SELECT portfolio_id, count(*) AS change_count, list(change ORDER BY change)[:(count(*) + 19) // 20] AS worst
      FROM changes GROUP BY portfolio_id)"""


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find portfolio pairs whose ticker sets have a Jaccard similarity of at least 0.8."""
    return overlap.find_overlapping_portfolios(
        read_table(spark, data_dir, "portfolio_members")
    )


PORTFOLIO_OVERLAP_SQL = """
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS tickers
    FROM (SELECT DISTINCT * FROM portfolio_members WHERE requested_symbol IS NOT NULL))
SELECT *, shared_tickers / all_tickers AS overlap
FROM (SELECT a.portfolio_id AS portfolio_a, b.portfolio_id AS portfolio_b, count(*) AS shared_tickers,
             max(a.tickers + b.tickers) - count(*) AS all_tickers
      FROM listed AS a JOIN listed AS b USING (requested_symbol) WHERE a.portfolio_id < b.portfolio_id GROUP BY ALL)
WHERE 5 * shared_tickers >= 4 * all_tickers"""


def quarterly_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance each portfolio to equal weights every quarter, carrying its wealth forward."""
    return rebalance.quarterly_rebalance(PortfolioBook.open(spark, data_dir))


def growth_leader_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each portfolio's top five tickers by six-month growth and return its monthly wealth."""
    event_tables = read_tables(
        spark, data_dir, "stock_splits", "delistings", "trading_days"
    )
    return backtest.growth_leader_backtest(
        PortfolioBook.open(spark, data_dir), *event_tables
    )
