"""Summaries of each portfolio's purchases at the start of its period and their value at the end."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from closebook.defaults import BENCHMARK, CHEAPEST_FIRST, MOST_EXPENSIVE_FIRST
from closebook.distributed.ordering import top_n_per_group
from closebook.functions.columns import alias_columns
from closebook.functions.prices import (
    to_money,
    money_sum,
    relative_change,
    to_share_price,
)
from closebook.operators.histories import (
    close_at,
    price_histories,
    with_period_bar_indexes,
)
from closebook.operators.portfolio import totals
from closebook.operators.portfolio.allocation import with_base_shares
from closebook.operators.portfolio.book import PortfolioBook, to_positions


def base_allocations(book: PortfolioBook) -> DataFrame:
    """Return the whole shares bought with each position's allocation, and the leftover cash."""
    positions = with_base_shares(to_positions(book.priced_members(book.funded_terms())))
    leftover = to_money(expr("allocation - spent")).alias("leftover")
    return positions.select(
        "portfolio_id",
        "requested_symbol",
        "start_close",
        "base_shares",
        "spent",
        leftover,
    )


def leftover_pools(book: PortfolioBook) -> DataFrame:
    """Return each portfolio's leftover cash after buying whole shares, before reinvestment."""
    amounts = alias_columns(
        base_invested=money_sum("spent"), pooled_cash=money_sum("leftover")
    )
    pools = (
        base_allocations(book)
        .groupBy("portfolio_id")
        .agg(totals.position_count(), *amounts)
    )
    return include_missing_portfolios(book, pools).fillna(0)


def leftover_purchases(
    book: PortfolioBook, leftover_strategy: str | None = None
) -> DataFrame:
    """Return each position's shares bought with its allocation and with the pooled leftover cash."""
    return book.holdings(leftover_strategy=leftover_strategy).select(
        "portfolio_id",
        "requested_symbol",
        "start_close",
        "base_shares",
        "extra_shares",
        "cash_remaining",
    )


def portfolio_totals(book: PortfolioBook) -> DataFrame:
    """Return one row per portfolio with its amount invested, remaining cash, end value and leftover purchases."""
    summaries = totals.summarise_holdings(
        book.holdings(), ["portfolio_id"], has_long_lists=bool(book.long_lists)
    )
    return include_missing_portfolios(book, summaries).fillna(0).fillna("none")


def strategy_comparison(book: PortfolioBook) -> DataFrame:
    """Return each portfolio's remaining cash and end wealth under both leftover strategies, and the better strategy."""
    positions = to_positions(book.priced_members(book.funded_terms()))
    outcome = struct("cash_remaining", "end_wealth")
    is_descending = col("dearest_first")
    wealth_diff = expr("cheapest.end_wealth - dearest.end_wealth")
    metrics = alias_columns(
        cheapest_first_cash="cheapest.cash_remaining",
        dearest_first_cash="dearest.cash_remaining",
        cheapest_first_wealth="cheapest.end_wealth",
        dearest_first_wealth="dearest.end_wealth",
        better_strategy=when(wealth_diff > 0, CHEAPEST_FIRST).when(
            wealth_diff < 0, MOST_EXPENSIVE_FIRST
        ),
    )
    return (
        book.buy(
            positions.withColumn("dearest_first", explode(lit([False, True]))),
            "dearest_first",
        )
        .groupBy("portfolio_id", "dearest_first")
        .agg(totals.cash_remaining(), totals.end_wealth())
        .groupBy("portfolio_id")
        .agg(
            *alias_columns(
                cheapest=min_by(outcome, is_descending),
                dearest=max_by(outcome, is_descending),
            )
        )
        .select("portfolio_id", *metrics)
    )


def top_contributors(book: PortfolioBook, top_n: int = 3) -> DataFrame:
    """Return each portfolio's ``top_n`` holdings by absolute profit or loss."""
    profits = book.holdings().withColumn(
        "profit", to_money(expr("shares * (end_close - start_close)"))
    )
    top_holdings = top_n_per_group(
        profits, ["portfolio_id"], [F.abs("profit").desc(), "requested_symbol"], top_n
    )
    return top_holdings.select(
        "portfolio_id", "place", "requested_symbol", "shares", "profit"
    )


def ticker_exposures(book: PortfolioBook) -> DataFrame:
    """Return each ticker's total shares, cost and end value across portfolios, and its largest holder."""
    return (
        book.holdings()
        .filter("shares > 0")
        .groupBy("requested_symbol")
        .agg(
            count("*").alias("portfolio_count"),
            totals.total_shares(),
            totals.total_invested(),
            totals.end_value(),
            expr("min(struct(-shares, portfolio_id)).portfolio_id AS largest_holder"),
        )
    )


def against_benchmark(book: PortfolioBook, benchmark: str = BENCHMARK) -> DataFrame:
    """Compare each portfolio's return, including cash, with the benchmark return over the same period."""
    benchmark_history = price_histories(
        book.prices.filter(col("requested_symbol") == benchmark)
    )
    benchmark_prices = (
        to_share_price(close_at(bar)).cast("double")
        for bar in ("first_bar", "last_bar")
    )
    wealth = (
        book.holdings("start_date", "end_date")
        .groupBy("portfolio_id", "start_date", "end_date")
        .agg(money_sum("allocation").alias("capital"), totals.end_wealth())
        .withColumn("fund", benchmark_history.select(struct("days", "closes")).scalar())
        .select("*", "fund.*")
    )
    return with_period_bar_indexes(wealth).select(
        "portfolio_id",
        "capital",
        "end_wealth",
        expr("double(end_wealth - capital) / double(capital) AS portfolio_return"),
        when(expr("first_bar <= last_bar"), relative_change(*benchmark_prices)).alias(
            "benchmark_return"
        ),
    )


def include_missing_portfolios(
    book: PortfolioBook, per_portfolio: DataFrame
) -> DataFrame:
    """Left join from all portfolios, so that any missing from ``per_portfolio`` get a row of nulls."""
    return book.portfolios.select("portfolio_id").join(
        per_portfolio, "portfolio_id", "left"
    )
