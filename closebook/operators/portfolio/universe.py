"""An equal-weight portfolio of all tickers, each bought at its first close."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit

from closebook.defaults import (
    ALLOCATION,
    CHEAPEST_FIRST,
    MOST_EXPENSIVE_FIRST,
    LEFTOVER_STRATEGIES,
)
from closebook.distributed.checkpoints import checkpoint_counted
from closebook.distributed.skew import GROUP_LIMIT
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.prices import bar_price, to_money
from closebook.operators.growth import span_endpoints
from closebook.operators.portfolio import totals
from closebook.operators.portfolio.allocation import (
    buy_shares_distributed,
    buy_shares_single_task,
    validate_strategy,
)

_TERMS_COLUMNS = ["allocation", "leftover_strategy"]


@dataclass(frozen=True)
class AllocationScenario:
    """A dollar allocation per ticker and the strategy for reinvesting leftover cash."""

    allocation: Decimal | int = ALLOCATION
    leftover_strategy: str = CHEAPEST_FIRST

    def __post_init__(self) -> None:
        validate_strategy(self.leftover_strategy)
        if self.allocation < 0:
            raise ValueError(f"An allocation cannot be negative: {self.allocation}.")


def universe_holdings(
    endpoints: DataFrame,
    ticker_count: int,
    scenarios: Sequence[AllocationScenario],
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute the holdings of all ``ticker_count`` tickers in ``endpoints`` under each scenario."""
    prices = alias_columns(
        start_close=bar_price("start_close", "start_date"),
        end_close=bar_price("end_close", "end_date"),
    )
    positions = endpoints.select(
        "requested_symbol", *prices, _explode_scenarios(scenarios)
    ).withColumn("dearest_first", col("leftover_strategy") == MOST_EXPENSIVE_FIRST)
    buy_shares = (
        buy_shares_single_task
        if ticker_count <= group_limit
        else buy_shares_distributed
    )
    return buy_shares(positions, _TERMS_COLUMNS)


def universe_positions(
    prices: DataFrame,
    allocation: Decimal | int = ALLOCATION,
    leftover_strategy: str = CHEAPEST_FIRST,
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Return one row per ticker with its base shares, extra shares bought with leftover cash, and end value."""
    scenario = AllocationScenario(allocation, leftover_strategy)
    endpoints, ticker_count = checkpoint_counted(span_endpoints(prices))
    return universe_holdings(endpoints, ticker_count, [scenario], group_limit).select(
        "requested_symbol",
        "start_close",
        "end_close",
        "base_shares",
        "extra_shares",
        to_money(expr("shares * end_close")).alias("end_value"),
    )


def allocation_sweep(
    prices: DataFrame,
    allocations: Sequence[int] = (1_000, 10_000, 100_000),
    group_limit: int = GROUP_LIMIT,
) -> DataFrame:
    """Compute portfolio totals for each allocation under both strategies in a single scan of the prices."""
    scenarios = [
        AllocationScenario(amount, strategy)
        for amount in sorted(set(allocations))
        for strategy in LEFTOVER_STRATEGIES
    ]
    endpoints, ticker_count = checkpoint_counted(span_endpoints(prices))
    holdings = universe_holdings(endpoints, ticker_count, scenarios, group_limit)
    if not ticker_count:
        placeholder_rows = prices.sparkSession.range(1).select(
            _explode_scenarios(scenarios)
        )
        holdings = holdings.unionByName(placeholder_rows, allowMissingColumns=True)
    share_counts = totals.total_shares(), totals.extra_shares()
    return (
        holdings.groupBy(*_TERMS_COLUMNS)
        .agg(
            *share_counts,
            totals.total_invested(),
            totals.cash_remaining(),
            totals.end_value(),
        )
        .withColumn("allocation", col("allocation").cast("bigint"))
    )


def _explode_scenarios(scenarios: Sequence[AllocationScenario]) -> Column:
    rows = [
        named_struct(
            allocation=to_money(lit(scenario.allocation)),
            leftover_strategy=lit(scenario.leftover_strategy),
        )
        for scenario in scenarios
    ]
    return inline(array(*rows))
