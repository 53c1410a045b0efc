"""Test single-task and distributed share allocation against a reference that buys one share at a time."""

from decimal import Decimal
from random import Random

import pytest

from closebook.operators.portfolio import universe
from closebook.operators.portfolio.allocation import (
    buy_shares_distributed,
    buy_shares_single_task,
)
from closebook.plans import portfolios as statements
from closebook.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows

POSITIONS_SCHEMA = (
    "portfolio_id bigint, requested_symbol string, start_close decimal(28, 4), allocation decimal(28, 4), "
    "dearest_first boolean"
)


def make_random_portfolios(count):
    """Yield random portfolios with tied, tightly clustered, power-of-two or log-uniform prices."""
    rng = Random(11)
    samplers = [
        lambda: rng.choice([3, 7, 7, 50]) * 10_000,
        lambda: rng.randint(990_000, 1_010_000),
        lambda: 2 ** rng.randint(10, 26),
        lambda: int(10 ** rng.uniform(3, 8)),
    ]
    for _ in range(count):
        sample_price = rng.choice(samplers)
        prices = {
            f"T{i}": sample_price() * brute_force.TICK
            for i in range(rng.choice([1, 2, 5, 30, 120]))
        }
        yield prices, Decimal(
            rng.choice(["0", "0.01", "100", "999.99", "2500.5"])
        ), rng.random() < 0.5


@pytest.mark.parametrize("buy", [buy_shares_single_task, buy_shares_distributed])
def test_batched_allocation_matches_brute_force(frame, buy):
    positions, expected = [], []
    for portfolio_id, (prices, allocation, most_expensive_first) in enumerate(
        make_random_portfolios(300)
    ):
        shares, cash = brute_force.buy(
            prices, allocation * len(prices), most_expensive_first
        )
        order = sorted(
            prices,
            key=lambda ticker: (
                -prices[ticker] if most_expensive_first else prices[ticker],
                ticker,
            ),
        )
        positions += [
            (portfolio_id, ticker, price, allocation, most_expensive_first)
            for ticker, price in prices.items()
        ]
        expected += [
            (portfolio_id, ticker, rank, shares[ticker], cash)
            for rank, ticker in enumerate(order)
        ]
    allocated_df = buy(frame(POSITIONS_SCHEMA, positions), ["portfolio_id"])
    actual_df = allocated_df.select(
        "portfolio_id", "requested_symbol", "turn", "shares", "cash_remaining"
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("buy", [buy_shares_single_task, buy_shares_distributed])
def test_allocation_scales_to_trillions_of_passes(frame, buy):
    allocation = Decimal("9999999999.99")
    positions = [
        (1, "DUST", Decimal("0.0001"), allocation, False),
        (1, "DEAR", Decimal(10**20), allocation, False),
    ]
    allocated_df = buy(frame(POSITIONS_SCHEMA, positions), ["portfolio_id"])
    assert {row.requested_symbol: row.shares for row in allocated_df.collect()} == {
        "DUST": 199_999_999_999_800,
        "DEAR": 0,
    }


def test_universe_above_group_limit_matches_sql(spark, awkward_dir):
    prices_df = read_table(spark, awkward_dir, "daily_prices")
    for operator, sql in [
        (universe.universe_positions, statements.UNIVERSE_POSITIONS_SQL),
        (universe.allocation_sweep, statements.ALLOCATION_SWEEP_SQL),
    ]:
        assert_matches_sql(operator(prices_df, group_limit=3), sql, awkward_dir)


@pytest.mark.parametrize(
    "settings", [{"leftover_strategy": "cheapest"}, {"allocation": -1}]
)
def test_rejects_invalid_settings(frame, settings):
    with pytest.raises(ValueError):
        universe.universe_positions(frame("daily_prices", []), **settings)
