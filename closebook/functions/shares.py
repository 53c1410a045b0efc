"""Equal-weight, whole-share allocation for a portfolio whose tickers fit in one array.

Each ticker first gets as many shares as its equal allocation of the capital can buy. Leftover cash is
then reinvested in round-robin passes, buying one share of each affordable ticker until none is
affordable.

Buying one share at a time could take millions of passes, so passes are batched into *runs*. A run is
the longest sequence of consecutive tickers, starting at the first affordable one, whose combined price
is within the cash. Passes repeat that sequence while the cash covers it, and the process then restarts
with the remainder. The remainder is less than half the cash, so the number of runs is bounded by the
bit length of the cash amount.

``lots`` is always an array of structs in purchase order: by ``start_close``, ascending or descending.
Prices and cash use ``MONEY_TYPE``. A *portfolio* is a ``struct<cash, shares>`` with a share count per lot.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    get,
    least,
    lit,
    log2,
    sequence,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

from closebook.functions.arrays import evaluate_once
from closebook.functions.columns import named_struct
from closebook.functions.prices import (
    MIN_MONEY_AMOUNT,
    to_money,
    money_array_sum,
    affordable_quantity,
)


def buy_whole_shares(lots: Column, capital: Column) -> Column:
    """Allocate the capital equally across the lots in whole shares, then reinvest the leftover cash."""

    def build_portfolio(shares: Column) -> Column:
        costs = zip_with(shares, lots, lambda count, lot: count * lot.start_close)
        return named_struct(
            cash=to_money(capital - money_array_sum(costs)), shares=shares
        )

    base_shares = transform(
        lots, lambda lot: affordable_quantity(capital, lot.start_close * size(lots))
    )
    return reinvest_cash(lots, evaluate_once(base_shares, build_portfolio))


def reinvest_cash(lots: Column, portfolio: Column) -> Column:
    """Return the portfolio after reinvesting its cash in round-robin passes over the lots."""
    min_price = least(
        get(lots, 0).start_close, try_element_at(lots, lit(-1)).start_close
    )

    def buy_if_affordable(acc: Column, _: Column) -> Column:
        return when(
            acc.cash >= min_price, _buy_next_run(lots, acc.cash, acc.shares)
        ).otherwise(acc)

    def buy_all_runs(initial: Column) -> Column:
        cash_bits = log2(initial.cash / MIN_MONEY_AMOUNT + 1).cast("int")
        return aggregate(sequence(lit(0), cash_bits), initial, buy_if_affordable)

    return evaluate_once(portfolio, buy_all_runs)


def _buy_next_run(lots: Column, cash: Column, shares: Column) -> Column:
    """Scan the lots for the next run, then buy it as many times as the cash allows.

    In the accumulator, ``skipped`` counts the leading unaffordable lots, ``turns`` is the run's exclusive
    end index, ``cost`` is its combined price, and ``ends`` is set once adding a lot would exceed the cash.
    """
    zero, false = lit(0), lit(False)

    def extend_run(run: Column, lot: Column) -> Column:
        skipped = run.skipped
        end_index = run.turns
        cost = run.cost
        price = lot.start_close
        return (
            when(run.ends, run)
            .when(
                cost + price <= cash,
                named_struct(
                    skipped=skipped,
                    turns=end_index + 1,
                    cost=to_money(cost + price),
                    ends=false,
                ),
            )
            .when(
                cost == 0,
                named_struct(
                    skipped=skipped + 1, turns=end_index + 1, cost=cost, ends=false
                ),
            )
            .otherwise(run.withField("ends", lit(True)))
        )

    def buy_run(run: Column) -> Column:
        extra_shares = concat(
            array_repeat(zero, run.skipped),
            array_repeat(affordable_quantity(cash, run.cost), run.turns - run.skipped),
        )
        updated_shares = zip_with(
            shares, extra_shares, lambda current, extra: current + coalesce(extra, zero)
        )
        return named_struct(cash=cash % run.cost, shares=updated_shares)

    return aggregate(
        lots,
        named_struct(skipped=zero, turns=zero, cost=to_money(zero), ends=false),
        extend_run,
        buy_run,
    )
