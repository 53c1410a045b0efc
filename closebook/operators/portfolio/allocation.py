"""Equal-weight, whole-share purchases with round-robin reinvestment of leftover cash.

The algorithm is described in ``closebook.functions.shares``. The single-task and distributed
implementations both take *positions*, rows with a portfolio's ``keys`` and

* ``requested_symbol`` and ``start_close``, the ticker and its purchase price as a money value,
* ``allocation``, the position's equal share of the portfolio's capital,
* ``dearest_first``, whether leftover cash goes to the most expensive ticker first; ties break by ticker.

Both return *holdings*: the same rows with ``turn``, the position's zero-based rank in that order, its
``base_shares`` and ``extra_shares``, their sum ``shares``, and the portfolio's ``cash_remaining``.
They produce the same result and differ only in the portfolio sizes they suit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from closebook.defaults import LEFTOVER_STRATEGIES
from closebook.distributed.checkpoints import checkpoint, checkpoint_with_metrics
from closebook.distributed.ordering import with_running_totals
from closebook.distributed.skew import broadcast_if_small
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.prices import MONEY_TYPE, to_money, affordable_quantity
from closebook.functions.shares import reinvest_cash

_RUNS = f"array<struct<skipped: {MONEY_TYPE}, cost: {MONEY_TYPE}, times: bigint>>"


def validate_strategy(leftover_strategy: str) -> None:
    """Raise ``ValueError`` for an unknown strategy, which would otherwise be treated as cheapest first."""
    if leftover_strategy not in LEFTOVER_STRATEGIES:
        raise ValueError(
            f"Unknown leftover strategy {leftover_strategy!r}; choose one of {LEFTOVER_STRATEGIES}."
        )


def purchase_order_columns() -> list[Column]:
    """Return the sort key that orders a portfolio's positions for reinvesting leftover cash."""
    return [
        expr("IF(dearest_first, -start_close, start_close) AS priority"),
        col("requested_symbol"),
    ]


def collect_sorted_lots(*columns: str) -> Column:
    """Collect positions into an array of lots in purchase order. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(*purchase_order_columns(), *columns)))


def with_base_shares(positions: DataFrame) -> DataFrame:
    """Add ``base_shares``, the whole shares a position's own allocation buys, and their cost as ``spent``."""
    with_shares = positions.withColumn(
        "base_shares", affordable_quantity("allocation", "start_close")
    )
    return with_shares.withColumn("spent", to_money(expr("base_shares * start_close")))


def buy_shares_single_task(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Buy shares for portfolios known to be small by collecting each into one row. Lazy, with one shuffle."""
    other_columns = [
        column
        for column in positions.columns
        if column not in (*keys, "requested_symbol")
    ]
    aggregates = alias_columns(
        lots=collect_sorted_lots(*other_columns, "base_shares"),
        pool=to_money(expr("sum(allocation - spent)")),
    )
    purchases = (
        with_base_shares(positions)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(*aggregates)
        .withColumn(
            "purchase",
            reinvest_cash(
                col("lots"), named_struct(cash="pool", shares="lots.base_shares")
            ),
        )
        .selectExpr(*keys, "lots", "purchase.*")
        .selectExpr(
            *keys, "cash", "posexplode_outer(arrays_zip(lots, shares)) AS (turn, held)"
        )
        .selectExpr("*", "held.lots.*", "held.shares")
    )
    return _select_holdings(purchases, positions.columns)


def buy_shares_distributed(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Buy shares for portfolios of any size. Positions stay distributed; only per-portfolio state is updated."""
    return buy_queued_positions(
        build_purchase_queue(positions, keys), keys, capital=F.sum("allocation")
    )


def build_purchase_queue(positions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, each position's rank in purchase order, and ``reach``, the running total of share prices."""
    return with_running_totals(
        positions, keys, purchase_order_columns(), place=lit(1), reach="start_close"
    )


def buy_queued_positions(
    positions: DataFrame, keys: Sequence[str], capital: Column
) -> DataFrame:
    """Buy positions from ``build_purchase_queue``, funding each portfolio with the ``capital`` aggregate.

    A purchase run is a range of consecutive positions, stored as an interval of ``reach``. Finding
    one takes two scans of the positions; usually only a few runs are needed.
    """
    keys = list(keys)
    queue = checkpoint(with_base_shares(positions))
    initial_state = alias_columns(
        cash=to_money(capital - F.sum("spent")),
        cheapest=F.min("start_close"),
        runs=array().cast(_RUNS),
    )
    metrics = {
        "wallets": count("*"),
        "still_buying": expr("count_if(cash >= cheapest)"),
    }
    balances, counts = checkpoint_with_metrics(
        queue.groupBy(*keys).agg(*initial_state), **metrics
    )
    while counts["still_buying"]:
        balances, counts = checkpoint_with_metrics(
            _apply_next_purchase_run(queue, balances, keys, counts["wallets"]),
            **metrics,
        )

    def add_run_shares(shares: Column, run: Column) -> Column:
        run_offset = col("reach") - run.skipped
        return shares + when(
            (run_offset > 0) & (run_offset <= run.cost), run.times
        ).otherwise(0)

    purchases = queue.join(
        broadcast_if_small(balances, counts["wallets"]), keys
    ).withColumns(
        {
            "turn": col("place") - 1,
            "shares": aggregate("runs", "base_shares", add_run_shares),
        }
    )
    return _select_holdings(purchases, positions.drop("place", "reach").columns)


def _select_holdings(
    purchases: DataFrame, position_columns: Sequence[str]
) -> DataFrame:
    return purchases.selectExpr(
        *position_columns,
        "bigint(turn) AS turn",
        "base_shares",
        "shares - base_shares AS extra_shares",
        "shares",
        "cash AS cash_remaining",
    )


def _apply_next_purchase_run(
    queue: DataFrame, balances: DataFrame, keys: list[str], balance_count: int
) -> DataFrame:
    """Append each portfolio's next purchase run and deduct the amount spent from its cash.

    A run starts at the first affordable position and covers ``skipped < reach <= skipped + cost``.
    """

    def with_queue_aggregates(state: DataFrame, **aggregates: Column) -> DataFrame:
        return (
            queue.join(broadcast_if_small(state, balance_count), keys)
            .groupBy(*state.columns)
            .agg(*alias_columns(**aggregates))
        )

    run_starts = with_queue_aggregates(
        balances,
        skipped=to_money(
            expr("min(IF(start_close <= cash, reach - start_close, NULL))")
        ),
    )
    run = named_struct(
        skipped="skipped", cost="cost", times=affordable_quantity("cash", "cost")
    )
    return (
        with_queue_aggregates(
            run_starts,
            cost=to_money(
                expr("max(IF(reach - skipped <= cash, reach - skipped, NULL))")
            ),
        )
        .withColumn(
            "runs",
            when(isnull("cost"), col("runs")).otherwise(array_append("runs", run)),
        )
        .withColumn("cash", expr("coalesce(cash % cost, cash)"))
        .drop("skipped", "cost")
    )
