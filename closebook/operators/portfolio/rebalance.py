"""Rebalance portfolios to equal weights at the start of every calendar quarter."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    make_ym_interval,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
    zip_with,
)

from closebook.distributed.checkpoints import checkpoint, checkpoint_with_metrics
from closebook.distributed.skew import HotKeys
from closebook.functions.arrays import evaluate_once
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.dates import collect_epoch_days, is_in_epoch_days
from closebook.functions.prices import (
    MONEY_TYPE,
    divide_money,
    to_money,
    money_sum,
    money_array_sum,
    to_share_price,
)
from closebook.functions.shares import buy_whole_shares
from closebook.operators.histories import close_at, day_at, first_bar_on_or_after
from closebook.operators.portfolio import totals
from closebook.operators.portfolio.allocation import (
    buy_queued_positions,
    collect_sorted_lots,
    build_purchase_queue,
)
from closebook.operators.portfolio.book import PortfolioBook

MONTHS_PER_QUARTER = 3

_LEDGER = f"""array<struct<
    quarter_start: date, positions: bigint, capital: {MONEY_TYPE}, cash_remaining: {MONEY_TYPE}, end_wealth: {MONEY_TYPE}>>"""


def quarterly_rebalance(book: PortfolioBook) -> DataFrame:
    """Return one row per portfolio and quarter in which a member traded; ending wealth funds the next quarter."""
    small_portfolios, large_portfolios = book.by_size(_quarter_positions(book))
    entries = (
        []
        if large_portfolios is None
        else _rebalance_distributed(large_portfolios, book.long_lists)
    )
    return reduce(
        DataFrame.unionByName, entries, _rebalance_single_task(small_portfolios)
    )


def _quarter_positions(book: PortfolioBook) -> DataFrame:
    """Return each member's first and last close per quarter, clipped to its portfolio's period."""

    def get_bar_range(quarter: Column) -> Column:
        return named_struct(
            quarter_start=quarter,
            opening=greatest("first_bar", first_bar_on_or_after(quarter)),
            closing=least(
                "last_bar",
                first_bar_on_or_after(add_months(quarter, MONTHS_PER_QUARTER)) - 1,
            ),
        )

    def get_closes(bar_range: Column) -> Column:
        first_close = close_at(bar_range.opening)
        last_close = close_at(bar_range.closing)
        return named_struct(
            quarter_start=bar_range.quarter_start,
            opening_close=first_close,
            closing_close=last_close,
        )

    first_quarter, last_quarter = (
        trunc(day_at(bar), "quarter") for bar in ("first_bar", "last_bar")
    )
    quarters = sequence(
        first_quarter, last_quarter, make_ym_interval(months=lit(MONTHS_PER_QUARTER))
    )
    bar_ranges = F.filter(
        transform(quarters, get_bar_range),
        lambda bar_range: bar_range.opening <= bar_range.closing,
    )
    price_columns = alias_columns(
        start_close=to_share_price("opening_close"),
        end_close=to_share_price("closing_close"),
    )
    member_columns = ["portfolio_id", "requested_symbol", "allocation", "dearest_first"]
    return (
        book.priced_members(book.funded_terms())
        .select(*member_columns, inline(transform(bar_ranges, get_closes)))
        .select(*member_columns, "quarter_start", *price_columns)
    )


def _rebalance_single_task(positions: DataFrame) -> DataFrame:
    """Rebalance each small portfolio by collecting its quarters into one row and folding them in date order."""

    def add_quarter(ledger: Column, quarter: Column) -> Column:
        initial_capital = to_money(col("allocation") * size(quarter.lots))
        capital = coalesce(try_element_at(ledger, lit(-1)).end_wealth, initial_capital)
        return array_append(
            ledger,
            evaluate_once(capital, lambda amount: _ledger_entry(quarter, amount)),
        )

    return (
        positions.repartition("portfolio_id")
        .groupBy("portfolio_id", "allocation", "quarter_start")
        .agg(collect_sorted_lots("start_close", "end_close").alias("lots"))
        .groupBy("portfolio_id", "allocation")
        .agg(sort_array(collect_list(struct("quarter_start", "lots"))).alias("pieces"))
        .select(
            "portfolio_id",
            inline(aggregate("pieces", array().cast(_LEDGER), add_quarter)),
        )
    )


def _ledger_entry(quarter: Column, capital: Column) -> Column:
    lots = quarter.lots

    def build_entry(purchase: Column) -> Column:
        end_values = zip_with(
            purchase.shares, lots, lambda shares, lot: shares * lot.end_close
        )
        return named_struct(
            quarter_start=quarter.quarter_start,
            positions=size(lots).cast("bigint"),
            capital=capital,
            cash_remaining=purchase.cash,
            end_wealth=to_money(purchase.cash + money_array_sum(end_values)),
        )

    return evaluate_once(buy_whole_shares(lots, capital), build_entry)


def _rebalance_distributed(positions: DataFrame, hot_keys: HotKeys) -> list[DataFrame]:
    """Rebalance all large portfolios together, with one distributed purchase per quarter."""
    queues = build_purchase_queue(positions, ["portfolio_id", "quarter_start"])
    queues, metrics = checkpoint_with_metrics(
        queues, quarters=collect_epoch_days("quarter_start")
    )
    entries: list[DataFrame] = []
    for quarter in sorted(metrics["quarters"]):
        quarter_positions = queues.filter(is_in_epoch_days("quarter_start", [quarter]))
        funded_positions = hot_keys.join(
            quarter_positions.drop("allocation"),
            _quarter_allocations(quarter_positions, entries),
            "requested_symbol",
        )
        entry = (
            buy_queued_positions(
                funded_positions, ["portfolio_id"], capital=F.max("capital")
            )
            .groupBy("portfolio_id", "quarter_start", "capital")
            .agg(totals.position_count(), totals.cash_remaining(), totals.end_wealth())
        )
        entries.append(checkpoint(entry))
    return entries


def _quarter_allocations(
    quarter_positions: DataFrame, previous_entries: list[DataFrame]
) -> DataFrame:
    """Return each portfolio's ``capital`` and ``allocation`` for a quarter, carrying forward any prior wealth."""
    portfolio_capital = quarter_positions.groupBy("portfolio_id").agg(
        totals.position_count(), money_sum("allocation").alias("capital")
    )
    if previous_entries:
        ledger = reduce(DataFrame.unionByName, previous_entries)
        latest_wealth = ledger.groupBy("portfolio_id").agg(
            max_by("end_wealth", "quarter_start").alias("wealth")
        )
        portfolio_capital = portfolio_capital.join(
            latest_wealth, "portfolio_id", "left"
        ).withColumn("capital", coalesce("wealth", "capital"))
    return portfolio_capital.select(
        "portfolio_id",
        "capital",
        divide_money("capital", "positions").alias("allocation"),
    )
