"""Aliased aggregate expressions over holdings. With no holdings, they evaluate to zero or ``none``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from closebook.distributed.ordering import with_range_blocks
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.prices import to_money, money_sum
from closebook.functions.text import format_list, format_share_counts


def position_count() -> Column:
    return count("requested_symbol").alias("positions")


def total_shares() -> Column:
    return zeroifnull(F.sum("shares")).alias("total_shares")


def extra_shares() -> Column:
    return zeroifnull(F.sum("extra_shares")).alias("extra_shares")


def total_invested() -> Column:
    """Return the total cost of all shares, including those bought with leftover cash."""
    return money_sum(expr("shares * start_close")).alias("total_invested")


def end_value() -> Column:
    """Return the value of the shares at their last closes, excluding cash."""
    return money_sum(expr("shares * end_close")).alias("end_value")


def cash_remaining() -> Column:
    """Return the uninvested cash. Only valid within one portfolio, whose holdings all carry the same value."""
    return to_money(zeroifnull(F.max("cash_remaining"))).alias("cash_remaining")


def end_wealth() -> Column:
    """Return the end value plus the remaining cash."""
    return to_money(end_value() + cash_remaining()).alias("end_wealth")


def summarise_holdings(
    holdings: DataFrame, keys: Sequence[str], has_long_lists: bool
) -> DataFrame:
    """Return one row of totals per portfolio, with its leftover purchases as ``extra_share_buys``.

    If a ticker list is too large for one task, each ticker range is sorted and formatted in
    a separate task, and only the resulting strings are concatenated.
    """
    aggregates = (
        position_count(),
        total_shares(),
        total_invested(),
        cash_remaining(),
        end_value(),
        _extra_share_buys(),
    )
    if not has_long_lists:
        return holdings.groupBy(*keys).agg(*aggregates)
    block_totals = (
        with_range_blocks(holdings, keys, ["requested_symbol"])
        .groupBy(*keys, "block")
        .agg(*aggregates, extra_shares())
    )
    formatted_buys = collect_list(
        when(col("extra_shares") > 0, struct("block", "extra_share_buys"))
    )
    final_aggregates = alias_columns(
        positions=F.sum("positions"),
        total_shares=F.sum("total_shares"),
        total_invested=money_sum("total_invested"),
        cash_remaining=cash_remaining(),
        end_value=money_sum("end_value"),
        extra_share_buys=format_list(sort_array(formatted_buys).extra_share_buys),
    )
    return block_totals.groupBy(*keys).agg(*final_aggregates)


def _extra_share_buys() -> Column:
    """Format leftover purchases as ``TICKER:count;TICKER:count``. The group must fit in one task."""
    purchase = when(
        col("extra_shares") > 0,
        named_struct(requested_symbol="requested_symbol", shares="extra_shares"),
    )
    return format_share_counts(collect_list(purchase)).alias("extra_share_buys")
