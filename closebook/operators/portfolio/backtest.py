"""Backtest of a momentum strategy that rebalances each portfolio monthly into its fastest-growing tickers.

The rules avoid look-ahead bias by using only information available on the day:

* A portfolio starts with one allocation per member ticker, and trades in the months whose trading
  days all fall within its period. Bars on non-trading days are ignored.
* On a month's first trading day it sells what it can, and spends all its cash on the top ``leaders``
  members by split-adjusted growth over the preceding months, among those with a bar that day.
  It buys equal weights in whole shares and reinvests leftover cash using its own strategy.
* Splits, halts and delistings are handled as described in ``closebook.operators.portfolio.share_fates``.

The only state carried between months is each portfolio's cash and unsold lots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    desc,
    expr,
    greatest,
    inline,
    least,
    sequence,
    size,
    transform,
    zip_with,
)

from closebook.defaults import GROWTH_MONTHS
from closebook.distributed.ordering import top_n_per_group
from closebook.functions.arrays import evaluate_once
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.dates import month_index, month_start
from closebook.functions.prices import MONEY_TYPE, to_money, money_array_sum
from closebook.functions.shares import buy_whole_shares
from closebook.functions.text import format_share_counts
from closebook.operators.calendar import TradingCalendar
from closebook.operators.portfolio.allocation import collect_sorted_lots
from closebook.operators.portfolio.book import PortfolioBook
from closebook.operators.portfolio.share_fates import compute_holding_outcomes

_OUTCOME_COLUMNS = ["month_no", "exit_month", "exit_value", "delisted", "marks"]
_LOTS = """array<struct<
    requested_symbol: string, shares: bigint,
    month_no: int, exit_month: int, exit_value: double, delisted: boolean, marks: array<double>>>"""
_LEDGER = f"""array<struct<
    month_no: int, bought: string, halted: int, delisted: int, cash: {MONEY_TYPE}, holdings_value: {MONEY_TYPE}>>"""


def growth_leader_backtest(
    book: PortfolioBook,
    split_notices: DataFrame,
    delistings: DataFrame,
    trading_days: DataFrame,
    leaders: int = 5,
    months: int = GROWTH_MONTHS,
    silent_months: int = 3,
) -> DataFrame:
    """Return one row per portfolio and month with its opening purchases (``bought``) and month-end ``wealth``."""
    calendar = TradingCalendar.load(trading_days)
    terms = _with_whole_months(book.funded_terms(), calendar)
    outcomes = compute_holding_outcomes(
        book.prices, split_notices, delistings, calendar, months, silent_months
    )
    accounts = _build_initial_accounts(book, terms, outcomes, leaders)
    initial_state = named_struct(
        cash="capital", lots=array().cast(_LOTS), ledger=array().cast(_LEDGER)
    )
    final_state = aggregate(
        sequence("first_month", "last_month"), initial_state, _advance_account_one_month
    )
    month = month_start("month_no")
    return accounts.select(
        "portfolio_id", "capital", inline(final_state.ledger)
    ).select(
        "portfolio_id",
        *alias_columns(
            month_start=month,
            rebalance_date=calendar.date_of(calendar.next_session(month)),
        ),
        "bought",
        "halted",
        "delisted",
        "cash",
        "holdings_value",
        to_money(expr("cash + holdings_value")).alias("wealth"),
        expr("double(cash + holdings_value) / double(capital) - 1 AS total_return"),
    )


def _with_whole_months(terms: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add ``first_month`` and ``last_month``, excluding months with trading sessions outside the period."""
    first_session = col("opening")
    last_session = col("closing")

    def to_month_index(session: Column) -> Column:
        return month_index(calendar.date_of(session))

    month_bounds = alias_columns(
        first_month=greatest(
            to_month_index(first_session), to_month_index(first_session - 1) + 1
        ),
        last_month=least(
            to_month_index(last_session), to_month_index(last_session + 1) - 1
        ),
    )
    session_bounds = {
        "opening": calendar.next_session("start_date"),
        "closing": calendar.last_session("end_date"),
    }
    return (
        terms.withColumns(session_bounds)
        .filter(first_session <= last_session)
        .select(*terms.columns, *month_bounds)
        .filter("first_month <= last_month")
    )


def _build_initial_accounts(
    book: PortfolioBook, terms: DataFrame, outcomes: DataFrame, leaders: int
) -> DataFrame:
    """Return each portfolio's ``capital`` and ``picks``, capped at ``leaders`` per month regardless of its size."""
    candidates = book.members_with(terms, outcomes).filter(
        "month_no BETWEEN first_month AND last_month"
    )
    picks = (
        top_n_per_group(
            candidates,
            ["portfolio_id", "month_no"],
            [desc("growth"), "requested_symbol"],
            leaders,
        )
        .groupBy("portfolio_id")
        .agg(collect_sorted_lots("start_close", *_OUTCOME_COLUMNS).alias("picks"))
    )
    return (
        terms.join(book.members.groupBy("portfolio_id").count(), "portfolio_id")
        .join(picks, "portfolio_id", "left")
        .withColumns(
            {
                "capital": to_money(expr("allocation * count")),
                "picks": coalesce("picks", array()),
            }
        )
    )


def _advance_account_one_month(account: Column, month: Column) -> Column:
    """Return an account's ``cash``, ``lots`` and ``ledger`` after one month's sales, purchases and valuation."""
    sold_lots = F.filter(account.lots, lambda lot: lot.exit_month <= month)
    unsold_lots = F.filter(account.lots, lambda lot: lot.exit_month > month)
    funds = to_money(
        account.cash
        + money_array_sum(transform(sold_lots, lambda lot: lot.shares * lot.exit_value))
    )
    order = named_struct(
        picks=F.filter("picks", lambda pick: pick.month_no == month), funds=funds
    )

    def apply_trade(trade: Column) -> Column:
        lots = concat(unsold_lots, trade.lots)
        entry = named_struct(
            month_no=month,
            bought=format_share_counts(trade.lots),
            halted=size(unsold_lots),
            delisted=size(F.filter(sold_lots, lambda lot: lot.delisted)),
            cash=trade.cash,
            holdings_value=money_array_sum(
                transform(
                    lots, lambda lot: lot.shares * lot.marks[month - lot.month_no]
                )
            ),
        )
        return named_struct(
            cash=trade.cash, lots=lots, ledger=array_append(account.ledger, entry)
        )

    return evaluate_once(evaluate_once(order, _fill_order), apply_trade)


def _fill_order(order: Column) -> Column:
    """Spend an order's funds on its picks and return the purchased ``lots`` and remaining ``cash``."""

    def build_lot(pick: Column, shares: Column) -> Column:
        return named_struct(
            requested_symbol=pick.requested_symbol,
            shares=shares,
            **{field: pick[field] for field in _OUTCOME_COLUMNS},
        )

    def build_trade(purchase: Column) -> Column:
        lots = zip_with(order.picks, purchase.shares, build_lot)
        return named_struct(
            cash=purchase.cash, lots=F.filter(lots, lambda lot: lot.shares > 0)
        )

    return evaluate_once(buy_whole_shares(order.picks, order.funds), build_trade)
