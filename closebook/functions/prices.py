"""Price validation, returns and exact decimal arithmetic for monetary amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    format_string,
    lit,
    raise_error,
    when,
    zeroifnull,
)

from closebook.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(28, 4)"
MIN_MONEY_AMOUNT = 0.0001
MONEY_LIMIT = 1e24
RETURN_LIMIT = 0.1


def is_valid_close(close: ColumnOrName) -> Column:
    """Check that a close is finite and positive; null for null input. NaN fails, as Spark orders it above infinity."""
    close = as_column(close)
    return (close > 0) & (close < math.inf)


def relative_change(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the change as a fraction of the earlier price, e.g. 0.5 for a 50% increase."""
    earlier = as_column(earlier)
    return (as_column(later) - earlier) / earlier


def compound_monthly_rate(ratio: ColumnOrName, months: int) -> Column:
    """Return the compound monthly growth rate that multiplies a price by ``ratio`` over ``months``."""
    return F.pow(ratio, 1 / months) - 1


def clip_return(change: ColumnOrName, limit: float = RETURN_LIMIT) -> Column:
    """Clip a return to ``[-limit, limit]`` so that stock splits and bad quotes do not dominate. Preserves nulls."""
    change = as_column(change)
    return when(change > limit, limit).when(change < -limit, -limit).otherwise(change)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the exact decimal ``MONEY_TYPE``, rounding half up to four decimal places."""
    return as_column(amount).cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Return the aggregate sum as ``MONEY_TYPE``, or zero if there are no non-null amounts."""
    return to_money(zeroifnull(F.sum(amount)))


def money_array_sum(amounts: Column) -> Column:
    """Sum an array of amounts, rounding each to ``MONEY_TYPE`` first."""
    return aggregate(
        amounts,
        to_money(lit(0)),
        lambda total, amount: to_money(total + to_money(amount)),
    )


def to_share_price(close: ColumnOrName) -> Column:
    """Round a close half up to ``MONEY_TYPE``, with a minimum of ``MIN_MONEY_AMOUNT``. Preserves nulls."""
    close = as_column(close)
    return to_money(when(close < MIN_MONEY_AMOUNT, MIN_MONEY_AMOUNT).otherwise(close))


def check_money_range(close: ColumnOrName, date_col: ColumnOrName) -> Column:
    """Return the close, or raise an error with the ticker and date if it would overflow ``MONEY_TYPE``."""
    date_str = as_column(date_col).cast("string")
    message = format_string(
        "The close %s of %s on %s is too large for money.",
        close,
        "requested_symbol",
        date_str,
    )
    return when(as_column(close) >= MONEY_LIMIT, raise_error(message)).otherwise(
        as_column(close)
    )


def bar_price(close: ColumnOrName, date_col: ColumnOrName) -> Column:
    """Check a daily close for overflow and convert it with ``to_share_price``."""
    return to_share_price(check_money_range(close, date_col))


def affordable_quantity(cash: ColumnOrName, cost: ColumnOrName) -> Column:
    """Return the whole units ``cash`` buys at ``cost`` each. Exact, unlike flooring a rounded quotient."""
    return call_function("div", cash, cost)


def divide_money(amount: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide an amount by ``divisor``, rounding down to ``MONEY_TYPE``."""
    amount = as_column(amount)
    divisor = as_column(divisor)
    remainder = amount % (divisor * to_money(lit(MIN_MONEY_AMOUNT)))
    return to_money((amount - remainder) / divisor)
