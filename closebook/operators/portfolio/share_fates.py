"""Holding outcomes for one share bought on a *rebalancing day*, the first trading day of a month.

* The share is sold on the next rebalancing day on which its ticker has a bar. Until then the ticker
  is *halted*, and the share is valued at its last close.
* A ticker is *delisted* from the date of its first delisting notice: later bars are ignored, and the
  share is paid out at the notice price on the next rebalancing day.
* After ``max_inactive_months`` full months without a bar or a notice, the ticker is also treated as
  delisted, and the share is paid out at its last close.
* A split changes the number of shares held. Fractional shares are included in the proceeds.

Outcomes are independent of the portfolio, so they are computed once per ticker and month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    isnotnull,
    last,
    lead,
    least,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from closebook.distributed.checkpoints import checkpoint_counted
from closebook.distributed.skew import broadcast_if_small
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.dates import month_index
from closebook.functions.prices import compound_monthly_rate, to_share_price
from closebook.operators.bars import (
    pack_weeks,
    ticker_window,
    cumulative_window,
    unpack_weeks,
)
from closebook.operators.calendar import TradingCalendar
from closebook.operators.growth import month_endpoints
from closebook.operators.splits import cumulative_split_factor, with_splits


def compute_holding_outcomes(
    prices: DataFrame,
    split_notices: DataFrame,
    delistings: DataFrame,
    calendar: TradingCalendar,
    lookback_months: int,
    max_inactive_months: int,
) -> DataFrame:
    """Return one row per ticker and tradable month with at least two bars in the preceding ``lookback_months``.

    ``growth`` is the split-adjusted monthly growth over the lookback. A share bought at ``start_close``
    exits in ``exit_month`` at ``exit_value``; ``marks`` holds its month-end values until then.
    """
    entry_quote = col("entry.opening")
    lookback_start = col("entry.base")
    lookback_end = col("entry.latest")

    def split_adjusted_value(quote: Column) -> Column:
        return to_share_price(quote.close).cast("double") * cumulative_split_factor(
            entry_quote.day, quote.day
        )

    growth = compound_monthly_rate(
        lookback_end.close
        * cumulative_split_factor(lookback_start.day, lookback_end.day)
        / lookback_start.close,
        lookback_months,
    )
    marks = transform(
        "quotes",
        lambda quote: array_repeat(
            split_adjusted_value(quote.closing), quote.months_standing
        ),
    )
    payouts, payout_count = checkpoint_counted(_delisting_payouts(delistings, calendar))
    payouts = broadcast_if_small(payouts, payout_count)
    bars = unpack_weeks(
        pack_weeks(prices).join(payouts, "requested_symbol", "left"), "delisting_date"
    )
    listed_bars = bars.filter("delisting_date IS NULL OR trade_date < delisting_date")
    traded_months = _traded_months(listed_bars, calendar, lookback_months).join(
        payouts, "requested_symbol", "left"
    )
    holding_periods = _holding_periods(traded_months, max_inactive_months)
    exit_quote = col("way_out.quote")
    payout_value = col("way_out.payout") * cumulative_split_factor(
        entry_quote.day, exit_quote.day
    )
    outcome_columns = alias_columns(
        month_no="bought_in",
        start_close=to_share_price(entry_quote.close),
        growth=growth,
        exit_month="way_out.month_no",
        exit_value=coalesce(payout_value, split_adjusted_value(exit_quote)),
        delisted="way_out.delisted",
        marks=flatten(marks),
    )
    eligible_periods = holding_periods.filter(
        isnotnull("bought_in") & (lookback_start.day < lookback_end.day)
    )
    return with_splits(eligible_periods, split_notices).select(
        "requested_symbol", *outcome_columns
    )


def _delisting_payouts(delistings: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return each ticker's earliest ``delisting_date``, its ``payout`` and the payout month ``paid_in``.

    Notices with a null or negative payout are ignored. Among notices for the same date, the latest is used.
    """
    notice = named_struct(
        day="delisting_date", age=bitwise_not("delisting_id"), price="payout_price"
    )
    day = col("notice.day")
    payout = col("notice.price").cast("double")
    rebalancing_day = calendar.date_of(calendar.next_session(trunc(day, "month")))
    payout_month = month_index(day) + when(day <= rebalancing_day, 0).otherwise(1)
    first_notices = (
        delistings.filter("payout_price >= 0")
        .groupBy("requested_symbol")
        .agg(F.min(notice).alias("notice"))
    )
    return first_notices.select(
        "requested_symbol",
        *alias_columns(delisting_date=day, payout=payout, paid_in=payout_month)
    )


def _traded_months(
    prices: DataFrame, calendar: TradingCalendar, lookback_months: int
) -> DataFrame:
    """Return each month's ``opening`` and ``closing`` quotes, lookback endpoints and ``following`` traded month."""
    month_window = ticker_window("month_no")
    lookback_window = month_window.rangeBetween(-lookback_months, -1)
    month_columns = alias_columns(
        opening=named_struct(day="start_date", close="start_close"),
        closing=named_struct(day="end_date", close="end_close"),
        tradable=col("start_date")
        == calendar.date_of(calendar.next_session("month_start")),
    )
    window_columns = {
        "base": first("opening").over(lookback_window),
        "latest": last("closing").over(lookback_window),
        "following": lead(struct("month_no", "tradable", "opening")).over(month_window),
        "bought_in": F.max(when(col("tradable"), col("month_no"))).over(
            cumulative_window(month_window)
        ),
    }
    endpoints = month_endpoints(prices.filter(calendar.is_open("trade_date")))
    return endpoints.select("requested_symbol", "month_no", *month_columns).withColumns(
        window_columns
    )


def _holding_periods(traded_months: DataFrame, max_inactive_months: int) -> DataFrame:
    """Group each ticker's months into holding periods, each running from one tradable month up to the next."""
    month = col("month_no")
    following = col("following")
    write_off_month = month + (max_inactive_months + 1)
    no_payout = lit(None)
    payout = named_struct(
        month_no="paid_in", quote="closing", delisted=lit(True), payout="payout"
    )
    write_off = named_struct(
        month_no=write_off_month, quote="closing", delisted=lit(True), payout=no_payout
    )
    sale = named_struct(
        month_no=following.month_no,
        quote=following.opening,
        delisted=lit(False),
        payout=no_payout,
    )
    exit_event = (
        when(following.isNull() & (col("paid_in") <= write_off_month), payout)
        .when(following.isNull() | (following.month_no >= write_off_month), write_off)
        .when(following.tradable, sale)
    )
    quote = named_struct(
        closing="closing",
        months_standing=least(following.month_no, write_off_month) - month,
    )
    return traded_months.groupBy("requested_symbol", "bought_in").agg(
        F.min(struct("opening", "base", "latest")).alias("entry"),
        F.min(exit_event).alias("way_out"),
        sort_array(collect_list(quote)).alias("quotes"),
    )
