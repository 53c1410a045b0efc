"""Daily valuation of each portfolio's holdings over its period, and the risk metrics derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from closebook.functions.arrays import map_with_previous
from closebook.functions.columns import alias_columns
from closebook.functions.prices import to_money, to_share_price
from closebook.operators.bars import cumulative_window
from closebook.operators.calendar import TradingCalendar
from closebook.operators.portfolio.book import PortfolioBook

# In a book with long ticker lists, holdings are partitioned in bundles of this size to spread each list across tasks.
BUNDLE_SIZE = 256

# Approximate maximum number of holdings in a block of bundles. Each block is valued by one task.
BLOCK_SIZE = 200_000

# A task that values whole portfolios holds their daily rows three times: partially aggregated, aggregated and sorted.
# Its block is smaller by this factor, so that it still needs less memory than a block of bundles.
WHOLE_BLOCK_DIVISOR = 5

# Spark stores a decimal of up to 18 digits as one long, which takes half the space of the money type in an array.
COMPACT_MONEY = "decimal(18, 4)"
COMPACT_MONEY_LIMIT = 1e14


def daily_values(book: PortfolioBook, trading_days: DataFrame) -> DataFrame:
    """Return daily ``holdings_value`` at the latest in-period closes, excluding cash, and the drawdown ``below_peak``."""
    calendar = TradingCalendar.load(trading_days)
    return _session_values(book, calendar).select(
        "portfolio_id",
        calendar.date_of("session").alias("trade_date"),
        "holdings_value",
        to_money(expr("peak - holdings_value")).alias("below_peak"),
    )


def values_at_risk(
    book: PortfolioBook, trading_days: DataFrame, one_day_in: int = 20
) -> DataFrame:
    """Compute historical daily value at risk and expected shortfall at a tail probability of ``1 / one_day_in``."""
    portfolio_window = Window.partitionBy(*_portfolio_keys(book))
    window_columns = {
        "place": row_number().over(portfolio_window.orderBy("change")),
        "worst_total": F.sum("change").over(
            cumulative_window(portfolio_window.orderBy("change"))
        ),
        "change_count": count("*").over(portfolio_window),
    }
    return (
        _session_values(book, TradingCalendar.load(trading_days))
        .filter("session > first_session")
        .withColumns(window_columns)
        .filter(col("place") == ceil(col("change_count") / one_day_in))
        .select(
            "portfolio_id",
            "change_count",
            to_money(-col("change")).alias("value_at_risk"),
            expr("double(-worst_total) / place AS expected_shortfall"),
        )
    )


def _session_values(book: PortfolioBook, calendar: TradingCalendar) -> DataFrame:
    """Return the ``change``, resulting ``holdings_value`` and running ``peak`` per portfolio and session."""
    running_window = cumulative_window(
        Window.partitionBy(*_portfolio_keys(book)).orderBy("session")
    )
    return (
        _value_changes(book, calendar)
        .withColumn("holdings_value", to_money(F.sum("change").over(running_window)))
        .withColumn("peak", F.max("holdings_value").over(running_window))
    )


def _value_changes(book: PortfolioBook, calendar: TradingCalendar) -> DataFrame:
    """Compute the value ``change`` per portfolio and session. For ``first_session`` it is the full holdings value.

    A ticker's price deltas are shuffled once per block rather than once per holding, and only for the
    days that block needs. The exploded rows per holding and bar are aggregated in the task that produces them.
    One holding per portfolio also zero-fills the sessions between its bars, so that every session has a row.
    """
    period = alias_columns(
        first_session=calendar.next_session("start_date"),
        last_session=calendar.last_session("end_date"),
    )
    block, block_count = _assign_blocks(book)
    fills_gaps = expr("turn = 0 AS fills_gaps")
    holder = struct(
        "portfolio_id",
        "shares",
        "start_close",
        "first_bar",
        "last_bar",
        "first_session",
        "last_session",
        fills_gaps,
    )
    array_columns = "offsets", "short_steps", "long_steps"
    sliced_arrays = {
        name: expr(f"slice({name}, earliest + 1, latest - earliest + 1)")
        for name in array_columns
    }
    price_delta = "coalesce(short_steps[bar - earliest], long_steps[bar - earliest])"
    fill_until = "IF(bar = last_bar, last_session, greatest(changed_in, bar + offsets[bar + 1 - earliest]))"
    block_holdings = (
        book.holdings("first_bar", "last_bar", *period)
        .groupBy("requested_symbol", block.alias("block"))
        .agg(
            *alias_columns(
                holders=collect_list(holder),
                earliest=F.min("first_bar"),
                latest=F.max("last_bar"),
            )
        )
    )
    return (
        book.popular_tickers.join(
            block_holdings,
            _with_price_deltas(book.histories, calendar).hint("merge"),
            spread_by="block",
        )
        .withColumns(sliced_arrays)
        .repartitionById(block_count, "block")
        .selectExpr("block", "earliest", *sliced_arrays, "inline_outer(holders)")
        .withColumn("bar", explode(sequence("first_bar", "last_bar")))
        .withColumn(
            "changed_in",
            expr("IF(bar = first_bar, first_session, bar + offsets[bar - earliest])"),
        )
        .filter("changed_in <= last_session")
        .withColumn("step", expr(f"IF(bar = first_bar, start_close, {price_delta})"))
        .withColumn(
            "session",
            expr(
                f"explode(sequence(changed_in, IF(fills_gaps, {fill_until}, changed_in)))"
            ),
        )
        .groupBy(*_portfolio_keys(book), "first_session", "session")
        .agg(expr("sum(shares * IF(session = changed_in, step, 0)) AS change"))
    )


def _assign_blocks(book: PortfolioBook) -> tuple[Column, int]:
    """Return each holding's block ID and the block count. Portfolios are split only if the book has long lists."""
    block_count = max(
        book.prices.sparkSession.sparkContext.defaultParallelism,
        book.member_bound // BLOCK_SIZE + 1,
    )
    if book.long_lists:
        partition_hash = xxhash64("portfolio_id", floor(col("turn") / BUNDLE_SIZE))
    else:
        partition_hash = xxhash64("portfolio_id")
        block_count *= WHOLE_BLOCK_DIVISOR
    return pmod(partition_hash, block_count).cast("int"), block_count


def _portfolio_keys(book: PortfolioBook) -> list[str]:
    """Return the portfolio grouping keys. Including ``block`` for unsplit portfolios lets Spark skip a shuffle."""
    return ["portfolio_id"] if book.long_lists else ["portfolio_id", "block"]


def _with_price_deltas(histories: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add the first session on or after each bar, and the bar's price delta from the previous bar.

    Sessions are encoded as ``offsets`` from the bar index, which change only at gaps and so compress well.
    Deltas are stored in ``short_steps`` if all the ticker's prices fit ``COMPACT_MONEY``, otherwise in ``long_steps``.
    """
    deltas = map_with_previous(
        "prices", lambda previous, price: to_money(price - previous)
    )
    fits_compact = array_max("closes") < COMPACT_MONEY_LIMIT
    array_columns = {
        "offsets": transform(
            "days", lambda day, bar_index: calendar.next_session(day) - bar_index
        ),
        "short_steps": when(fits_compact, deltas.cast(f"array<{COMPACT_MONEY}>")),
        "long_steps": when(~fits_compact, deltas),
    }
    return histories.withColumn(
        "prices", transform("closes", to_share_price)
    ).withColumns(array_columns)
