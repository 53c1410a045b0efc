"""Stock split adjustments. Stored closes are unadjusted, so a split looks like a price drop until adjusted for."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    date_add,
    expr,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from closebook.functions.columns import ColumnOrName, as_column, alias_columns
from closebook.operators.bars import (
    daily_bars,
    pack_weeks,
    ticker_window,
    unpack_weeks,
    with_previous_bar,
)
from closebook.operators.growth import span_endpoints
from closebook.operators.weekly import weeks_with_returns

# A close-to-close ratio at or beyond these thresholds counts as a price jump.
JUMP_DOWN_THRESHOLD = 0.75
JUMP_UP_THRESHOLD = 1.5


def with_splits(df: DataFrame, split_notices: DataFrame) -> DataFrame:
    """Add ``splits``, an array of the ticker's splits sorted by date, or null if it has none.

    Notices are dropped unless both share counts are positive, then deduplicated by ticker and date,
    keeping the highest ``split_id``.
    """
    splits = (
        split_notices.filter("shares_before > 0 AND shares_after > 0")
        .groupBy("requested_symbol", "split_date")
        .agg(
            *alias_columns(
                before=max_by("shares_before", "split_id"),
                after=max_by("shares_after", "split_id"),
            )
        )
        .groupBy("requested_symbol")
        .agg(
            sort_array(collect_list(struct("split_date", "before", "after"))).alias(
                "splits"
            )
        )
    )
    return df.join(splits, "requested_symbol", "left")


def _splits_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Filter ``splits`` to those between ``start_date`` (exclusive) and ``end_date`` (inclusive)."""
    return F.filter(
        "splits",
        lambda split: split.split_date.between(
            date_add(start_date, 1), as_column(end_date)
        ),
    )


def _split_ratio_product(
    splits: Column, ratio_fn: Callable[[Column], Column]
) -> Column:
    identity = lit(1.0)
    return coalesce(
        aggregate(splits, identity, lambda acc, split: acc * ratio_fn(split)), identity
    )


def cumulative_split_factor(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the number of shares held on ``end_date`` per share held on ``start_date``."""
    return _split_ratio_product(
        _splits_between(start_date, end_date), lambda split: split.after / split.before
    )


def is_jump(price_ratio: Column) -> Column:
    """Check whether a close-to-close ratio is at or beyond either jump threshold."""
    return (price_ratio <= JUMP_DOWN_THRESHOLD) | (price_ratio >= JUMP_UP_THRESHOLD)


def adjusted_prices(prices: DataFrame, split_notices: DataFrame) -> DataFrame:
    """Compute each bar's split-adjusted close as of its ticker's last bar."""
    weeks = pack_weeks(prices).withColumn(
        "last_date", F.max("week_end").over(Window.partitionBy("requested_symbol"))
    )
    factor = _split_ratio_product(
        _splits_between("trade_date", "last_date"),
        lambda split: split.before / split.after,
    )
    return (
        unpack_weeks(with_splits(weeks, split_notices), "last_date", "splits")
        .select(
            "requested_symbol",
            "trade_date",
            "close_price",
            factor.alias("split_factor"),
        )
        .selectExpr("*", "close_price * split_factor AS adjusted_close")
    )


def buy_and_hold_endpoints(prices: DataFrame, split_notices: DataFrame) -> DataFrame:
    """Return each ticker's start and end values for one share bought at its unadjusted first close.

    ``end_close`` is the total value of the shares held after splits.
    """
    end_value = col("end_close") * cumulative_split_factor("start_date", "end_date")
    return (
        with_splits(span_endpoints(prices), split_notices)
        .withColumn("end_close", end_value)
        .drop("splits")
    )


def worst_adjusted_weeks(
    prices: DataFrame, split_notices: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` lowest split-adjusted weekly returns with their unadjusted returns."""
    ratio = expr("week_close / previous_week_close")
    return_cols = alias_columns(
        raw_return=ratio - 1,
        adjusted_return=ratio * cumulative_split_factor("previous_week_end", "week_end")
        - 1,
    )
    sort_keys = ["adjusted_return", "requested_symbol", "week_start"]
    return (
        with_splits(weeks_with_returns(prices), split_notices)
        .select("requested_symbol", "week_start", *return_cols)
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*")
    )


def price_jumps(bars: DataFrame, split_notices: DataFrame) -> DataFrame:
    """Return the bars with a price jump, including their ``price_ratio``.

    ``has_notice`` flags a split dated since the previous bar. ``reverted`` flags a next close that is back
    within the jump thresholds of the pre-jump close, and is null if there is no next bar.
    """
    jumps = (
        with_previous_bar(bars)
        .withColumn("next_close", lead("close_price").over(ticker_window()))
        .selectExpr("*", "close_price / previous_close AS price_ratio")
        .filter(is_jump(col("price_ratio")))
    )
    return with_splits(jumps, split_notices).withColumns(
        {
            "has_notice": zeroifnull(
                array_size(_splits_between("previous_date", "trade_date"))
            )
            > 0,
            "reverted": ~is_jump(expr("next_close / previous_close")),
        }
    )


def unexplained_jumps(prices: DataFrame, split_notices: DataFrame) -> DataFrame:
    """Return price jumps with no split notice. A jump that ``reverted`` on the next bar is likely a bad quote."""
    jumps = price_jumps(daily_bars(prices), split_notices).filter("NOT has_notice")
    return jumps.select(
        "requested_symbol", "trade_date", "previous_date", "price_ratio", "reverted"
    )
