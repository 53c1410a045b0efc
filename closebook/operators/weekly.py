"""Weekly closes and returns. Weeks run from Monday to Sunday and take the close of their last bar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    max_by,
    min_by,
)

from closebook.distributed.ordering import top_n_per_group
from closebook.functions.prices import relative_change
from closebook.operators.bars import (
    DAYS_PER_WEEK,
    pack_weeks,
    ticker_window,
    cumulative_window,
)
from closebook.operators.companies import with_company_name


def with_week_range(weeks: DataFrame) -> DataFrame:
    """Add ``week_high, week_low, bar_count`` to packed weeks."""
    return weeks.selectExpr(
        "*",
        "array_max(closes) AS week_high",
        "array_min(closes) AS week_low",
        "bigint(size(array_compact(closes))) AS bar_count",
    )


def with_weekly_return(weeks: DataFrame) -> DataFrame:
    """Add the return and lag columns relative to the ticker's previous week with bars; null in its first week."""
    week_window = ticker_window("week_start")
    days_apart = datediff("week_start", lag("week_start").over(week_window))
    return weeks.withColumns(
        {
            "previous_week_end": lag("week_end").over(week_window),
            "previous_week_close": lag("week_close").over(week_window),
            "weeks_apart": (days_apart / DAYS_PER_WEEK).cast("int"),
        }
    ).withColumn("weekly_return", relative_change("previous_week_close", "week_close"))


def weeks_with_returns(prices: DataFrame) -> DataFrame:
    """Return packed weeks with their return and lag columns, excluding each ticker's first week."""
    return with_weekly_return(pack_weeks(prices)).filter(
        "previous_week_close IS NOT NULL"
    )


def weekly_closes(prices: DataFrame) -> DataFrame:
    """Return the last close and the bar count for each ticker and week."""
    weeks = with_week_range(pack_weeks(prices))
    return weeks.select(
        "requested_symbol", "week_start", "week_end", "week_close", "bar_count"
    )


def weekly_returns(prices: DataFrame, max_weeks_apart: int | None = None) -> DataFrame:
    """Compute week-over-week returns, spanning gaps of any length unless ``max_weeks_apart`` is given."""
    returns = weeks_with_returns(prices).select(
        "requested_symbol",
        "week_start",
        "week_end",
        "previous_week_close",
        "week_close",
        "weekly_return",
        "weeks_apart",
    )
    return (
        returns
        if max_weeks_apart is None
        else returns.filter(col("weeks_apart") <= max_weeks_apart)
    )


def weekly_losers(prices: DataFrame, companies: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each week's ``top_n`` lowest returns among tickers that also traded the previous week."""
    returns = weekly_returns(prices, max_weeks_apart=1)
    losers = top_n_per_group(
        returns, ["week_start"], ["weekly_return", "requested_symbol"], top_n
    )
    return with_company_name(losers, companies).select(
        "week_start", "place", "requested_symbol", "company_name", "weekly_return"
    )


def longest_losing_streaks(prices: DataFrame) -> DataFrame:
    """Return each ticker's longest streak of negative weekly returns, breaking ties by earliest start."""
    is_loss = col("weekly_return") < 0
    ratio = max_by("week_close", "week_start") / min_by(
        "previous_week_close", "week_start"
    )
    streaks = (
        weeks_with_returns(prices)
        .withColumn(
            "streak_no",
            count_if(~is_loss).over(cumulative_window(ticker_window("week_start"))),
        )
        .filter(is_loss)
        .groupBy("requested_symbol", "streak_no")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").alias("week_count"),
            (ratio - 1).alias("streak_return"),
        )
    )
    longest_streaks = top_n_per_group(
        streaks, ["requested_symbol"], [desc("week_count"), "first_week"], 1
    )
    return longest_streaks.drop("streak_no", "place")
