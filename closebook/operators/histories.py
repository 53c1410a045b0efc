"""Price histories: each ticker's bars as one row of arrays, with date lookups by binary search.

Each array has at most one entry per calendar day, so rows stay small regardless of table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    collect_list,
    date_sub,
    get,
    sort_array,
    struct,
)

from closebook.distributed.skew import HotKeys
from closebook.functions.arrays import count_at_most, map_with_previous
from closebook.functions.columns import ColumnOrName
from closebook.functions.prices import relative_change
from closebook.operators.bars import (
    close_on,
    pack_weeks,
    repartition_by_ticker,
    traded_days,
)


def price_histories(prices: DataFrame, hot_tickers: HotKeys | None = None) -> DataFrame:
    """Collect each ticker's price history into one row.

    ``days`` and ``closes`` hold its bars in date order. ``week_days`` and ``week_closes`` hold only
    the last bar of each week, and ``week_returns`` holds the week-over-week returns.

    With ``hot_tickers``, there is one row per ticker and ``salt``, already partitioned for the salted join.
    """
    # A week's last bar can be derived from its closes, so recompute it afterwards instead of shuffling it.
    weeks = pack_weeks(prices).drop("week_end", "week_close")
    salt_cols = []
    if hot_tickers:
        weeks = hot_tickers.copied(weeks)
        salt_cols = ["salt"]
    return (
        repartition_by_ticker(weeks, *salt_cols)
        .withColumn("days", traded_days())
        .withColumn("week_end", array_max("days"))
        .withColumn("week_close", close_on("week_end"))
        .groupBy("requested_symbol", *salt_cols)
        .agg(
            sort_array(
                collect_list(struct("week_end", "week_close", "days", "closes"))
            ).alias("weeks")
        )
        .selectExpr(
            "requested_symbol",
            *salt_cols,
            "array_compact(flatten(weeks.days)) AS days",
            "array_compact(flatten(weeks.closes)) AS closes",
            "weeks.week_end AS week_days",
            "weeks.week_close AS week_closes",
        )
        .withColumn("week_returns", map_with_previous("week_closes", relative_change))
    )


def first_bar_on_or_after(day: ColumnOrName) -> Column:
    """Return the index in a history of the first bar on or after ``day``."""
    return count_at_most("days", date_sub(day, 1))


def last_bar_on_or_before(day: ColumnOrName) -> Column:
    """Return the index in a history of the last bar on or before ``day``."""
    return count_at_most("days", day) - 1


def with_period_bar_indexes(df: DataFrame) -> DataFrame:
    """Add the indexes ``first_bar, last_bar`` of ``start_date..end_date``; ``first_bar > last_bar`` if it has no bars."""
    return df.withColumns(
        {
            "first_bar": first_bar_on_or_after("start_date"),
            "last_bar": last_bar_on_or_before("end_date"),
        }
    )


def close_at(bar_index: ColumnOrName) -> Column:
    """Return the close at an index of a history, or null if out of bounds."""
    return get("closes", bar_index)


def day_at(bar_index: ColumnOrName) -> Column:
    """Return the date at an index of a history, or null if out of bounds."""
    return get("days", bar_index)


def week_index_at(bar_index: ColumnOrName) -> Column:
    """Return the index in a history's weekly arrays of the week containing the given bar."""
    return count_at_most("week_days", date_sub(day_at(bar_index), 1))
