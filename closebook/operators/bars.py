"""Deduplicate raw price rows into bars: the highest valid close per ticker and day.

Raw rows can have any number of duplicates, because popular tickers are downloaded repeatedly. Bars are
bounded at one per ticker and calendar day. To avoid skew, rows are always reduced to bars before
anything is grouped or sorted by ticker alone.

Deduplication packs a ticker's week into one row with a close for each weekday. This is a plain hash
aggregate that does most of its work before the shuffle, and it shuffles a fifth as many rows as
grouping by day would.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from closebook.functions.columns import ColumnOrName, as_column, alias_columns
from closebook.functions.dates import Period, start_of_week
from closebook.functions.prices import is_valid_close
from closebook.sources.folders import estimate_input_bytes

DAYS_PER_WEEK = 7

# Target input size per task when partitioning by ticker: about a million bars for Parquet input.
TASK_BYTES = 4_000_000


def ticker_window(order_by: ColumnOrName = "trade_date") -> WindowSpec:
    """Return a window partitioned by ticker, for bars, weeks or months. Never use it on raw rows."""
    return Window.partitionBy("requested_symbol").orderBy(order_by)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def filter_to_period(prices: DataFrame, period: Period) -> DataFrame:
    """Return the rows whose trade date is within the period."""
    return prices.filter(period.holds())


def is_valid_row() -> Column:
    """Return whether a row has a ticker, a date and a valid close. The result is never null."""
    has_required_fields = expr(
        "requested_symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price IS NOT NULL"
    )
    return has_required_fields & is_valid_close("close_price")


def row_status(has_valid_close: Column) -> Column:
    """Return ``ok`` or the first validation failure: ``no_ticker``, ``no_date`` or ``bad_close``."""
    return (
        when(isnull("requested_symbol"), "no_ticker")
        .when(isnull("trade_date"), "no_date")
        .when(has_valid_close, "ok")
        .otherwise("bad_close")
    )


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Return the valid price rows, without deduplicating by ticker and day."""
    return prices.filter(is_valid_row())


def get_rejected_prices(prices: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_prices`` drops, each with its rejection ``reason``."""
    return prices.filter(~is_valid_row()).withColumn("reason", row_status(lit(False)))


def group_by_ticker_week(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group rows by ticker and ``week_start``. Aggregates can use ``weekday`` (Monday is 0)."""
    week_start = start_of_week("trade_date")
    with_week = df.withColumns(
        {"week_start": week_start, "weekday": datediff("trade_date", week_start)}
    )
    return with_week.groupBy("requested_symbol", "week_start", *extra_keys)


def aggregate_by_weekday(
    agg_func: Callable[[Column], Column], value: ColumnOrName
) -> Column:
    """Aggregate ``value`` by weekday into a seven-element array, Monday to Sunday."""
    weekday, value = col("weekday"), as_column(value)
    return array(
        *(
            agg_func(when(weekday == day_index, value))
            for day_index in range(DAYS_PER_WEEK)
        )
    )


def close_on(day: ColumnOrName) -> Column:
    """Look up the close for ``day`` in a packed week."""
    return get("closes", datediff(day, "week_start"))


def aggregate_weeks(weeks: GroupedData, **extra_aggs: Column) -> DataFrame:
    """Aggregate each group into seven ``closes``, its last bar as ``week_end, week_close``, and ``extra_aggs``."""
    packed = weeks.agg(
        *alias_columns(
            closes=aggregate_by_weekday(F.max, "close_price"),
            week_end=F.max("trade_date"),
            **extra_aggs,
        )
    )
    return packed.withColumn("week_close", close_on("week_end"))


def pack_weeks(prices: DataFrame) -> DataFrame:
    """Aggregate valid prices into one row per ticker and week (Monday to Sunday). Days without a bar are null."""
    return aggregate_weeks(group_by_ticker_week(filter_valid_prices(prices)))


def traded_days() -> Column:
    """Return an array of dates aligned with a packed week's ``closes``, null where the close is null."""
    traded_flags = (
        isnotnull(get("closes", weekday)) for weekday in range(DAYS_PER_WEEK)
    )
    return array(
        *(
            when(is_traded, date_add("week_start", weekday))
            for weekday, is_traded in enumerate(traded_flags)
        )
    )


def unpack_weeks(weeks: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode packed weeks into one row per bar, including ``extra_cols`` on each row."""
    return (
        weeks.selectExpr("*", "posexplode_outer(closes) AS (weekday, close_price)")
        .filter("close_price IS NOT NULL")
        .selectExpr(
            "requested_symbol",
            "date_add(week_start, weekday) AS trade_date",
            "close_price",
            *extra_cols,
        )
    )


def repartition_by_ticker(weeks: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition weeks by ticker, scaling the partition count with the size of the input files.

    By default Spark sizes partitions by the compressed size of the packed rows, but the unpacked bars
    take ten times as much memory.
    """
    if not (input_bytes := estimate_input_bytes(weeks)):
        return weeks.repartition("requested_symbol", *extra_keys)
    parallelism = weeks.sparkSession.sparkContext.defaultParallelism
    return weeks.repartition(
        max(math.ceil(input_bytes / TASK_BYTES), parallelism),
        "requested_symbol",
        *extra_keys,
    )


def _repartition_and_sort(weeks: DataFrame) -> DataFrame:
    """Repartition and sort while the rows are still packed, so downstream windows need no further shuffle."""
    return repartition_by_ticker(weeks).sortWithinPartitions(
        "requested_symbol", "week_start"
    )


def daily_bars(prices: DataFrame) -> DataFrame:
    """``requested_symbol, trade_date, close_price``, partitioned by ticker."""
    return unpack_weeks(_repartition_and_sort(pack_weeks(prices)))


def bars_with_symbol(prices: DataFrame) -> DataFrame:
    """Return ``daily_bars`` with the minimum vendor ``symbol`` among the rows that match each bar's close.

    Weeks are packed per vendor symbol first, which avoids aggregating strings over the raw rows.
    """

    def symbol_of_max_close(close: Column) -> Column:
        return F.min(
            when(close.isNotNull(), struct(-close, isnull("symbol"), "symbol"))
        ).symbol

    closes = [get("closes", weekday) for weekday in range(DAYS_PER_WEEK)]
    weeks = (
        aggregate_weeks(group_by_ticker_week(filter_valid_prices(prices), "symbol"))
        .groupBy("requested_symbol", "week_start")
        .agg(
            *alias_columns(
                symbols=array(*map(symbol_of_max_close, closes)),
                closes=array(*map(F.max, closes)),
            )
        )
    )
    bars = unpack_weeks(_repartition_and_sort(weeks), "symbols[weekday] AS symbol")
    return bars.select("symbol", "requested_symbol", "trade_date", "close_price")


def with_previous_bar(bars: DataFrame) -> DataFrame:
    """Add ``previous_date`` and ``previous_close``, regardless of date gaps; null on a ticker's first bar."""
    window = ticker_window()
    return bars.withColumns(
        {
            "previous_date": lag("trade_date").over(window),
            "previous_close": lag("close_price").over(window),
        }
    )


def daily_moves(prices: DataFrame) -> DataFrame:
    """Return each bar with the previous date and close, excluding each ticker's first bar."""
    return with_previous_bar(daily_bars(prices)).filter("previous_close IS NOT NULL")
