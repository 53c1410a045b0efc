"""Per-ticker technical indicators computed from daily bars."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    arrow_udf,
    col,
    expr,
    get,
    greatest,
    inline_outer,
    lag,
    lit,
    row_number,
    sqrt,
    when,
)

from closebook.functions import vectors
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.prices import to_money, relative_change, check_money_range
from closebook.operators.bars import (
    daily_bars,
    daily_moves,
    ticker_window,
    cumulative_window,
)
from closebook.operators.histories import close_at, day_at, price_histories

SESSIONS_PER_YEAR = 252


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute simple and log returns against the previous bar, regardless of date gaps."""
    return daily_moves(prices).select(
        "requested_symbol",
        "trade_date",
        "previous_date",
        relative_change("previous_close", "close_price").alias("daily_return"),
        expr("ln(close_price / previous_close) AS log_return"),
    )


def rolling_volatility(prices: DataFrame, window_size: int = 21) -> DataFrame:
    """Compute the annualised sample standard deviation of the last ``window_size`` log returns.

    Uses one column per lag, which takes half the time of ``stddev`` over a sliding window.
    """
    window = ticker_window()
    lagged_returns = {
        f"return_{offset}": lag("log_return", offset).over(window)
        for offset in range(window_size)
    }
    values = [col(name) for name in lagged_returns]
    mean = col("mean")
    variance = sum(F.pow(value - mean, 2) for value in values) / (window_size - 1)
    return (
        daily_returns(prices)
        .withColumns(lagged_returns)
        .filter(values[-1].isNotNull())
        .withColumn("mean", sum(values) / window_size)
        .select(
            "requested_symbol",
            "trade_date",
            sqrt(variance * SESSIONS_PER_YEAR).alias("volatility"),
        )
    )


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Return each ticker's maximum drawdown with its peak date, trough date and recovery date, if any."""
    depth = col("fall.depth")
    peak = col("fall.peak")
    trough_index = col("fall.bar")
    dates = {
        "peak_date": day_at(array_position("closes", peak).cast("int") - 1),
        "trough_date": day_at(trough_index),
        "recovery_date": get(
            F.filter("days", lambda _, i: (i > trough_index) & (close_at(i) >= peak)), 0
        ),
    }
    return (
        price_histories(prices)
        .withColumn("fall", _max_drawdown())
        .select(
            "requested_symbol",
            *alias_columns(
                max_drawdown=depth,
                **{name: when(depth < 0, day) for name, day in dates.items()},
            ),
        )
    )


def _max_drawdown() -> Column:
    """Return a history's maximum drawdown as a struct of ``depth``, first trough index ``bar``, and prior ``peak``."""

    def update_drawdown(acc: Column, close: Column) -> Column:
        peak = greatest(acc.peak, close)
        drawdown = named_struct(depth=close / peak - 1, bar=acc.bars, peak=peak)
        max_drawdown = when(drawdown.depth < acc.deepest.depth, drawdown).otherwise(
            acc.deepest
        )
        return named_struct(bars=acc.bars + 1, peak=peak, deepest=max_drawdown)

    zero_int, zero_double = lit(0), lit(0.0)
    initial = named_struct(
        bars=zero_int,
        peak=zero_double,
        deepest=named_struct(depth=zero_double, bar=zero_int, peak=zero_double),
    )
    return aggregate("closes", initial, update_drawdown, lambda acc: acc.deepest)


def average_crossovers(
    prices: DataFrame, short: int = 50, long: int = 200
) -> DataFrame:
    """Return the bars where the ``short``-bar moving average crosses the ``long``-bar moving average.

    Each rolling sum is the difference of two exact running totals, so the cost does not depend on the
    window sizes and rounding never makes equal averages compare as different.
    """
    window = ticker_window()
    short_sum = col("short_sum")
    long_sum = col("long_sum")

    def rolling_sum(window_size: int) -> Column:
        return col("total") - lag("total", window_size, 0).over(window)

    running_total = to_money(
        F.sum(to_money(check_money_range("close_price", "trade_date"))).over(
            cumulative_window(window)
        )
    )
    return (
        daily_bars(prices)
        .withColumns({"total": running_total, "bar_no": row_number().over(window)})
        .withColumns({"short_sum": rolling_sum(short), "long_sum": rolling_sum(long)})
        .filter(col("bar_no") >= long)
        .withColumn("above", short_sum * long > long_sum * short)
        .withColumn("was_above", lag("above").over(window))
        .filter("above != was_above")
        .select(
            "requested_symbol",
            "trade_date",
            when(col("above"), "up").otherwise("down").alias("direction"),
            (short_sum / float(short)).alias("short_average"),
            (long_sum / float(long)).alias("long_average"),
        )
    )


def exponential_averages(
    prices: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute exponential moving averages ``ema_<span>`` for every bar, seeded with the ticker's first close.

    Each value depends on the previous one, which no window function can express, so histories are
    processed in Python with an Arrow UDF.
    """

    def build_ema_column(span: int) -> Column:
        @arrow_udf("array<double>")
        def compute_ema(closes: pa.Array) -> pa.Array:
            return vectors.exponential_moving_average(closes, span)

        return compute_ema("closes")

    ema_cols = {f"ema_{span}": build_ema_column(span) for span in spans}
    return (
        price_histories(prices)
        .withColumns(ema_cols)
        .select("requested_symbol", inline_outer(arrays_zip("days", *ema_cols)))
        .withColumnRenamed("days", "trade_date")
    )
