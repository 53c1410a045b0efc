"""Approximate summaries across all tickers, using fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    broadcast,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from closebook.functions.arrays import constant_array, count_at_most
from closebook.operators.bars import filter_valid_prices
from closebook.operators.indicators import daily_returns
from closebook.operators.weekly import weekly_returns

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error below one percent.
DISTINCT_SKETCH_BITS = 14


def monthly_return_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute each month's count and approximate percentiles of daily returns (``p01`` to ``p99`` by default)."""
    quantiles = approx_percentile(
        "daily_return",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        daily_returns(prices)
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("return_count"),
            *(
                quantiles[index].alias(f"p{percentile:02d}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def weekly_percentile_ranks(prices: DataFrame, quantile_count: int = 250) -> DataFrame:
    """Compute each weekly return's percentile rank within its week, accurate to about ``1 / quantile_count``.

    The rank is the fraction of returns at or below it, estimated from approximate quantiles to avoid a sort.
    """
    returns = weekly_returns(prices).select(
        "requested_symbol", "week_start", "weekly_return"
    )
    probabilities = constant_array(
        (index / quantile_count for index in range(1, quantile_count + 1)), "double"
    )
    weekly_quantiles = returns.groupBy("week_start").agg(
        approx_percentile("weekly_return", probabilities, QUANTILE_ACCURACY).alias(
            "ladder"
        )
    )
    percentile_rank = count_at_most("ladder", "weekly_return") / quantile_count
    # There is one fixed-length quantile array per week, so the table is small enough to broadcast.
    return returns.join(broadcast(weekly_quantiles), "week_start").select(
        *returns.columns, percentile_rank.alias("standing")
    )


def monthly_activity(prices: DataFrame) -> DataFrame:
    """Return each month's valid row count and a HyperLogLog sketch of its tickers."""
    ticker_sketch = hll_sketch_agg(xxhash64("requested_symbol"), DISTINCT_SKETCH_BITS)
    return (
        filter_valid_prices(prices)
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(count("*").alias("price_rows"), ticker_sketch.alias("tickers"))
    )


def active_tickers(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up ``monthly_activity`` into row counts and distinct ticker estimates per month, per year and overall."""
    labels = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period_label", explode(labels))
        .groupBy("period_label")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_estimate"),
        )
    )
