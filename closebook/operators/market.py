"""Market-wide metrics and per-ticker metrics relative to the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    expm1,
    expr,
    first,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    ln,
    product,
    regr_intercept,
    regr_slope,
    unix_date,
    var_pop,
    when,
)

from closebook.defaults import BENCHMARK, FIRST_HALF
from closebook.functions.dates import Period
from closebook.operators.bars import (
    DAYS_PER_WEEK,
    daily_moves,
    pack_weeks,
    ticker_window,
    unpack_weeks,
    filter_to_period,
)
from closebook.operators.calendar import TradingCalendar
from closebook.operators.splits import cumulative_split_factor, with_splits
from closebook.operators.weekly import weekly_returns, with_week_range

DAYS_PER_MONTH = 365.25 / 12
INDEX_BASE = 100


def market_breadth(prices: DataFrame, lookback_weeks: int = 52) -> DataFrame:
    """Count each day's advancers, decliners, and new highs and lows over ``lookback_weeks``."""
    close = col("close_price")
    previous_close = col("previous_close")
    return (
        _bars_with_lookback(prices, lookback_weeks)
        .groupBy("trade_date")
        .agg(
            count("*").alias("ticker_count"),
            count_if(close > previous_close).alias("advancers"),
            count_if(close < previous_close).alias("decliners"),
            count_if(close == previous_close).alias("unchanged"),
            count_if(close > col("high")).alias("new_highs"),
            count_if(close < col("low")).alias("new_lows"),
        )
        .withColumn(
            "advance_decline_line",
            _cumulative_over_dates(expr("sum(advancers - decliners)")),
        )
    )


def _bars_with_lookback(prices: DataFrame, lookback_weeks: int) -> DataFrame:
    """Return each bar with its ``previous_close`` and the ``high`` and ``low`` of the preceding lookback.

    The windows slide over packed weeks, not days. A day's lookback covers the earlier days of its own
    week, the full weeks before that, and the rest of the week in which the lookback begins.
    """
    week_window = ticker_window("day_no")
    start_offset = -DAYS_PER_WEEK * lookback_weeks
    full_weeks_window = week_window.rangeBetween(start_offset + 1, -1)
    lookback_columns = {
        "previous_week_close": lag("week_close").over(week_window),
        "earlier_high": F.max("week_high").over(full_weeks_window),
        "earlier_low": F.min("week_low").over(full_weeks_window),
        "oldest_closes": first("closes").over(
            week_window.rangeBetween(start_offset, start_offset)
        ),
    }
    weeks = (
        with_week_range(pack_weeks(prices))
        .withColumn("day_no", unix_date("week_start"))
        .withColumns(lookback_columns)
    )

    weekday = col("weekday")
    prior_closes = [
        get("closes", weekday - offset) for offset in range(1, DAYS_PER_WEEK)
    ]
    partial_weeks = F.slice("closes", 1, weekday), F.slice(
        "oldest_closes", weekday + 1, DAYS_PER_WEEK
    )
    return unpack_weeks(weeks, "closes", "weekday", *lookback_columns).withColumns(
        {
            "previous_close": coalesce(*prior_closes, "previous_week_close"),
            "high": greatest("earlier_high", *map(array_max, partial_weeks)),
            "low": least("earlier_low", *map(array_min, partial_weeks)),
        }
    )


def equal_weight_index(
    prices: DataFrame, split_notices: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Build an index that compounds each trading day's mean split-adjusted return across all tickers."""
    moves = daily_moves(
        prices.filter(TradingCalendar.load(trading_days).is_open("trade_date"))
    )
    adjusted_return = (
        expr("close_price / previous_close")
        * cumulative_split_factor("previous_date", "trade_date")
        - 1
    )
    return (
        with_splits(moves, split_notices)
        .groupBy("trade_date")
        .agg(
            count("*").alias("ticker_count"), avg(adjusted_return).alias("mean_return")
        )
        .withColumn(
            "index_level",
            INDEX_BASE * _cumulative_over_dates(product(1 + col("mean_return"))),
        )
    )


def benchmark_betas(
    prices: DataFrame, benchmark: str = BENCHMARK, min_weeks: int = 26
) -> DataFrame:
    """Compute each ticker's beta and correlation to the benchmark, using only returns between consecutive weeks."""
    returns = weekly_returns(prices, max_weeks_apart=1)
    benchmark_returns = returns.filter(col("requested_symbol") == benchmark)
    return (
        # The benchmark has only one row per week, so it is safe to broadcast.
        returns.join(
            broadcast(
                benchmark_returns.selectExpr(
                    "week_start", "weekly_return AS fund_return"
                )
            ),
            "week_start",
        )
        .groupBy("requested_symbol")
        .agg(
            count("*").alias("week_count"),
            covar_pop("weekly_return", "fund_return").alias("covariance"),
            _variance_unless_constant("fund_return").alias("fund_variance"),
            _variance_unless_constant("weekly_return").alias("own_variance"),
        )
        .filter(col("week_count") >= min_weeks)
        .selectExpr(
            "requested_symbol",
            "week_count",
            "try_divide(covariance, fund_variance) AS beta",
            "try_divide(covariance, sqrt(fund_variance * own_variance)) AS correlation",
        )
    )


def growth_trends(
    prices: DataFrame, period: Period = FIRST_HALF, min_bars: int = 20
) -> DataFrame:
    """Estimate each ticker's monthly growth by least-squares regression of its log closes over the period."""
    growth = when(isnull("level_variance"), 0.0).otherwise(
        expm1(col("slope") * DAYS_PER_MONTH)
    )
    return (
        unpack_weeks(pack_weeks(filter_to_period(prices, period)))
        .withColumns(
            {"day": datediff("trade_date", lit(period.end)), "level": ln("close_price")}
        )
        .groupBy("requested_symbol")
        .agg(
            count("*").alias("bar_count"),
            regr_slope("level", "day").alias("slope"),
            regr_intercept("level", "day").alias("end_level"),
            var_pop("day").alias("day_variance"),
            _variance_unless_constant("level").alias("level_variance"),
        )
        .filter(col("bar_count") >= min_bars)
        .withColumn("monthly_growth", growth)
        .selectExpr(
            "requested_symbol",
            "bar_count",
            "monthly_growth",
            "exp(end_level) AS fitted_end_close",
            "try_divide(slope * slope * day_variance, level_variance) AS r_squared",
        )
    )


def _cumulative_over_dates(aggregate: Column) -> Column:
    """Compute a running aggregate over a table that is already reduced to one row per date."""
    return aggregate.over(Window.orderBy("trade_date"))


def _variance_unless_constant(column: str) -> Column:
    """Return the population variance, or null if the column is constant.

    Compares min and max because rounding can give identical values a tiny nonzero variance.
    """
    return when(F.min(column) < F.max(column), var_pop(column))
