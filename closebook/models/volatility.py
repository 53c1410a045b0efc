"""Forecast next month's volatility by regressing on the volatility of preceding months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    last_day,
    lit,
    stddev_samp,
    trunc,
)

from closebook.defaults import REPORT_YEAR
from closebook.distributed.checkpoints import checkpoint
from closebook.functions.columns import alias_columns
from closebook.functions.dates import Period, month_index
from closebook.functions.prices import clip_return
from closebook.models.linear import fit_ridge_regression
from closebook.operators.bars import ticker_window
from closebook.operators.indicators import daily_returns

# Model features: a ticker's mean volatility over each lookback window, in months.
LOOKBACK_MONTHS = {
    "previous_volatility": 1,
    "quarter_volatility": 3,
    "year_volatility": 12,
}


def forecast_volatility(
    prices: DataFrame, period: Period = REPORT_YEAR, min_returns: int = 10
) -> DataFrame:
    """Return predicted and actual volatility per ticker and month in the period, where the prior month's is known.

    Monthly volatility is the sample standard deviation of at least ``min_returns`` clipped daily
    returns. The model is trained on the months that ended before the period.
    """
    features = {
        name: avg("actual_volatility").over(
            ticker_window("month_no").rangeBetween(-months, -1)
        )
        for name, months in LOOKBACK_MONTHS.items()
    }
    monthly_volatility = checkpoint(
        daily_returns(prices)
        .groupBy("requested_symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            *alias_columns(
                return_count=count("*"),
                actual_volatility=stddev_samp(clip_return("daily_return")),
            )
        )
        .filter(col("return_count") >= min_returns)
        .withColumn("month_no", month_index("month_start"))
        .select(
            "requested_symbol",
            "month_start",
            "actual_volatility",
            *alias_columns(**features)
        )
        .filter("previous_volatility IS NOT NULL")
    )
    training = monthly_volatility.filter(last_day("month_start") < period.start)
    forecast = fit_ridge_regression(
        training,
        list(features),
        "actual_volatility",
        fallback=col("quarter_volatility"),
    )
    return monthly_volatility.filter(period.holds("month_start")).select(
        "requested_symbol",
        "month_start",
        "previous_volatility",
        "actual_volatility",
        greatest(forecast, lit(0.0)).alias("predicted_volatility"),
    )
