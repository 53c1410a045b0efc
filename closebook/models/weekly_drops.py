"""Predict the probability of a weekly price drop from a ticker's volatility in the preceding weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, ln, zeroifnull

from closebook.defaults import REPORT_YEAR
from closebook.distributed.checkpoints import checkpoint
from closebook.functions.columns import alias_columns
from closebook.functions.dates import Period
from closebook.functions.prices import clip_return
from closebook.models.linear import fit_logistic_regression
from closebook.operators.bars import DAYS_PER_WEEK, pack_weeks, ticker_window
from closebook.operators.weekly import with_week_range, with_weekly_return

# Cap on a week's swing, a volatility measure: its absolute return plus the relative range of its closes.
MAX_SWING = 0.25

# Prior added to every trailing mean as one extra week, so it is also the mean for a ticker with no history.
PRIOR_SWING = 0.06

LOOKBACK_WEEKS = (2, 6, 26)


def predict_weekly_drops(
    prices: DataFrame, period: Period = REPORT_YEAR, loss: float = 0.05
) -> DataFrame:
    """Predict the probability of a drop of at least ``loss`` for each ticker and week starting in the period.

    ``dropped`` is the label. The model is trained on weeks that ended before the period, and has no look-ahead.
    """
    features = {
        f"swing_{lookback}": ln(_trailing_mean_swing(lookback))
        for lookback in LOOKBACK_WEEKS
    }
    features["pause"] = ln("weeks_apart")
    weeks = checkpoint(
        with_weekly_return(with_week_range(pack_weeks(prices)))
        .withColumn(
            "swing",
            clip_return(
                expr("abs(weekly_return) + week_high / week_low - 1"), MAX_SWING
            ),
        )
        .select(
            "requested_symbol",
            "week_start",
            *alias_columns(dropped=col("weekly_return") <= -loss, **features),
        )
        .filter("dropped IS NOT NULL")
    )
    training_weeks = weeks.filter(date_add("week_start", DAYS_PER_WEEK) <= period.start)
    probability = fit_logistic_regression(training_weeks, list(features), "dropped")
    return weeks.filter(period.holds("week_start")).select(
        "requested_symbol",
        "week_start",
        "dropped",
        probability.alias("drop_probability"),
    )


def _trailing_mean_swing(lookback_weeks: int) -> Column:
    window = ticker_window("week_start").rowsBetween(-lookback_weeks, -1)
    return (zeroifnull(F.sum("swing").over(window)) + PRIOR_SWING) / (
        count("swing").over(window) + 1
    )
