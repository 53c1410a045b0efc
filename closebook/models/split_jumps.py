"""Distinguish stock splits from crashes and bad quotes using prices alone, to detect splits that have no notice."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    exp,
    expr,
    lag,
    least,
    lit,
    ln,
    rint,
    sqrt,
    when,
)

from closebook.defaults import REPORT_YEAR
from closebook.distributed.checkpoints import checkpoint
from closebook.functions.columns import alias_columns
from closebook.models.linear import fit_logistic_regression
from closebook.operators.bars import DAYS_PER_WEEK, daily_bars, ticker_window
from closebook.operators.splits import is_jump, price_jumps

# Cap on the absolute log return; larger moves are clipped to this value.
MAX_LOG_MOVE = 5

# Split ratios below this threshold may be multiples of 0.5, such as 3-for-2.
HALF_STEPS_BELOW = 3


def classify_jumps(
    prices: DataFrame, notices: DataFrame, since: date = REPORT_YEAR.start
) -> DataFrame:
    """Predict the split probability of each jump from ``since`` on, training on earlier jumps labelled by notices."""
    bars = daily_bars(prices).withColumn(
        "close_before_previous", lag("close_price", 2).over(ticker_window())
    )
    output_columns = ["requested_symbol", "trade_date", "price_ratio", "has_notice"]
    features = _build_features()
    jumps = checkpoint(
        price_jumps(bars, notices).select(*output_columns, *alias_columns(**features))
    )
    is_training = col("trade_date") < since
    probability = fit_logistic_regression(
        jumps.filter(is_training), list(features), "has_notice"
    )
    return jumps.filter(~is_training).select(
        *output_columns, probability.alias("split_probability")
    )


def _build_features() -> dict[str, Column]:
    """Build the classifier's features. A split scales the price permanently by a round ratio; a crash by any ratio.

    A bad quote reverts on the next bar, producing a second jump that is also not a split.
    """

    def is_within_threshold(ratio: str) -> Column:
        return is_jump(expr(ratio)).eqNullSafe(False).cast("double")

    abs_log_return = least(
        F.abs(ln("close_price") - ln("previous_close")), lit(MAX_LOG_MOVE)
    )
    step = when(abs_log_return < math.log(HALF_STEPS_BELOW), 0.5).otherwise(1.0)
    nearest_split_ratio = rint(exp(abs_log_return) / step) * step
    return {
        "size": abs_log_return,
        "is_rise": (col("price_ratio") > 1).cast("double"),
        "oddness": sqrt(F.abs(abs_log_return - ln(nearest_split_ratio))),
        "is_undone": is_within_threshold("next_close / previous_close"),
        "undoes_previous": is_within_threshold("close_price / close_before_previous"),
        "pause": ln(ceil(datediff("trade_date", "previous_date") / DAYS_PER_WEEK)),
    }
