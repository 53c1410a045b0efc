"""The four report metrics for every portfolio, computed over its own tickers and period.

Each position has a *candidate* struct for each of the three ticker-level metrics, built so that the
one to report sorts first. Candidates are carried through the purchase, so one aggregation yields all four.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_position,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from closebook.defaults import FIRST_HALF, GROWTH_MONTHS
from closebook.functions.columns import named_struct
from closebook.functions.dates import Period, start_of_week
from closebook.functions.prices import compound_monthly_rate, relative_change
from closebook.operators.answers import GAIN, GROWTH, METRICS, PORTFOLIO, WEEKLY_DROP
from closebook.operators.histories import (
    close_at,
    day_at,
    first_bar_on_or_after,
    last_bar_on_or_before,
    week_index_at,
)
from closebook.operators.portfolio import totals
from closebook.operators.portfolio.book import PortfolioBook, to_positions
from closebook.operators.portfolio.summaries import include_missing_portfolios

_TICKER_METRICS = (GAIN, GROWTH, WEEKLY_DROP)


def portfolio_metrics(
    book: PortfolioBook, period: Period = FIRST_HALF, months: int = GROWTH_MONTHS
) -> DataFrame:
    """Return one unrounded row per portfolio and metric.

    Portfolio value is always included; ticker-level metrics without a candidate are omitted.
    """
    members = book.priced_members(book.terms())
    candidates = _with_worst_week(_with_growth(_with_gain(members), period, months))
    aggregated_metrics = (
        book.buy(to_positions(candidates, *_TICKER_METRICS))
        .groupBy("portfolio_id")
        .agg(
            totals.end_value(),
            *(F.min(metric).alias(metric) for metric in _TICKER_METRICS)
        )
    )
    null = lit(None)
    end_value = zeroifnull("end_value").cast("double")
    value_metric = named_struct(
        standing=null, symbol=null, value=end_value, start_date=null, end_date=null
    )
    return (
        include_missing_portfolios(book, aggregated_metrics)
        .withColumn(PORTFOLIO, value_metric)
        .unpivot("portfolio_id", list(METRICS), "metric", "answer")
        .filter("answer IS NOT NULL")
        .select("portfolio_id", "metric", "answer.*")
        .drop("standing")
    )


def _metric_candidate(
    sort_key: Column, value: Column, start_date: Column, end_date: Column
) -> Column:
    return named_struct(
        standing=sort_key,
        symbol="requested_symbol",
        value=value,
        start_date=start_date,
        end_date=end_date,
    )


def _with_gain(members: DataFrame) -> DataFrame:
    gain = relative_change(close_at("first_bar"), close_at("last_bar"))
    return members.withColumn(
        GAIN, _metric_candidate(-gain, gain, day_at("first_bar"), day_at("last_bar"))
    )


def _with_growth(members: DataFrame, period: Period, months: int) -> DataFrame:
    """Add the growth candidate, using only bars within both ``period`` and the portfolio's own period."""
    bar_bounds = {
        "opening": greatest("first_bar", first_bar_on_or_after(lit(period.start))),
        "closing": least("last_bar", last_bar_on_or_before(lit(period.end))),
    }
    growth = compound_monthly_rate(close_at("closing") / close_at("opening"), months)
    candidate = _metric_candidate(-growth, growth, day_at("opening"), day_at("closing"))
    return members.withColumns(bar_bounds).withColumn(
        GROWTH, when(expr("opening <= closing"), candidate)
    )


def _with_worst_week(members: DataFrame) -> DataFrame:
    """Add the candidate for the worst weekly return.

    The period may end midweek, so the final week uses the period's last bar as its close.
    """
    full_week_returns = expr(
        "slice(week_returns, first_week + 2, last_week - first_week - 1)"
    )
    last_week_return = relative_change(
        expr("week_closes[last_week - 1]"), close_at("last_bar")
    )
    returns = when(
        expr("first_week < last_week"),
        array_append(full_week_returns, last_week_return),
    )

    worst_return = array_min("returns")
    worst_week_index = col("first_week") + array_position("returns", worst_return).cast(
        "int"
    )
    week_end = least(get("week_days", worst_week_index), day_at("last_bar"))
    return (
        members.withColumns(
            {
                "first_week": week_index_at("first_bar"),
                "last_week": week_index_at("last_bar"),
            }
        )
        .withColumn("returns", returns)
        .withColumn(
            WEEKLY_DROP,
            when(
                worst_return.isNotNull(),
                _metric_candidate(
                    worst_return, worst_return, start_of_week(week_end), week_end
                ),
            ),
        )
    )
