"""Per-ticker gain, monthly growth and worst week, computed in a single scan of the prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from closebook.defaults import FIRST_HALF, GROWTH_MONTHS
from closebook.functions.columns import alias_columns, named_struct
from closebook.functions.dates import Period
from closebook.functions.prices import compound_monthly_rate, relative_change
from closebook.operators.bars import (
    group_by_ticker_week,
    close_on,
    is_valid_row,
    aggregate_weeks,
)
from closebook.operators.companies import with_company_name
from closebook.operators.weekly import with_weekly_return


def scorecards(
    prices: DataFrame,
    companies: DataFrame,
    period: Period = FIRST_HALF,
    months: int = GROWTH_MONTHS,
) -> DataFrame:
    """Return one row per ticker with its gain, monthly growth and worst week, unrounded."""
    metrics = ticker_metrics(prices, period, months).filter(
        "requested_symbol IS NOT NULL"
    )
    return with_company_name(metrics, companies).selectExpr(
        "requested_symbol",
        "company_name",
        "gain.relative_gain",
        "growth.monthly_cagr",
        "worst_week.week_start AS worst_week_start",
        "worst_week.weekly_return AS worst_week_return",
    )


def ticker_metrics(
    prices: DataFrame, period: Period = FIRST_HALF, months: int = GROWTH_MONTHS
) -> DataFrame:
    """Return one row per ticker with the structs ``gain``, ``growth`` and ``worst_week``.

    Invalid rows are counted in the same pass and reported as ``rejected_rows`` on an extra row with a null ticker.
    """
    week = struct(
        "weekly_return", "week_start", "week_end", "previous_week_close", "week_close"
    )
    aggregates = alias_columns(
        ends=_aggregate_endpoints("first", "last"),
        period_ends=_aggregate_endpoints("period_first", "period_last"),
        worst_week=F.min(when(isnotnull("weekly_return"), week)),
        rejected_rows=F.sum("rejected_rows"),
    )
    gain = relative_change("ends.start_close", "ends.end_close")
    growth = compound_monthly_rate(
        expr("period_ends.end_close / period_ends.start_close"), months
    )
    return (
        with_weekly_return(_weeks_with_rejects(prices, period))
        .groupBy("requested_symbol")
        .agg(*aggregates)
        .select(
            "requested_symbol",
            struct("ends.*", gain.alias("relative_gain")).alias("gain"),
            struct("period_ends.*", growth.alias("monthly_cagr")).alias("growth"),
            "worst_week",
            "rejected_rows",
        )
    )


def _weeks_with_rejects(prices: DataFrame, period: Period) -> DataFrame:
    """Pack weeks with ``<bar>_day`` and ``<bar>_close`` for four endpoint bars, grouping invalid rows under a null key."""
    is_valid = is_valid_row()
    period_day = when(period.holds(), col("trade_date"))
    keys = (
        when(is_valid, col(key)).alias(key)
        for key in ("requested_symbol", "trade_date")
    )
    endpoint_dates = {
        "first": F.min("trade_date"),
        "last": F.max("trade_date"),
        "period_first": F.min(period_day),
        "period_last": F.max(period_day),
    }
    weeks = aggregate_weeks(
        group_by_ticker_week(prices.select(*keys, "close_price")),
        rejected_rows=count_if(isnull("trade_date")),
        **{f"{bar}_day": day for bar, day in endpoint_dates.items()},
    )
    return weeks.withColumns(
        {f"{bar}_close": close_on(f"{bar}_day") for bar in endpoint_dates}
    )


def _aggregate_endpoints(start_prefix: str, end_prefix: str) -> Column:
    """Aggregate weekly rows into a struct of the earliest ``start_prefix`` bar and the latest ``end_prefix`` bar."""
    return named_struct(
        start_date=F.min(f"{start_prefix}_day"),
        start_close=min_by(f"{start_prefix}_close", f"{start_prefix}_day"),
        end_date=F.max(f"{end_prefix}_day"),
        end_close=max_by(f"{end_prefix}_close", f"{end_prefix}_day"),
    )
