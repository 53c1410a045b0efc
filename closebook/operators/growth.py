"""Gain and compound growth between a ticker's first and last close.

A span's endpoints are computed in a single aggregation over the raw rows, so each task shuffles only
one row per ticker and span.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    first,
    format_string,
    lit,
    negative,
    struct,
    trunc,
    when,
    year,
)

from closebook.defaults import FIRST_HALF, GROWTH_MONTHS, REPORT_YEAR, SECOND_HALF
from closebook.distributed.checkpoints import checkpoint_counted
from closebook.distributed.ordering import with_row_number, top_n_per_group
from closebook.functions.columns import alias_columns
from closebook.functions.dates import Period, month_index
from closebook.functions.prices import compound_monthly_rate, relative_change
from closebook.operators.bars import (
    ticker_window,
    filter_valid_prices,
    filter_to_period,
)
from closebook.operators.companies import resolve_current_symbols, with_company_name

DECILES = 10


def span_endpoints(prices: DataFrame, **span_keys: Column) -> DataFrame:
    """Return ``start_date, start_close, end_date, end_close``, grouped by ticker and ``span_keys``."""
    # Duplicates for a day resolve to the highest close, so negate the close when taking the minimum.
    first_bar = F.min(
        struct("trade_date", negative("close_price").alias("negated_close"))
    )
    last_bar = F.max(struct("trade_date", "close_price"))
    return (
        filter_valid_prices(prices)
        .groupBy("requested_symbol", *alias_columns(**span_keys))
        .agg(first_bar.alias("first_bar"), last_bar.alias("last_bar"))
        .selectExpr(
            "requested_symbol",
            *span_keys,
            "first_bar.trade_date AS start_date",
            "-first_bar.negated_close AS start_close",
            "last_bar.trade_date AS end_date",
            "last_bar.close_price AS end_close",
        )
    )


def month_endpoints(prices: DataFrame) -> DataFrame:
    """Return ``span_endpoints`` for every calendar month, labelled ``month_start`` and ``month_no``."""
    months = span_endpoints(prices, month_start=trunc("trade_date", "month"))
    return months.withColumn("month_no", month_index("month_start"))


def with_relative_gain(endpoints: DataFrame) -> DataFrame:
    return endpoints.withColumn(
        "relative_gain", relative_change("start_close", "end_close")
    )


def with_monthly_cagr(endpoints: DataFrame, months: int) -> DataFrame:
    """Add ``monthly_cagr``. The exponent is ``1 / months`` even if the endpoints span fewer months."""
    return endpoints.withColumn(
        "monthly_cagr", compound_monthly_rate(expr("end_close / start_close"), months)
    )


def first_last_closes(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each ticker's first and last bar, with its company name."""
    return with_company_name(span_endpoints(prices), companies).select(
        "requested_symbol",
        "company_name",
        "start_date",
        "start_close",
        "end_date",
        "end_close",
    )


def relative_gains(prices: DataFrame) -> DataFrame:
    """Return each ticker's endpoints and the ``relative_gain`` between them."""
    return with_relative_gain(span_endpoints(prices))


def ranked_gains(prices: DataFrame) -> DataFrame:
    """Rank all tickers by descending gain as ``gain_rank``, breaking ties by ticker."""
    gains = relative_gains(prices).drop("start_date", "end_date")
    return with_row_number(
        gains, [], [desc("relative_gain"), "requested_symbol"], "gain_rank"
    )


def gains_across_renames(prices: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute each company's gain across all its symbols, keyed by the current one. Circular renames are ignored."""
    endpoint_bars = span_endpoints(prices).selectExpr(
        "requested_symbol",
        "stack(2, start_date, start_close, end_date, end_close) AS (trade_date, close_price)",
    )
    joined = endpoint_bars.join(
        resolve_current_symbols(aliases), "requested_symbol", "left"
    )
    gains = relative_gains(
        joined.withColumn(
            "requested_symbol", coalesce("current_symbol", "requested_symbol")
        )
    )
    return gains.withColumnRenamed("requested_symbol", "current_symbol")


def monthly_cagrs(
    prices: DataFrame, period: Period = FIRST_HALF, months: int = GROWTH_MONTHS
) -> DataFrame:
    """Return each ticker's endpoints within the period and the compound monthly growth between them."""
    return with_monthly_cagr(span_endpoints(filter_to_period(prices, period)), months)


def rolling_monthly_cagrs(prices: DataFrame, months: int = GROWTH_MONTHS) -> DataFrame:
    """Compute compound monthly growth over the trailing ``months`` calendar months, for each month a ticker traded."""
    window = ticker_window("month_no").rangeBetween(1 - months, 0)
    endpoints = month_endpoints(prices).withColumns(
        {name: first(name).over(window) for name in ("start_date", "start_close")}
    )
    return with_monthly_cagr(endpoints, months).select(
        "requested_symbol", "month_start", "start_date", "end_date", "monthly_cagr"
    )


def monthly_return_grid(prices: DataFrame) -> DataFrame:
    """Pivot month-over-month returns into columns ``m01`` to ``m12``, with one row per ticker and year."""
    previous_close = first("end_close").over(
        ticker_window("month_no").rangeBetween(-1, -1)
    )
    return (
        month_endpoints(prices)
        .withColumns(
            {
                "monthly_return": relative_change(previous_close, "end_close"),
                "trade_year": year("month_start"),
                "label": format_string("m%02d", F.month("month_start")),
            }
        )
        .groupBy("requested_symbol", "trade_year")
        .pivot("label", [f"m{month:02d}" for month in range(1, 13)])
        .max("monthly_return")
    )


def quarterly_leaders(
    prices: DataFrame, companies: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top ``places`` tickers by gain within each calendar quarter."""
    gains = with_relative_gain(
        span_endpoints(prices, quarter_start=trunc("trade_date", "quarter"))
    )
    leaders = top_n_per_group(
        gains, ["quarter_start"], [desc("relative_gain"), "requested_symbol"], places
    )
    return with_company_name(leaders, companies).select(
        "quarter_start", "place", "requested_symbol", "company_name", "relative_gain"
    )


def trailing_returns(
    prices: DataFrame,
    as_of: date = REPORT_YEAR.end,
    horizons: Sequence[int] = (1, 3, 6, 12),
) -> DataFrame:
    """Compute the return up to ``as_of`` for each of ``horizons``, from the latest close that many months earlier.

    If ``as_of`` is a month end, the lookback dates are also month ends.
    """
    day = col("trade_date")
    bar = struct("trade_date", "close_price")
    day_after = lit(as_of + timedelta(days=1))
    last_date = F.max(day)
    last_close = F.max(bar).close_price

    def trailing_return(months: int) -> Column:
        base_bar = F.max(when(day < add_months(day_after, -months), bar))
        return relative_change(base_bar.close_price, last_close).alias(
            f"return_{months}m"
        )

    return (
        filter_valid_prices(prices)
        .filter(day <= as_of)
        .groupBy("requested_symbol")
        .agg(
            *alias_columns(last_date=last_date, last_close=last_close),
            *map(trailing_return, horizons),
        )
    )


def momentum_deciles(
    prices: DataFrame,
    earlier: Period = FIRST_HALF,
    later: Period = SECOND_HALF,
    months: int = GROWTH_MONTHS,
) -> DataFrame:
    """Summarise ticker gains in the later period by decile of growth in the earlier period.

    A decile holds a tenth of all tickers, so its exact median is also computed with distributed row numbering.
    """
    ratios, ticker_count = checkpoint_counted(_close_ratios(prices, earlier, later))
    ranked = with_row_number(ratios, [], ["earlier_ratio", "requested_symbol"], "rank")
    with_decile = ranked.withColumn(
        "decile", (DECILES * (col("rank") - 1) / ticker_count).cast("int") + 1
    )

    decile = col("decile")
    later_gain = col("later_ratio") - 1
    decile_size = ceil(decile * float(ticker_count) / DECILES) - ceil(
        (decile - 1) * float(ticker_count) / DECILES
    )
    is_median_row = F.abs(2 * col("place") - decile_size - 1) <= 1
    return (
        with_row_number(
            with_decile, ["decile"], ["later_ratio", "requested_symbol"], "place"
        )
        .groupBy("decile")
        .agg(
            count("*").alias("ticker_count"),
            avg(compound_monthly_rate("earlier_ratio", months)).alias(
                "mean_monthly_cagr"
            ),
            avg(later_gain).alias("mean_later_gain"),
            avg(when(is_median_row, later_gain)).alias("median_later_gain"),
        )
    )


def _close_ratios(prices: DataFrame, earlier: Period, later: Period) -> DataFrame:
    """Return the ratio of last to first close in each of two disjoint periods, for tickers that traded in both."""
    endpoints = span_endpoints(
        prices.filter(earlier.holds() | later.holds()), is_earlier=earlier.holds()
    )
    ratio = expr("end_close / start_close")
    is_earlier = col("is_earlier")
    ratios = alias_columns(
        earlier_ratio=F.max(when(is_earlier, ratio)),
        later_ratio=F.max(when(~is_earlier, ratio)),
    )
    return endpoints.groupBy("requested_symbol").agg(*ratios).dropna()
