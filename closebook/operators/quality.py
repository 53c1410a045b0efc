"""Data quality checks and repairs for the stored price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    when,
    zeroifnull,
)

from closebook.functions.columns import alias_columns
from closebook.functions.dates import start_of_week
from closebook.functions.prices import is_valid_close
from closebook.operators.bars import (
    DAYS_PER_WEEK,
    group_by_ticker_week,
    close_on,
    daily_bars,
    pack_weeks,
    ticker_window,
    aggregate_by_weekday,
    filter_valid_prices,
)
from closebook.operators.calendar import TradingCalendar
from closebook.operators.companies import get_listed_tickers, with_vendor_symbol


def audit_prices(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Count each ticker's raw rows by category: missing date, invalid close, distinct bar and duplicate.

    Rows without a ticker are grouped under null. Each week's days are stored as a bitmask.
    """
    valid_close = when(
        isnotnull("trade_date") & is_valid_close("close_price"), col("close_price")
    )
    weeks = group_by_ticker_week(prices.withColumn("usable_close", valid_close)).agg(
        count("*").alias("raw_rows"),
        count("trade_date").alias("dated_rows"),
        count("usable_close").alias("usable_rows"),
        expr("bit_or(IF(usable_close IS NULL, 0, 1 << weekday)) AS bar_mask"),
        aggregate_by_weekday(F.min, "usable_close").alias("lows"),
        aggregate_by_weekday(F.max, "usable_close").alias("highs"),
    )
    calendar_masks = trading_days.groupBy(
        start_of_week("trade_date").alias("week_start")
    ).agg(expr("bit_or(1 << weekday(trade_date)) AS open_mask"))
    conflict_count = sum(
        count_if(get("lows", day) < get("highs", day)) for day in range(DAYS_PER_WEEK)
    )
    return (
        # The calendar has one row per week, so it is small enough to broadcast.
        weeks.join(broadcast(calendar_masks), "week_start", "left")
        .groupBy("requested_symbol")
        .agg(
            expr("sum(raw_rows) AS raw_rows"),
            expr("sum(raw_rows - dated_rows) AS undated_rows"),
            expr("sum(dated_rows - usable_rows) AS bad_close_rows"),
            expr("sum(bit_count(bar_mask)) AS bar_days"),
            expr("sum(usable_rows - bit_count(bar_mask)) AS surplus_rows"),
            conflict_count.alias("conflict_days"),
            expr(
                "sum(bit_count(bar_mask & ~coalesce(open_mask, 0))) AS off_calendar_days"
            ),
        )
    )


def list_coverage(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Classify every listed or priced ticker as ``covered``, ``no_prices`` or ``unlisted``."""
    priced_tickers = (
        group_by_ticker_week(filter_valid_prices(prices))
        .agg(
            expr("bit_count(bit_or(1 << weekday)) AS bar_count"),
            F.max("trade_date").alias("week_end"),
        )
        .groupBy("requested_symbol")
        .agg(
            F.sum("bar_count").alias("bar_count"), F.max("week_end").alias("last_date")
        )
    )
    status = (
        when(isnull("listings"), "unlisted")
        .when(isnull("bar_count"), "no_prices")
        .otherwise("covered")
    )
    return priced_tickers.join(
        get_listed_tickers(companies), "requested_symbol", "full"
    ).select(
        "requested_symbol",
        *alias_columns(status=status, bar_count=zeroifnull("bar_count")),
        "last_date"
    )


def missing_ranges(
    prices: DataFrame, trading_days: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Find ranges of missing trading days between each ticker's first and last bar, with the vendor symbol to request."""
    calendar = TradingCalendar.load(trading_days)
    date_window = ticker_window()
    is_endpoint = (
        lag("trade_date").over(date_window).isNull()
        | lead("trade_date").over(date_window).isNull()
    )
    gaps = (
        daily_bars(prices)
        .withColumn("at_either_end", is_endpoint)
        # A bar on a non-trading day can start or end a history, but it does not split a gap.
        .filter(col("at_either_end") | calendar.is_open("trade_date"))
        .select(
            "requested_symbol",
            (lag(calendar.last_session("trade_date")).over(date_window) + 1).alias(
                "first_missing"
            ),
            (calendar.next_session("trade_date") - 1).alias("last_missing"),
        )
        .filter("first_missing <= last_missing")
    )
    return with_vendor_symbol(gaps, aliases).select(
        "requested_symbol",
        "symbol",
        calendar.date_of("first_missing").alias("gap_start"),
        calendar.date_of("last_missing").alias("gap_end"),
        expr("bigint(last_missing - first_missing + 1) AS missing_days"),
    )


def forward_fill_prices(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill closes to cover every trading day in each ticker's history."""
    calendar = TradingCalendar.load(trading_days)
    fill_until = coalesce(
        date_sub(lead("trade_date").over(ticker_window()), 1), "trade_date"
    )
    return (
        daily_bars(prices)
        .withColumns(
            {
                "first_session": calendar.next_session("trade_date"),
                "last_session": calendar.last_session(fill_until),
            }
        )
        .filter("first_session <= last_session")
        .selectExpr(
            "*",
            "trade_date AS source_date",
            "explode(sequence(first_session, last_session)) AS session",
        )
        .withColumn("trade_date", calendar.date_of("session"))
        .withColumn("carried", expr("source_date < trade_date"))
        .select(
            "requested_symbol", "trade_date", "close_price", "source_date", "carried"
        )
    )


def find_stale_price_runs(prices: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``max(min_bars, 2)`` consecutive bars with an identical close."""
    date_window = ticker_window()
    close = col("close_price")
    window_columns = {
        "bar_no": row_number().over(date_window).cast("bigint"),
        "repeats": close.eqNullSafe(lag(close).over(date_window)),
        "is_repeated": close.eqNullSafe(lead(close).over(date_window)),
    }
    # Keep only the first and last bar of each run, so that lag() on the last bar returns the first.
    run_boundaries = (
        daily_bars(prices).withColumns(window_columns).filter("repeats != is_repeated")
    )
    bar_count = col("bar_no") - lag("bar_no").over(date_window) + 1
    return (
        run_boundaries.withColumns(
            {"run_start": lag("trade_date").over(date_window), "bar_count": bar_count}
        )
        .filter(col("repeats") & (col("bar_count") >= min_bars))
        .selectExpr(
            "requested_symbol",
            "run_start",
            "trade_date AS run_end",
            "bar_count",
            "close_price",
        )
    )


def vendor_differences(vendor_closes: DataFrame, prices: DataFrame) -> DataFrame:
    """Return vendor closes that are missing or different in the stored history, matched on the vendor symbol."""
    stored_weeks = pack_weeks(
        prices.selectExpr("symbol AS requested_symbol", "trade_date", "close_price")
    )
    return (
        vendor_closes.withColumn("week_start", start_of_week("trade_date"))
        .join(
            stored_weeks.withColumnRenamed("requested_symbol", "symbol").hint("merge"),
            ["symbol", "week_start"],
            "left",
        )
        .withColumn("stored_close", close_on("trade_date"))
        .filter("NOT close_price <=> stored_close")
        .selectExpr(
            "symbol",
            "trade_date",
            "IF(stored_close IS NULL, 'missing', 'different') AS finding",
            "close_price AS vendor_close",
            "stored_close",
        )
    )
