"""Data quality checks, gap filling and split adjustment for the stored price history."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import quality, splits
from closebook.plans import shared_sql as sql
from closebook.sources import vendor
from closebook.sources.tables import read_table, read_tables

_TICKER_SESSIONS = """ticker_sessions AS (
    SELECT requested_symbol, trade_date,
           row_number() OVER (PARTITION BY requested_symbol ORDER BY trade_date) AS session
    FROM gains JOIN trading_days ON trade_date BETWEEN start_date AND end_date)"""


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and conflicting price rows per ticker."""
    return quality.audit_prices(
        *read_tables(spark, data_dir, "daily_prices", "trading_days")
    )


PRICE_QUALITY_AUDIT_SQL = f"""
WITH days AS (
    SELECT requested_symbol, trade_date, count(*) AS all_rows,
           count(*) FILTER (trade_date IS NOT NULL AND {sql.USABLE_CLOSE}) AS usable_rows,
           count(DISTINCT close_price) FILTER (trade_date IS NOT NULL AND {sql.USABLE_CLOSE}) AS closes
    FROM daily_prices GROUP BY ALL)
SELECT requested_symbol, sum(all_rows)::BIGINT AS raw_rows,
       sum(IF(trade_date IS NULL, all_rows, 0))::BIGINT AS undated_rows,
       sum(IF(trade_date IS NULL, 0, all_rows - usable_rows))::BIGINT AS bad_close_rows,
       count(*) FILTER (closes > 0) AS bar_days, sum(greatest(usable_rows - 1, 0))::BIGINT AS surplus_rows,
       count(*) FILTER (closes > 1) AS conflict_days,
       count(*) FILTER (closes > 0 AND closes_at IS NULL) AS off_calendar_days
FROM days LEFT JOIN trading_days USING (trade_date) GROUP BY ALL"""


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker as covered, missing prices or absent from the company list."""
    return quality.list_coverage(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


LIST_COVERAGE_SQL = f"""
WITH {sql.BARS}, {sql.COMPANY_NAMES}
SELECT requested_symbol,
       CASE WHEN count(listed) = 0 THEN 'unlisted' WHEN count(trade_date) = 0 THEN 'no_prices'
            ELSE 'covered' END AS status,
       count(trade_date) AS bar_count, max(trade_date) AS last_date
FROM bars FULL JOIN (SELECT requested_symbol, true AS listed FROM names) USING (requested_symbol)
GROUP BY requested_symbol"""


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges to backfill for each ticker."""
    return quality.missing_ranges(
        *read_tables(spark, data_dir, "daily_prices", "trading_days", "symbol_aliases")
    )


MISSING_DAY_RANGES_SQL = f"""
WITH {sql.BARS}, {sql.GAINS}, {_TICKER_SESSIONS},
missing AS (
    SELECT *, session - row_number() OVER (PARTITION BY requested_symbol ORDER BY trade_date) AS gap
    FROM ticker_sessions ANTI JOIN bars USING (requested_symbol, trade_date))
SELECT requested_symbol, coalesce(vendor_symbol, requested_symbol) AS symbol,
       min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM missing LEFT JOIN symbol_aliases USING (requested_symbol) GROUP BY requested_symbol, vendor_symbol, gap"""


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each ticker's closes to cover every trading day in its history."""
    return quality.forward_fill_prices(
        *read_tables(spark, data_dir, "daily_prices", "trading_days")
    )


FORWARD_FILLED_CLOSES_SQL = f"""
WITH {sql.BARS}, {sql.GAINS}, {_TICKER_SESSIONS}
SELECT wanted.requested_symbol, wanted.trade_date, close_price, bars.trade_date AS source_date,
       bars.trade_date < wanted.trade_date AS carried
FROM ticker_sessions AS wanted
ASOF JOIN bars ON wanted.requested_symbol = bars.requested_symbol AND wanted.trade_date >= bars.trade_date"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars in which a ticker's close is unchanged."""
    return quality.find_stale_price_runs(read_table(spark, data_dir, "daily_prices"))


STALE_PRICE_RUNS_SQL = f"""
WITH {sql.BARS}, {sql.LAGGED_BARS}
SELECT requested_symbol, min(trade_date) AS run_start, max(trade_date) AS run_end, count(*) AS bar_count, close_price
FROM (SELECT *, bar_no - row_number() OVER (PARTITION BY requested_symbol, close_price ORDER BY trade_date) AS run
      FROM moves)
GROUP BY requested_symbol, close_price, run HAVING count(*) >= 5"""


def reconcile_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's latest closes that are missing from the stored history or differ from it."""
    responses, prices = read_tables(spark, data_dir, "vendor_responses", "daily_prices")
    quotes = vendor.extract_quotes(vendor.parse_responses(responses))
    return quality.vendor_differences(vendor.latest_closes(quotes), prices)


RECONCILE_VENDOR_PRICES_SQL = f"""
WITH {sql.VENDOR_ITEMS},
kept AS (
    SELECT symbol, trade_date, max(close_price) AS stored_close
    FROM daily_prices WHERE {sql.USABLE_CLOSE} GROUP BY ALL)
SELECT symbol, trade_date, IF(stored_close IS NULL, 'missing', 'different') AS finding,
       close_price AS vendor_close, stored_close
FROM vendor_closes LEFT JOIN kept USING (symbol, trade_date) WHERE close_price IS DISTINCT FROM stored_close"""


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted closes on each ticker's latest share basis."""
    return splits.adjusted_prices(
        *read_tables(spark, data_dir, "daily_prices", "stock_splits")
    )


SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH {sql.BARS}, {sql.GAINS}, {sql.SPLITS}
SELECT *, close_price * split_factor AS adjusted_close
FROM (SELECT bars.*, coalesce(product(shares_before / shares_after), 1) AS split_factor
      FROM bars JOIN gains USING (requested_symbol)
      LEFT JOIN splits
      ON bars.requested_symbol = splits.requested_symbol AND split_date > trade_date AND split_date <= end_date
      GROUP BY ALL)"""


def split_adjusted_worst_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 lowest split-adjusted weekly returns."""
    return splits.worst_adjusted_weeks(
        *read_tables(spark, data_dir, "daily_prices", "stock_splits")
    )


SPLIT_ADJUSTED_WORST_WEEKS_SQL = f"""
WITH {sql.BARS}, {sql.WEEKS}, {sql.SPLITS},
compared AS (
    SELECT *, week_close / lag(week_close) OVER in_order AS ratio, lag(week_end) OVER in_order AS previous_end
    FROM weeks WINDOW in_order AS (PARTITION BY requested_symbol ORDER BY week_start) QUALIFY ratio IS NOT NULL),
adjusted AS (
    SELECT compared.requested_symbol, week_start, ratio - 1 AS raw_return,
           any_value(ratio) * coalesce(product(shares_after / shares_before), 1) - 1 AS adjusted_return
    FROM compared LEFT JOIN splits
    ON compared.requested_symbol = splits.requested_symbol AND split_date > previous_end AND split_date <= week_end
    GROUP BY ALL)
SELECT row_number() OVER (ORDER BY adjusted_return, requested_symbol, week_start)::INTEGER AS place, *
FROM adjusted QUALIFY place <= 20"""


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large one-day moves with no matching split and flag those that revert on the next bar."""
    return splits.unexplained_jumps(
        *read_tables(spark, data_dir, "daily_prices", "stock_splits")
    )


UNEXPLAINED_PRICE_JUMPS_SQL = f"""
WITH {sql.BARS}, {sql.LAGGED_BARS}, {sql.SPLITS}
SELECT moves.requested_symbol, trade_date, previous_date, close_price / previous_close AS price_ratio,
       next_close / previous_close > 0.75 AND next_close / previous_close < 1.5 AS reverted
FROM moves ANTI JOIN splits
ON moves.requested_symbol = splits.requested_symbol AND split_date > previous_date AND split_date <= trade_date
WHERE price_ratio <= 0.75 OR price_ratio >= 1.5"""
