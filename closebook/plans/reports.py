"""Queries for the four report metrics, individually and as written reports."""

from pyspark.sql import DataFrame, SparkSession

from closebook.defaults import REPORT_CUTOFF
from closebook.distributed.checkpoints import new_checkpoint_path
from closebook.jobs import reports
from closebook.operators import answers
from closebook.operators.portfolio.book import PortfolioBook
from closebook.operators.scorecards import scorecards
from closebook.operators.splits import adjusted_prices, buy_and_hold_endpoints
from closebook.operators.updates import bars_as_of
from closebook.plans import shared_sql as sql
from closebook.plans.ingest import INGEST_VENDOR_PRICES_SQL, UPSERT_PRICE_TABLE_SQL
from closebook.plans.quality import SPLIT_ADJUSTED_PRICES_SQL
from closebook.sources.tables import read_table, read_tables


def _plain_decimal_sql(number: str, decimals: int = 4) -> str:
    return rf"regexp_replace({number}::VARCHAR::DECIMAL(38, {decimals})::VARCHAR, '(\.\d+?)0+$', '\1')"


def _result_rows_sql(
    metric: str,
    source: str,
    value: str,
    dates: tuple[str, str],
    closes: tuple[str, str],
    details_suffix: str = "",
) -> str:
    start_col, end_col = closes
    return f"""SELECT '{metric}' AS metric, requested_symbol AS symbol, company_name,
       {value}::VARCHAR::DECIMAL(38, 6)::VARCHAR::DOUBLE AS value,
       {dates[0]}::VARCHAR AS start_date, {dates[1]}::VARCHAR AS end_date,
       '{start_col}=' || {_plain_decimal_sql(start_col)} || ' | {end_col}=' || {_plain_decimal_sql(end_col)} || '{details_suffix}' AS details
FROM {source} LEFT JOIN names USING (requested_symbol)"""


_ENDS = ("start_date", "end_date"), ("start_close", "end_close")
_WEEK_ENDS = ("week_start", "week_end"), ("previous_week_close", "week_close")

_BEST_GAIN = f"""{_result_rows_sql("max_relative_gain", "gains", "relative_gain", *_ENDS)}
ORDER BY relative_gain DESC, requested_symbol LIMIT 1"""

_BEST_GROWTH = f"""{_result_rows_sql("max_monthly_cagr_jan_to_jun", "growth", "monthly_cagr", *_ENDS, " | months=6")}
ORDER BY monthly_cagr DESC, requested_symbol LIMIT 1"""

_WORST_WEEK = f"""{_result_rows_sql("max_single_week_drop", "week_returns", "weekly_return", *_WEEK_ENDS)}
ORDER BY weekly_return, requested_symbol, week_start LIMIT 1"""

_PORTFOLIO_VALUE = f"""SELECT 'equal_weight_portfolio_end_value' AS metric, NULL::VARCHAR AS symbol,
       NULL::VARCHAR AS company_name, end_value::DOUBLE AS value,
       NULL::VARCHAR AS start_date, NULL::VARCHAR AS end_date,
       'total_invested=' || {_plain_decimal_sql("total_invested", 2)} || ' | cash_remaining=' || {_plain_decimal_sql("cash_remaining", 2)}
       || ' | total_shares=' || total_shares || ' | extra_share_strategy=maximize_utilization'
       || ' | extra_share_buys=' || extra_share_buys AS details
FROM (SELECT {sql.HOLDING_TOTALS}, {sql.EXTRA_SHARE_BUYS} FROM holdings)"""


def combined_report_sql(bars: str, positions: str = sql.UNIVERSE_POSITIONS) -> str:
    """Build the SQL for the full report from the ``bars`` and ``positions`` CTEs."""
    return f"""
WITH RECURSIVE {bars}, {sql.COMPANY_NAMES}, {sql.GAINS}, {sql.GROWTH}, {sql.WEEKS}, {positions}, {sql.HOLDINGS}
({_BEST_GAIN}) UNION ALL ({_PORTFOLIO_VALUE}) UNION ALL ({_BEST_GROWTH}) UNION ALL ({_WORST_WEEK})"""


def max_relative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a result row for the ticker with the largest relative gain over the full history."""
    return answers.max_relative_gain(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


MAX_RELATIVE_GAIN_SQL = (
    f"WITH {sql.BARS}, {sql.COMPANY_NAMES}, {sql.GAINS} {_BEST_GAIN}"
)


def max_monthly_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a result row for the ticker with the highest compound monthly growth from January to June."""
    return answers.max_monthly_cagr(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


MAX_MONTHLY_CAGR_SQL = (
    f"WITH {sql.BARS}, {sql.COMPANY_NAMES}, {sql.GROWTH} {_BEST_GROWTH}"
)


def max_weekly_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a result row for the largest week-over-week drop across all tickers."""
    return answers.max_weekly_drop(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


MAX_WEEKLY_DROP_SQL = f"WITH {sql.BARS}, {sql.COMPANY_NAMES}, {sql.WEEKS} {_WORST_WEEK}"


def equal_weight_end_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a result row with the end value of the equal-weight portfolio of all tickers."""
    return answers.equal_weight_end_value(read_table(spark, data_dir, "daily_prices"))


EQUAL_WEIGHT_END_VALUE_SQL = f"""
WITH RECURSIVE {sql.BARS}, {sql.GAINS}, {sql.UNIVERSE_POSITIONS}, {sql.HOLDINGS}
{_PORTFOLIO_VALUE}"""


def combined_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four metrics over the stored history, write them to one CSV file and read it back."""
    prices, companies = read_tables(spark, data_dir, "daily_prices", "companies")
    return reports.write_report(
        prices, companies, new_checkpoint_path(spark, "report")
    ).results


COMBINED_RESULTS_SQL = combined_report_sql(sql.BARS)


def report_from_vendor_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw vendor responses into a price file and compute all four metrics for the listed companies."""
    companies, responses, aliases = read_tables(
        spark, data_dir, "companies", "vendor_responses", "symbol_aliases"
    )
    report = reports.report_from_vendor_responses(
        companies, responses, new_checkpoint_path(spark, "report"), aliases=aliases
    )
    return report.results


REPORT_FROM_VENDOR_RESPONSES_SQL = combined_report_sql(
    f"bars AS ({INGEST_VENDOR_PRICES_SQL})"
)


def split_adjusted_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four metrics adjusted for recorded splits. An unrecorded split still appears as a price drop.

    Gain, growth and weekly drop use closes adjusted to the latest share basis. The portfolio buys whole
    shares at the unadjusted first closes, and later splits adjust its share counts. ``unexplained_price_jumps``
    lists the moves that may be unrecorded splits.
    """
    prices, splits, companies = read_tables(
        spark, data_dir, "daily_prices", "stock_splits", "companies"
    )
    adjusted = (
        adjusted_prices(prices, splits)
        .drop("close_price")
        .withColumnRenamed("adjusted_close", "close_price")
    )
    endpoints = buy_and_hold_endpoints(prices, splits)
    return reports.write_report(
        adjusted, companies, new_checkpoint_path(spark, "report"), share_ends=endpoints
    ).results


_HELD_SHARE_POSITIONS = f"""positions AS (
    WITH {sql.BARS}, {sql.SPLITS},
    ends AS (SELECT requested_symbol, {sql.FIRST_AND_LAST} FROM bars GROUP BY ALL),
    gains AS (
        SELECT ends.requested_symbol, start_close,
               max(end_close) * coalesce(product(shares_after / shares_before ORDER BY split_date), 1) AS end_close
        FROM ends LEFT JOIN splits
        ON ends.requested_symbol = splits.requested_symbol AND split_date > start_date AND split_date <= end_date
        GROUP BY ALL),
    {sql.UNIVERSE_POSITIONS.replace("positions", "held", 1)}
    SELECT * FROM held)"""

SPLIT_ADJUSTED_RESULTS_SQL = combined_report_sql(
    f"bars AS (SELECT requested_symbol, trade_date, adjusted_close AS close_price FROM ({SPLIT_ADJUSTED_PRICES_SQL}))",
    _HELD_SHARE_POSITIONS,
)


def results_as_of_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four metrics as of year end, excluding later bars and corrections."""
    prices, updates, companies = read_tables(
        spark, data_dir, "daily_prices", "price_updates", "companies"
    )
    bars = bars_as_of(prices, updates, REPORT_CUTOFF)
    return reports.write_report(
        bars, companies, new_checkpoint_path(spark, "report")
    ).results


RESULTS_AS_OF_YEAR_END_SQL = combined_report_sql(f"""known AS (
    SELECT * FROM price_updates WHERE published_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
bars AS (
    WITH price_updates AS (SELECT * FROM known)
    SELECT * FROM ({UPSERT_PRICE_TABLE_SQL}) WHERE trade_date <= DATE '2025-12-31')""")


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each ticker's gain to CSV as a result row and read the rows back."""
    prices, companies = read_tables(spark, data_dir, "daily_prices", "companies")
    return reports.write_gain_results(
        prices, companies, new_checkpoint_path(spark, "report")
    )


WRITE_RESULTS_SQL = f"""
WITH {sql.BARS}, {sql.COMPANY_NAMES}, {sql.GAINS}
{_result_rows_sql("relative_gain", "gains", "relative_gain", *_ENDS)}"""


def ticker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticker with its gain, January-to-June growth and worst week."""
    return scorecards(*read_tables(spark, data_dir, "daily_prices", "companies"))


TICKER_SCORECARD_SQL = f"""
WITH {sql.BARS}, {sql.COMPANY_NAMES}, {sql.GAINS}, {sql.GROWTH}, {sql.WEEKS},
worst AS (
    SELECT * FROM week_returns
    QUALIFY row_number() OVER (PARTITION BY requested_symbol ORDER BY weekly_return, week_start) = 1)
SELECT requested_symbol, company_name, relative_gain, monthly_cagr,
       week_start AS worst_week_start, weekly_return AS worst_week_return
FROM gains LEFT JOIN names USING (requested_symbol) LEFT JOIN growth USING (requested_symbol)
LEFT JOIN worst USING (requested_symbol)"""


def portfolio_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four metrics for each portfolio, write them to one table and read it back."""
    return reports.write_portfolio_reports(
        PortfolioBook.open(spark, data_dir), new_checkpoint_path(spark, "report")
    )


PORTFOLIO_REPORTS_SQL = f"""
WITH RECURSIVE {sql.portfolio_holdings()},
weeks AS (
    SELECT portfolio_id, requested_symbol, date_trunc('week', trade_date)::DATE AS week_start, {sql.FIRST_AND_LAST}
    FROM member_bars GROUP BY ALL),
candidates AS (
    SELECT portfolio_id, 'max_relative_gain' AS metric, requested_symbol AS symbol,
           (end_close - start_close) / start_close AS value, start_date, end_date
    FROM (SELECT portfolio_id, requested_symbol, {sql.FIRST_AND_LAST} FROM member_bars GROUP BY ALL)
    UNION ALL
    SELECT portfolio_id, 'max_monthly_cagr_jan_to_jun', requested_symbol,
           pow(end_close / start_close, 1 / 6) - 1, start_date, end_date
    FROM (SELECT portfolio_id, requested_symbol, {sql.FIRST_AND_LAST} FROM member_bars
          WHERE {sql.IN_FIRST_HALF} GROUP BY ALL)
    UNION ALL
    SELECT portfolio_id, 'max_single_week_drop', requested_symbol,
           (end_close - previous) / previous, week_start, end_date
    FROM (SELECT *, lag(end_close) OVER (PARTITION BY portfolio_id, requested_symbol ORDER BY week_start) AS previous
          FROM weeks)
    WHERE previous IS NOT NULL)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY portfolio_id, metric
    ORDER BY IF(metric = 'max_single_week_drop', value, -value), symbol, start_date) = 1
UNION ALL
SELECT portfolio_id, 'equal_weight_portfolio_end_value', NULL, coalesce(sum(shares * end_close), 0)::DOUBLE, NULL, NULL
FROM portfolios LEFT JOIN holdings USING (portfolio_id) GROUP BY portfolio_id"""
