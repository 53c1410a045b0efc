"""Gains and returns per ticker, by period, month, week and day."""

from pyspark.sql import DataFrame, SparkSession

from closebook.defaults import FIRST_HALF
from closebook.operators import bars, companies, growth, indicators, weekly
from closebook.plans import shared_sql as sql
from closebook.plans.ingest import RESOLVE_ALIAS_CHAINS_SQL
from closebook.sources.tables import read_table, read_tables

_MONTHS = f"""months AS (
    SELECT requested_symbol, date_trunc('month', trade_date)::DATE AS month_start, {sql.FIRST_AND_LAST}
    FROM bars GROUP BY ALL)"""


def period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price rows from January to June, unchanged."""
    return bars.filter_to_period(
        read_table(spark, data_dir, "daily_prices"), FIRST_HALF
    )


PERIOD_FILTER_SQL = f"SELECT * FROM daily_prices WHERE {sql.IN_FIRST_HALF}"


def attach_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the company name onto each bar."""
    return companies.bars_with_company_name(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


ATTACH_COMPANY_SQL = f"WITH {sql.BARS}, {sql.COMPANY_NAMES} SELECT * FROM bars LEFT JOIN names USING (requested_symbol)"


def first_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first and last trade date and close."""
    return growth.first_last_closes(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


FIRST_LAST_CLOSE_SQL = f"""
WITH {sql.BARS}, {sql.COMPANY_NAMES}, {sql.GAINS}
SELECT requested_symbol, company_name, start_date, start_close, end_date, end_close
FROM gains LEFT JOIN names USING (requested_symbol)"""


def relative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by relative gain over the full history."""
    return growth.ranked_gains(read_table(spark, data_dir, "daily_prices"))


RELATIVE_GAIN_SQL = f"""
WITH {sql.BARS}, {sql.GAINS}
SELECT requested_symbol, start_close, end_close, relative_gain,
       row_number() OVER (ORDER BY relative_gain DESC, requested_symbol) AS gain_rank
FROM gains"""


def gains_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's gain over its full history, combining bars across symbol changes."""
    return growth.gains_across_renames(
        *read_tables(spark, data_dir, "daily_prices", "symbol_aliases")
    )


GAINS_ACROSS_RENAMES_SQL = f"""
WITH bars AS (
    SELECT coalesce(current_symbol, requested_symbol) AS requested_symbol, trade_date, max(close_price) AS close_price
    FROM (WITH {sql.BARS} SELECT * FROM bars) LEFT JOIN ({RESOLVE_ALIAS_CHAINS_SQL}) USING (requested_symbol)
    GROUP BY ALL),
{sql.GAINS}
SELECT requested_symbol AS current_symbol, * EXCLUDE (requested_symbol) FROM gains"""


def monthly_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's compound monthly growth rate from January to June."""
    return growth.monthly_cagrs(read_table(spark, data_dir, "daily_prices"))


MONTHLY_CAGR_SQL = f"WITH {sql.BARS}, {sql.GROWTH} SELECT * FROM growth"


def rolling_monthly_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing six-month compound monthly growth rate at each month end."""
    return growth.rolling_monthly_cagrs(read_table(spark, data_dir, "daily_prices"))


ROLLING_MONTHLY_CAGR_SQL = f"""
WITH {sql.BARS}, {_MONTHS}
SELECT requested_symbol, this.month_start, min(span.start_date) AS start_date, this.end_date,
       pow(any_value(this.end_close) / arg_min(span.start_close, span.start_date), 1 / 6) - 1 AS monthly_cagr
FROM months AS this JOIN months AS span USING (requested_symbol)
WHERE span.month_start BETWEEN this.month_start - INTERVAL 5 MONTH AND this.month_start
GROUP BY ALL"""


def monthly_return_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly returns into one row per ticker and year, with one column per month."""
    return growth.monthly_return_grid(read_table(spark, data_dir, "daily_prices"))


MONTHLY_RETURN_GRID_SQL = f"""
WITH {sql.BARS}, {_MONTHS},
changes AS (
    SELECT this.requested_symbol, this.month_start, (this.end_close - earlier.end_close) / earlier.end_close AS change
    FROM months AS this LEFT JOIN months AS earlier
    ON this.requested_symbol = earlier.requested_symbol AND this.month_start = earlier.month_start + INTERVAL 1 MONTH)
SELECT requested_symbol, year(month_start)::INTEGER AS trade_year,
       {", ".join(f"max(change) FILTER (month(month_start) = {month}) AS m{month:02d}" for month in range(1, 13))}
FROM changes GROUP BY ALL"""


def quarterly_gain_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers for each calendar quarter."""
    return growth.quarterly_leaders(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


QUARTERLY_GAIN_LEADERS_SQL = f"""
WITH {sql.BARS}, {sql.COMPANY_NAMES},
quarters AS (
    SELECT *, (end_close - start_close) / start_close AS relative_gain
    FROM (SELECT requested_symbol, date_trunc('quarter', trade_date)::DATE AS quarter_start, {sql.FIRST_AND_LAST}
          FROM bars GROUP BY ALL))
SELECT quarter_start,
       row_number() OVER (PARTITION BY quarter_start ORDER BY relative_gain DESC, requested_symbol)::INTEGER AS place,
       requested_symbol, company_name, relative_gain
FROM quarters LEFT JOIN names USING (requested_symbol) QUALIFY place <= 10"""


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing 1-, 3-, 6- and 12-month returns as of year end."""
    return growth.trailing_returns(read_table(spark, data_dir, "daily_prices"))


TRAILING_RETURNS_SQL = f"""
WITH {sql.BARS},
closes AS (
    SELECT requested_symbol, max(trade_date) AS last_date, arg_max(close_price, trade_date) AS last_close,
           arg_max(close_price, trade_date) FILTER (trade_date <= DATE '2025-11-30') AS base_1,
           arg_max(close_price, trade_date) FILTER (trade_date <= DATE '2025-09-30') AS base_3,
           arg_max(close_price, trade_date) FILTER (trade_date <= DATE '2025-06-30') AS base_6,
           arg_max(close_price, trade_date) FILTER (trade_date <= DATE '2024-12-31') AS base_12
    FROM bars WHERE trade_date <= DATE '2025-12-31' GROUP BY ALL)
SELECT requested_symbol, last_date, last_close,
       (last_close - base_1) / base_1 AS return_1m, (last_close - base_3) / base_3 AS return_3m,
       (last_close - base_6) / base_6 AS return_6m, (last_close - base_12) / base_12 AS return_12m
FROM closes"""


def weekly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last close per ticker and week."""
    return weekly.weekly_closes(read_table(spark, data_dir, "daily_prices"))


WEEKLY_CLOSE_SQL = (
    f"WITH {sql.BARS}, {sql.WEEKS} SELECT * EXCLUDE (week_high, week_low) FROM weeks"
)


def weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's week-over-week returns."""
    return weekly.weekly_returns(read_table(spark, data_dir, "daily_prices"))


WEEKLY_RETURNS_SQL = f"WITH {sql.BARS}, {sql.WEEKS} SELECT * FROM week_returns"


def weekly_top_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's five worst tickers."""
    return weekly.weekly_losers(
        *read_tables(spark, data_dir, "daily_prices", "companies")
    )


WEEKLY_TOP_LOSERS_SQL = f"""
WITH {sql.BARS}, {sql.COMPANY_NAMES}, {sql.WEEKS}
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY weekly_return, requested_symbol)::INTEGER AS place,
       requested_symbol, company_name, weekly_return
FROM week_returns LEFT JOIN names USING (requested_symbol) WHERE weeks_apart = 1 QUALIFY place <= 5"""


def losing_week_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's longest streak of negative weekly returns."""
    return weekly.longest_losing_streaks(read_table(spark, data_dir, "daily_prices"))


LOSING_WEEK_STREAKS_SQL = f"""
WITH {sql.BARS}, {sql.WEEKS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY requested_symbol ORDER BY week_start)
              - row_number() OVER (PARTITION BY requested_symbol, weekly_return < 0 ORDER BY week_start) AS streak
    FROM week_returns)
SELECT requested_symbol, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS week_count,
       arg_max(week_close, week_start) / arg_min(previous_week_close, week_start) - 1 AS streak_return
FROM numbered WHERE weekly_return < 0 GROUP BY requested_symbol, streak
QUALIFY row_number() OVER (PARTITION BY requested_symbol ORDER BY week_count DESC, first_week) = 1"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily simple and log returns."""
    return indicators.daily_returns(read_table(spark, data_dir, "daily_prices"))


DAILY_RETURNS_SQL = f"""
WITH {sql.BARS}, {sql.LAGGED_BARS}
SELECT requested_symbol, trade_date, previous_date, (close_price - previous_close) / previous_close AS daily_return,
       ln(close_price / previous_close) AS log_return
FROM moves WHERE bar_no > 1"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annualised volatility over a rolling window of 21 daily log returns."""
    return indicators.rolling_volatility(read_table(spark, data_dir, "daily_prices"))


ROLLING_VOLATILITY_SQL = f"""
WITH {sql.BARS}, {sql.LAGGED_BARS}
SELECT requested_symbol, trade_date,
       sqrt(252) * stddev_samp(ln(close_price / previous_close)) OVER (
           PARTITION BY requested_symbol ORDER BY trade_date ROWS 20 PRECEDING) AS volatility
FROM moves QUALIFY bar_no >= 22"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.max_drawdowns(read_table(spark, data_dir, "daily_prices"))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.BARS},
troughs AS (
    SELECT requested_symbol, peak, close_price / peak - 1 AS max_drawdown,
           IF(max_drawdown < 0, trade_date, NULL) AS trough_date
    FROM (SELECT *, max(close_price) OVER (PARTITION BY requested_symbol ORDER BY trade_date) AS peak FROM bars)
    QUALIFY row_number() OVER (PARTITION BY requested_symbol ORDER BY max_drawdown, trade_date) = 1)
SELECT requested_symbol, max_drawdown,
       min(trade_date) FILTER (close_price = peak AND trade_date < trough_date) AS peak_date, trough_date,
       min(trade_date) FILTER (close_price >= peak AND trade_date > trough_date) AS recovery_date
FROM troughs JOIN bars USING (requested_symbol) GROUP BY ALL"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a ticker's 50-day moving average crosses its 200-day moving average."""
    return indicators.average_crossovers(read_table(spark, data_dir, "daily_prices"))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH {sql.BARS},
sums AS (
    SELECT requested_symbol, trade_date,
           sum(close_price::VARCHAR::DECIMAL(28, 4)) OVER (by_day ROWS 49 PRECEDING) AS short_sum,
           sum(close_price::VARCHAR::DECIMAL(28, 4)) OVER (by_day ROWS 199 PRECEDING) AS long_sum,
           4 * short_sum > long_sum AS above
    FROM bars WINDOW by_day AS (PARTITION BY requested_symbol ORDER BY trade_date)
    QUALIFY row_number() OVER by_day >= 200)
SELECT requested_symbol, trade_date, IF(above, 'up', 'down') AS direction,
       short_sum / 50 AS short_average, long_sum / 200 AS long_average
FROM sums QUALIFY above != lag(above) OVER (PARTITION BY requested_symbol ORDER BY trade_date)"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages of each ticker's closes."""
    return indicators.exponential_averages(read_table(spark, data_dir, "daily_prices"))


EXPONENTIAL_AVERAGES_SQL = f"""
WITH {sql.BARS}
SELECT requested_symbol, trade_date,
       list_reduce(so_far, lambda average, close: 2 / 13 * close + 11 / 13 * average) AS ema_12,
       list_reduce(so_far, lambda average, close: 2 / 27 * close + 25 / 27 * average) AS ema_26
FROM (SELECT *, list(close_price) OVER (PARTITION BY requested_symbol ORDER BY trade_date) AS so_far FROM bars)"""
