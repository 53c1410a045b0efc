"""Market-wide queries: breadth, an equal-weight index, return distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from closebook.distributed.checkpoints import new_checkpoint_path
from closebook.jobs.history import write_monthly_activity
from closebook.operators import correlation, growth, market, sketches
from closebook.operators.profiles import return_profiles
from closebook.plans import shared_sql as sql
from closebook.sources.tables import read_table, read_tables


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancers, decliners and new 52-week highs and lows per day."""
    return market.market_breadth(read_table(spark, data_dir, "daily_prices"))


MARKET_BREADTH_SQL = f"""
WITH {sql.BARS}, {sql.LAGGED_BARS},
ranges AS (
    SELECT *, max(close_price) OVER year_before AS high, min(close_price) OVER year_before AS low
    FROM moves
    WINDOW year_before AS (
        PARTITION BY requested_symbol ORDER BY trade_date
        RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line
FROM (SELECT trade_date, count(*) AS ticker_count, count(*) FILTER (close_price > previous_close) AS advancers,
             count(*) FILTER (close_price < previous_close) AS decliners,
             count(*) FILTER (close_price = previous_close) AS unchanged,
             count(*) FILTER (close_price > high) AS new_highs, count(*) FILTER (close_price < low) AS new_lows
      FROM ranges GROUP BY ALL)"""


def equal_weight_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily, split-adjusted equal-weight index of all tickers."""
    return market.equal_weight_index(
        *read_tables(spark, data_dir, "daily_prices", "stock_splits", "trading_days")
    )


EQUAL_WEIGHT_INDEX_SQL = f"""
WITH bars AS (WITH {sql.BARS} SELECT * FROM bars SEMI JOIN trading_days USING (trade_date)), {sql.LAGGED_BARS}, {sql.SPLITS},
adjusted AS (
    SELECT moves.requested_symbol, trade_date,
           any_value(close_price / previous_close) * coalesce(product(shares_after / shares_before), 1) - 1 AS change
    FROM moves LEFT JOIN splits
    ON moves.requested_symbol = splits.requested_symbol AND split_date > previous_date AND split_date <= trade_date
    WHERE bar_no > 1 GROUP BY ALL)
SELECT *, 100 * product(1 + mean_return) OVER (ORDER BY trade_date) AS index_level
FROM (SELECT trade_date, count(*) AS ticker_count, avg(change) AS mean_return FROM adjusted GROUP BY ALL)"""


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta and correlation to the benchmark fund from weekly returns."""
    return market.benchmark_betas(read_table(spark, data_dir, "daily_prices"))


BENCHMARK_BETA_SQL = f"""
WITH {sql.BARS}, {sql.WEEKS},
pairs AS (
    SELECT own.requested_symbol, own.weekly_return AS y, fund.weekly_return AS x
    FROM week_returns AS own JOIN week_returns AS fund USING (week_start, weeks_apart)
    WHERE weeks_apart = 1 AND fund.requested_symbol = 'MKTIDX')
SELECT requested_symbol, count(*) AS week_count, IF(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       IF(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM pairs GROUP BY requested_symbol HAVING count(*) >= 26"""


def trend_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's January-to-June monthly growth with a log-linear fit of its closes."""
    return market.growth_trends(read_table(spark, data_dir, "daily_prices"))


TREND_GROWTH_FIT_SQL = f"""
WITH {sql.BARS}
SELECT requested_symbol, count(*) AS bar_count,
       IF(min(y) < max(y), exp(regr_slope(y, x) * 365.25 / 12) - 1, 0) AS monthly_growth,
       exp(regr_intercept(y, x) + regr_slope(y, x) * 180) AS fitted_end_close,
       IF(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT *, trade_date - DATE '2025-01-01' AS x, ln(close_price) AS y FROM bars WHERE {sql.IN_FIRST_HALF})
GROUP BY requested_symbol HAVING count(*) >= 20"""


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize July-to-December returns by January-to-June growth decile."""
    return growth.momentum_deciles(read_table(spark, data_dir, "daily_prices"))


MOMENTUM_DECILES_SQL = f"""
WITH {sql.BARS},
halves AS (
    SELECT requested_symbol, month(trade_date) <= 6 AS is_first,
           arg_max(close_price, trade_date) / arg_min(close_price, trade_date) AS ratio
    FROM bars WHERE year(trade_date) = 2025 GROUP BY ALL),
graded AS (
    SELECT earlier.ratio AS earlier_ratio, later.ratio AS later_ratio,
           10 * (row_number() OVER (ORDER BY earlier.ratio, requested_symbol) - 1) // count(*) OVER () + 1 AS decile
    FROM halves AS earlier JOIN halves AS later USING (requested_symbol) WHERE earlier.is_first AND NOT later.is_first)
SELECT decile::INTEGER AS decile, count(*) AS ticker_count, avg(pow(earlier_ratio, 1 / 6) - 1) AS mean_monthly_cagr,
       avg(later_ratio - 1) AS mean_later_gain, median(later_ratio - 1) AS median_later_gain
FROM graded GROUP BY ALL"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of daily returns across all tickers, within a rank error of 0.001."""
    return sketches.monthly_return_quantiles(
        read_table(spark, data_dir, "daily_prices")
    )


def approx_weekly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's weekly percentile rank among all tickers, to within 0.01."""
    return sketches.weekly_percentile_ranks(read_table(spark, data_dir, "daily_prices"))


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of traded tickers per month, per year and overall from stored monthly sketches."""
    prices = read_table(spark, data_dir, "daily_prices")
    return sketches.active_tickers(
        write_monthly_activity(prices, new_checkpoint_path(spark, "history"))
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with a daily return correlation of at least 0.9 for the year. May miss a few pairs."""
    return correlation.find_correlated_pairs(
        return_profiles(*read_tables(spark, data_dir, "daily_prices", "trading_days"))
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated tickers, which represent redundant exposure in an equal-weight portfolio."""
    return correlation.find_comovement_groups(
        return_profiles(*read_tables(spark, data_dir, "daily_prices", "trading_days"))
    )


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {sql.BARS}, {sql.LAGGED_BARS},
sessions AS (SELECT trade_date FROM trading_days WHERE year(trade_date) = 2025),
changes AS (
    SELECT requested_symbol,
           map_from_entries(
               list((trade_date, least(greatest(close_price / previous_close - 1, -0.1), 0.1)))) AS by_date,
           (SELECT list(trade_date ORDER BY trade_date) FROM sessions) AS dates
    FROM moves SEMI JOIN sessions USING (trade_date) WHERE bar_no > 1 GROUP BY requested_symbol HAVING count(*) >= 200),
profiles AS (
    SELECT requested_symbol, [change - mean FOR change IN profile] AS centred
    FROM (SELECT *, list_avg(profile) AS mean
          FROM (SELECT requested_symbol, [coalesce(by_date[day], 0) FOR day IN dates] AS profile FROM changes))
    WHERE list_min(profile) < list_max(profile)),
links AS MATERIALIZED (
    SELECT one.requested_symbol, other.requested_symbol AS neighbour
    FROM profiles AS one JOIN profiles AS other ON list_cosine_similarity(one.centred, other.centred) >= 0.9),
reached(origin, requested_symbol) AS (
    SELECT requested_symbol, requested_symbol FROM profiles
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (requested_symbol))
SELECT requested_symbol, min(origin) AS group_symbol, count(*) AS group_size FROM reached GROUP BY ALL"""
