"""Models trained on the price history. They have no SQL equivalent, so the tests evaluate them on held-out data."""

from pyspark.sql import DataFrame, SparkSession

from closebook.models import clustering, factors, split_jumps, volatility, weekly_drops
from closebook.operators.profiles import return_profiles
from closebook.sources.tables import read_table, read_tables


def cluster_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into eight sector-like groups using only their daily returns."""
    return clustering.cluster_profiles(
        return_profiles(*read_tables(spark, data_dir, "daily_prices", "trading_days"))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five factors that explain the most variance in daily returns across all tickers."""
    return factors.compute_return_factors(
        return_profiles(*read_tables(spark, data_dir, "daily_prices", "trading_days"))
    )


def forecast_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's realized volatility and one-month-ahead forecast for every month of the year."""
    return volatility.forecast_volatility(read_table(spark, data_dir, "daily_prices"))


def predict_weekly_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, one week ahead, each ticker's probability of a weekly loss of 5% or more."""
    return weekly_drops.predict_weekly_drops(
        read_table(spark, data_dir, "daily_prices")
    )


def classify_split_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each large price jump in the year is a stock split."""
    return split_jumps.classify_jumps(
        *read_tables(spark, data_dir, "daily_prices", "stock_splits")
    )
