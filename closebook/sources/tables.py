"""Parquet readers and writers, with explicit schemas for the input tables. Input schemas are never inferred."""

import math

from pyspark.sql import DataFrame, SparkSession

from closebook.sources.folders import estimate_input_bytes
from closebook.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    resolve_read_path,
    next_version,
)

# Target bytes per task when scanning prices (two to three million rows). A larger row group is read whole.
PRICE_SCAN_BYTES = 8_000_000

SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

SCHEMAS = {
    "companies": "company_name string, symbol string",
    "daily_prices": "symbol string, requested_symbol string, trade_date date, close_price double",
    "delistings": "delisting_id bigint, requested_symbol string, delisting_date date, payout_price decimal(12, 4)",
    "portfolio_members": "portfolio_id bigint, requested_symbol string",
    "portfolios": (
        "portfolio_id bigint, allocation_per_stock decimal(12, 2), leftover_strategy string, "
        "start_date date, end_date date"
    ),
    "price_arrivals": (
        "arrival_id bigint, landed_at timestamp, update_id bigint, requested_symbol string, trade_date date, "
        "close_price double, withdrawn boolean, published_at timestamp"
    ),
    "price_lines": "line_id bigint, file_name string, line_text string",
    "price_updates": (
        "update_id bigint, requested_symbol string, trade_date date, close_price double, "
        "withdrawn boolean, published_at timestamp"
    ),
    "stock_splits": (
        "split_id bigint, requested_symbol string, split_date date, shares_before int, shares_after int"
    ),
    "symbol_aliases": "requested_symbol string, vendor_symbol string",
    "trading_days": "trade_date date, closes_at timestamp",
    "vendor_responses": (
        "response_id bigint, request_id bigint, symbol string, range_start date, range_end date, "
        "attempt int, http_status int, fetched_at timestamp, payload string"
    ),
}


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file, folder or saved table using the schema of table ``name``."""
    resolved_path = resolve_read_path(spark, path)
    df = spark.read.schema(SCHEMAS[name]).parquet(resolved_path)
    return (
        _size_scan_partitions(PRICE_SCAN_BYTES, df, resolved_path)
        if name == "daily_prices"
        else df
    )


def _size_scan_partitions(bytes_per_task: int, rows: DataFrame, path: str) -> DataFrame:
    """Return the ``rows`` read from Parquet ``path``, with the scan partition count scaled to the input size.

    By default Spark assigns up to 128 MB to a task. That is forty million prices, and a task that groups
    them by week holds them all in memory.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(estimate_input_bytes(rows) / bytes_per_task)
    if num_tasks <= int(
        spark.conf.get(SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return rows
    # File splits follow the reading session's config, so use a new session to leave the caller's unchanged.
    scan_session = spark.newSession()
    for setting in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(*setting)
    scan_session.conf.set(SCAN_TASKS_SETTING, num_tasks)
    # The union binds the result to the caller's session, and its empty side is optimised away.
    return rows.limit(0).union(scan_session.read.schema(rows.schema).parquet(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def save_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as a new version of the Parquet table at ``path``, then read it back."""
    version_path = next_version(rows.sparkSession, path)
    rows.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
        version_path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(version_path)


def read_saved_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version that ``save_table`` committed at ``path``."""
    return spark.read.parquet(resolve_read_path(spark, path))


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
