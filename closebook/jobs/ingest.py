"""Ingest landed vendor responses into a price file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count_if, isnull, lit

from closebook.defaults import REPORT_YEAR
from closebook.distributed.actions import run_concurrently
from closebook.distributed.checkpoints import (
    checkpoint,
    checkpoint_counted,
    checkpoint_with_metrics,
)
from closebook.distributed.skew import BROADCAST_LIMIT, HotKeys
from closebook.functions.columns import alias_columns
from closebook.functions.dates import Period
from closebook.operators.companies import get_vendor_symbols
from closebook.sources import csv_files, vendor
from closebook.sources.tables import SCHEMAS, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The ingested prices and the four missing-data reports, all read back from storage."""

    prices: DataFrame
    failed_answers: DataFrame
    unusable_items: DataFrame
    unpriced_tickers: DataFrame
    capped_answers: DataFrame


def explode_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Explode parseable responses into raw items and write the ``symbols_without_bars`` report."""
    parsed_responses = checkpoint(vendor.parse_responses(responses).drop("payload"))
    save_table(
        vendor.symbols_without_items(parsed_responses),
        f"{output_dir}/symbols_without_bars",
    )
    return vendor.explode_response_items(parsed_responses).drop("fetched_at")


def ingest_prices(
    companies: DataFrame,
    responses: DataFrame,
    output_dir: str,
    period: Period = REPORT_YEAR,
    aliases: DataFrame | None = None,
) -> IngestResult:
    """Write the latest vendor close for each listed ticker and day to ``daily_prices`` as CSV."""
    spark = responses.sparkSession
    parsed_responses, (tickers, ticker_count) = run_concurrently(
        spark,
        lambda: parse_vendor_responses(responses),
        lambda: checkpoint_counted(
            get_vendor_symbols(companies, aliases).drop("renamed")
        ),
    )
    prices = get_latest_listed_closes(
        vendor.extract_quotes(parsed_responses).filter(period.holds()),
        tickers,
        ticker_count,
    )
    priced_symbols = (
        parsed_responses.filter(vendor.has_quotes_in_period(period))
        .select("symbol")
        .distinct()
    )
    unpriced_tickers = tickers.join(priced_symbols, "symbol", "left_anti")
    _, *reports = run_concurrently(
        spark,
        lambda: csv_files.save_csv(
            prices.select(*csv_files.PRICE_COLUMNS), f"{output_dir}/daily_prices"
        ),
        lambda: save_table(
            vendor.failed_answers(parsed_responses), f"{output_dir}/failed_answers"
        ),
        lambda: save_table(
            vendor.unusable_items(parsed_responses), f"{output_dir}/unusable_items"
        ),
        lambda: save_table(unpriced_tickers, f"{output_dir}/unpriced_tickers"),
        lambda: save_table(
            vendor.capped_answers(parsed_responses), f"{output_dir}/capped_answers"
        ),
    )
    return IngestResult(read_ingested_prices(spark, output_dir), *reports)


def parse_vendor_responses(responses: DataFrame) -> DataFrame:
    """Parse each payload once, checkpoint the result for reuse, and log the failed and truncated response counts."""
    parsed_responses, counts = checkpoint_with_metrics(
        vendor.drop_parsed_payloads(vendor.parse_responses(responses)),
        failed=count_if(isnull("items")),
        capped=count_if(col("outcome") == "capped"),
    )
    log.info(
        "%(failed)d vendor answers failed or were unreadable, and %(capped)d were cut at the limit",
        counts,
    )
    return parsed_responses


def get_latest_listed_closes(
    quotes: DataFrame, tickers: DataFrame, ticker_count: int
) -> DataFrame:
    """Return the latest close per listed ticker and day. Small ticker lists are broadcast to filter before the shuffle."""
    if ticker_count <= BROADCAST_LIMIT:
        quotes = quotes.join(broadcast(tickers), "symbol", "left_semi")
    hot_symbols = HotKeys.find(tickers, ["symbol"], row_count=ticker_count)
    return hot_symbols.join(tickers, vendor.latest_closes(quotes), "requested_symbol")


def find_pending_requests(
    companies: DataFrame,
    responses: DataFrame,
    period: Period = REPORT_YEAR,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Return the vendor symbols of listed tickers with no parseable, untruncated response covering the whole period."""
    covering_responses = responses.filter(
        (col("range_start") <= period.start) & (col("range_end") >= period.end)
    )
    outcomes = vendor.outcomes_by_symbol(vendor.parse_responses(covering_responses))
    return (
        get_vendor_symbols(companies, aliases)
        .groupBy("symbol")
        .count()
        .join(outcomes.filter(vendor.has_outcome("ok", "empty")), "symbol", "left_anti")
        .select(
            "symbol",
            *alias_columns(
                range_start=lit(period.start),
                range_end=lit(period.end),
                listed_tickers="count",
            ),
        )
    )


def read_ingested_prices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the prices that ``ingest_prices`` wrote to ``output_dir``."""
    return csv_files.read_written_csv(
        spark, f"{output_dir}/daily_prices", SCHEMAS["daily_prices"]
    )
