"""Jobs that compute and write reports from any price source."""

import logging
from decimal import Decimal
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from closebook.defaults import CHEAPEST_FIRST, REPORT_YEAR
from closebook.distributed.actions import run_concurrently
from closebook.functions.dates import Period
from closebook.jobs.ingest import ingest_prices, read_ingested_prices
from closebook.jobs.loading import load_company_list, load_price_lines
from closebook.operators import answers
from closebook.operators.answers import Report
from closebook.operators.portfolio.allocation import validate_strategy
from closebook.operators.portfolio.book import PortfolioBook
from closebook.operators.portfolio.reports import portfolio_metrics
from closebook.sources import csv_files
from closebook.sources.tables import save_table

log = logging.getLogger(__name__)


class ReportOptions(TypedDict, total=False):
    """Additional options that every report job forwards to ``answers.compute_report``."""

    allocation: Decimal | int
    growth_year: int
    share_ends: DataFrame


def write_report(
    prices: DataFrame,
    companies: DataFrame,
    output_dir: str,
    leftover_strategy: str = CHEAPEST_FIRST,
    **options: Unpack[ReportOptions],
) -> Report:
    """Write the four report metrics to ``results.csv`` in a fixed order."""
    report = answers.compute_report(
        prices, companies, leftover_strategy=leftover_strategy, **options
    )
    log.info("%d price rows were rejected", report.rejected_count)
    sort_key = array_position(lit(list(answers.METRICS)), col("metric"))
    written = csv_files.write_result_file(
        report.results, sort_key, f"{output_dir}/results.csv"
    )
    return Report(written, report.rejected_count)


def report_from_price_files(
    spark: SparkSession,
    company_list_path: str,
    price_files: str,
    output_dir: str,
    leftover_strategy: str = CHEAPEST_FIRST,
    **options: Unpack[ReportOptions],
) -> Report:
    """Run the offline job: load price CSV files, quarantine invalid lines, and report on the rest."""
    validate_strategy(leftover_strategy)
    companies, loaded = run_concurrently(
        spark,
        lambda: load_company_list(spark, company_list_path),
        lambda: load_price_lines(
            csv_files.read_price_lines(spark, price_files), output_dir
        ),
    )
    report = write_report(
        loaded.prices, companies, output_dir, leftover_strategy, **options
    )
    return Report(report.results, loaded.rejected_count)


def report_from_vendor_responses(
    companies: DataFrame,
    responses: DataFrame,
    output_dir: str,
    period: Period = REPORT_YEAR,
    leftover_strategy: str = CHEAPEST_FIRST,
    aliases: DataFrame | None = None,
    **options: Unpack[ReportOptions],
) -> Report:
    """Run the download job: ingest the period's prices from landed responses, then report on the saved prices."""
    validate_strategy(leftover_strategy)
    ingest_prices(companies, responses, output_dir, period, aliases)
    return report_from_saved_prices(companies, output_dir, leftover_strategy, **options)


def report_from_saved_prices(
    companies: DataFrame,
    output_dir: str,
    leftover_strategy: str = CHEAPEST_FIRST,
    **options: Unpack[ReportOptions],
) -> Report:
    """Run only the report step of the download job, to resume it or rerun it with different settings."""
    prices = read_ingested_prices(companies.sparkSession, output_dir)
    return write_report(prices, companies, output_dir, leftover_strategy, **options)


def write_gain_results(
    prices: DataFrame, companies: DataFrame, output_dir: str
) -> DataFrame:
    """Write one result row per ticker to ``gains``, split across as many CSV files as the cluster needs."""
    return csv_files.write_results(
        answers.build_gain_results(prices, companies), f"{output_dir}/gains"
    )


def write_portfolio_reports(book: PortfolioBook, output_dir: str) -> DataFrame:
    """Write the four report metrics of every portfolio to a single ``portfolio_reports`` table."""
    return save_table(portfolio_metrics(book), f"{output_dir}/portfolio_reports")
