"""Consolidate closes from all sources into one price table and rerun the report offline from it."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial, reduce
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    when,
)

from closebook.defaults import CHEAPEST_FIRST
from closebook.distributed.actions import run_concurrently
from closebook.distributed.checkpoints import checkpoint_counted, observe_metrics
from closebook.functions.columns import alias_columns
from closebook.jobs.ingest import get_latest_listed_closes, parse_vendor_responses
from closebook.jobs.loading import load_price_lines
from closebook.jobs.reports import ReportOptions, write_report
from closebook.operators.bars import (
    DAYS_PER_WEEK,
    group_by_ticker_week,
    aggregate_by_weekday,
    get_rejected_prices,
    repartition_by_ticker,
    filter_valid_prices,
)
from closebook.operators.companies import get_vendor_symbols
from closebook.operators.portfolio.allocation import validate_strategy
from closebook.operators.updates import BAR_KEYS, latest_updates, unusable_updates
from closebook.sources import vendor
from closebook.sources.tables import read_tables, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PriceSources:
    """The four sources of closes, and the two tables that map listed tickers to vendor symbols."""

    price_updates: DataFrame
    vendor_responses: DataFrame
    daily_prices: DataFrame
    price_lines: DataFrame
    companies: DataFrame
    symbol_aliases: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "PriceSources":
        return cls(
            *read_tables(spark, data_dir, *(table.name for table in fields(cls)))
        )


@dataclass(frozen=True)
class ConsolidationResult:
    """The price table and four report metrics, read back from storage, and each data quality report's row count."""

    prices: DataFrame
    results: DataFrame
    set_aside: dict[str, int]


def consolidate(
    sources: PriceSources,
    output_dir: str,
    leftover_strategy: str = CHEAPEST_FIRST,
    **options: Unpack[ReportOptions],
) -> ConsolidationResult:
    """Write ``prices`` and derive ``results.csv`` from it. Rejected records are counted and saved alongside them.

    Source priority is the feed, then the vendor, the stored history and the price files. A bar
    withdrawn by the feed is excluded regardless of other sources. Empty tickers are treated as null.
    """
    validate_strategy(leftover_strategy)
    spark = sources.companies.sparkSession
    updates, history = map(
        _empty_ticker_as_null, (sources.price_updates, sources.daily_prices)
    )
    vendor_symbols = get_vendor_symbols(
        sources.companies.filter("symbol != ''"), sources.symbol_aliases
    )
    parsed_responses, (tickers, ticker_count), loaded = run_concurrently(
        spark,
        lambda: parse_vendor_responses(sources.vendor_responses),
        lambda: checkpoint_counted(vendor_symbols),
        lambda: load_price_lines(sources.price_lines, output_dir),
    )
    prices_by_source = {
        "feed": latest_updates(updates),
        "vendor": get_latest_listed_closes(
            vendor.extract_quotes(parsed_responses), tickers, ticker_count
        ),
        "history": filter_valid_prices(history),
        "files": loaded.prices,
    }
    quality_reports = {
        "unusable_updates": unusable_updates(updates),
        "failed_answers": vendor.failed_answers(parsed_responses),
        "unusable_items": vendor.unusable_items(parsed_responses),
        "capped_answers": vendor.capped_answers(parsed_responses),
        "rejected_prices": get_rejected_prices(history),
    }
    prices, *counts = run_concurrently(
        spark,
        lambda: save_table(
            select_closes_by_priority(prices_by_source).sortWithinPartitions(*BAR_KEYS),
            f"{output_dir}/prices",
        ),
        *(
            partial(_write_and_count, df, f"{output_dir}/{name}")
            for name, df in quality_reports.items()
        ),
    )
    issue_counts = dict(
        zip(quality_reports, counts), quarantined_lines=loaded.rejected_count
    )
    log.info(
        "Set aside or reported: %s",
        ", ".join(f"{count} {name}" for name, count in issue_counts.items()),
    )
    report = write_report(
        prices, sources.companies, output_dir, leftover_strategy, **options
    )
    return ConsolidationResult(prices, report.results, issue_counts)


def select_closes_by_priority(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Select the close for each ticker and day from the first source that has one. Sources are merged as weekly arrays.

    Adds the selected ``source``, the ``source_count`` and a ``disputed`` flag for conflicting closes. If a
    source has several closes for a bar, the maximum is used. A null close withdraws the bar.
    """

    def aggregate_source_closes(rank: int) -> Column:
        closes = when(col("rank") == rank, col("closes"))
        return array(*(F.max(get(closes, weekday)) for weekday in range(DAYS_PER_WEEK)))

    tables = enumerate(sources.values())
    ranked = (
        df.select(*BAR_KEYS, "close_price", lit(rank).alias("rank"))
        for rank, df in tables
    )
    withdrawn_mask = expr("bit_or(IF(close_price IS NULL, 1 << weekday, 0))")
    weeks = group_by_ticker_week(reduce(DataFrame.union, ranked), "rank").agg(
        *alias_columns(
            closes=aggregate_by_weekday(F.max, "close_price"),
            withdrawn_mask=withdrawn_mask,
        )
    )
    closes_by_source = {
        source: aggregate_source_closes(rank) for rank, source in enumerate(sources)
    }
    output_columns = alias_columns(
        close_price=coalesce(*sources),
        source=coalesce(*(when(isnotnull(source), source) for source in sources)),
        source_count=sum(isnotnull(source).cast("int") for source in sources),
        disputed=array_min(array(*sources)) != array_max(array(*sources)),
    )
    return (
        repartition_by_ticker(weeks)
        .groupBy("requested_symbol", "week_start")
        .agg(
            *alias_columns(withdrawn_mask=bit_or("withdrawn_mask"), **closes_by_source)
        )
        .select(
            "requested_symbol",
            "week_start",
            "withdrawn_mask",
            posexplode_outer(arrays_zip(*sources)),
        )
        .filter("getbit(withdrawn_mask, pos) = 0")
        .selectExpr(
            "requested_symbol", "date_add(week_start, pos) AS trade_date", "col.*"
        )
        .select(*BAR_KEYS, *output_columns)
        .filter("source_count > 0")
    )


def _empty_ticker_as_null(rows: DataFrame) -> DataFrame:
    return rows.withColumn("requested_symbol", nullif("requested_symbol", lit("")))


def _write_and_count(rows: DataFrame, path: str) -> int:
    observed, observation = observe_metrics(rows, count=F.count("*"))
    save_table(observed, path)
    return observation.get["count"]
