"""Jobs that store the price history, merge updates into it and write its auxiliary tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from closebook.distributed.actions import run_concurrently
from closebook.distributed.checkpoints import observe_metrics
from closebook.functions.dates import collect_epoch_days, is_in_epoch_days
from closebook.jobs.loading import LoadedPrices
from closebook.operators import sketches
from closebook.operators.bars import bars_with_symbol, daily_bars, get_rejected_prices
from closebook.operators.revisions import revision_history
from closebook.operators.updates import (
    BAR_KEYS,
    UPDATE_ORDER,
    unusable_updates,
    usable_updates,
    with_published_on,
)
from closebook.sources.stored import DeduplicatedTable, TouchedKeys, VersionedTable
from closebook.sources.tables import SCHEMAS, read_parquet, save_table

log = logging.getLogger(__name__)

_VALIDATED_UPDATE_SCHEMA = f"{SCHEMAS['price_updates']}, status string"


def write_price_history(prices: DataFrame, output_dir: str) -> LoadedPrices:
    """Write the bars to ``prices``, partitioned by year, and the invalid rows to ``rejected_prices``.

    Bars are sorted by ticker and date within each year, so a scan for one ticker can skip the rest.
    """
    bars = bars_with_symbol(prices).withColumn("trade_year", year("trade_date"))
    rejected, observation = observe_metrics(
        get_rejected_prices(prices), rejected=count("*")
    )
    stored = run_concurrently(
        prices.sparkSession,
        lambda: save_table(
            bars.sortWithinPartitions("trade_year", *BAR_KEYS),
            f"{output_dir}/prices",
            "trade_year",
        ),
        lambda: save_table(rejected, f"{output_dir}/rejected_prices"),
    )
    log.info("%d price rows were rejected", observation.get["rejected"])
    return LoadedPrices(*stored, observation.get["rejected"])


def read_stored_prices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the bars in a job's output directory from its ``PriceTable``, falling back to ``prices``."""
    table = PriceTable(spark, output_dir)
    return (
        table.bars()
        if table.closes.is_initialised()
        else read_parquet(spark, f"{output_dir}/prices", "daily_prices")
    )


def write_revision_history(updates: DataFrame, output_dir: str) -> DataFrame:
    """Write every version of each close in the feed to ``price_revisions``."""
    return save_table(revision_history(updates), f"{output_dir}/price_revisions")


def write_monthly_activity(prices: DataFrame, output_dir: str) -> DataFrame:
    """Write ``monthly_activity``, which ``sketches.active_tickers`` can roll up to any longer period."""
    return save_table(
        sketches.monthly_activity(prices), f"{output_dir}/monthly_activity"
    )


def open_update_table(
    spark: SparkSession, path: str, schema: str = _VALIDATED_UPDATE_SCHEMA
) -> DeduplicatedTable:
    """Open a table deduplicated by ``update_id``. Input rows need the column added by ``with_published_on``."""
    return DeduplicatedTable(
        spark, path, f"{schema}, published_on date", ["update_id"], "published_on"
    )


class PriceTable:
    """A table of bars that supports upserting and withdrawing closes.

    A merge writes only the feed's rows and never rewrites the history. A withdrawal is stored as a
    tombstone (a null close), so a late-arriving older update cannot restore the bar.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.closes = VersionedTable(
            spark,
            f"{base_dir}/closes",
            "requested_symbol string, trade_date date, close_price double, published_at timestamp, update_id bigint",
            BAR_KEYS,
            UPDATE_ORDER,
        )
        self.unusable = open_update_table(spark, f"{base_dir}/unusable_updates")

    def load_history(self, prices: DataFrame) -> None:
        """Load the initial bars, unless the table is already initialised."""
        if not self.closes.is_initialised():
            bars = daily_bars(prices).selectExpr(
                "*", "timestamp(NULL) AS published_at", "bigint(NULL) AS update_id"
            )
            self.closes.initialise(bars)

    def merge(self, updates: DataFrame) -> None:
        """Merge a feed and quarantine its invalid updates. Idempotent, even after an interrupted run."""
        batch_id = self.closes.next_batch_id()
        run_concurrently(
            self.spark,
            lambda: self.merge_batch(batch_id, updates),
            lambda: self.unusable.merge(
                batch_id, with_published_on(unusable_updates(updates))
            ),
        )

    def merge_batch(self, batch_id: int, updates: DataFrame) -> list[int]:
        """Merge one batch and return the affected trade dates as epoch days."""
        return self.closes.merge(
            batch_id, usable_updates(updates), days=collect_epoch_days("trade_date")
        )["days"]

    def touched_by(self, batch_id: int, days: list[int]) -> DataFrame:
        """Return the current state of a batch's bars on the given days; ``close_price`` is null if withdrawn."""
        return self.closes.touched_by(batch_id, is_in_epoch_days("trade_date", days))

    def bars(self, before: int | None = None) -> DataFrame:
        """Return the current bars, each with the ``update_id`` that set it, or null if never updated."""
        return (
            self.closes.read(before)
            .filter("close_price IS NOT NULL")
            .drop("published_at")
        )

    def bars_of(self, tickers: TouchedKeys, before: int | None = None) -> DataFrame:
        """Return ``bars`` for the given tickers without shuffling other tickers' rows."""
        return (
            self.closes.rows_of(tickers, before)
            .filter("close_price IS NOT NULL")
            .drop("published_at")
        )
