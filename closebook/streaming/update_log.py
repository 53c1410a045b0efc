"""Jobs that process every price update exactly once.

A duplicate can arrive arbitrarily late, so no watermark could safely evict an ID from Spark's state
store. Instead, each batch is deduplicated against the stored rows with the same publish dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from closebook.distributed.actions import run_concurrently
from closebook.functions.columns import alias_columns
from closebook.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR
from closebook.jobs.history import open_update_table
from closebook.operators.updates import update_status, with_published_on
from closebook.sources.stored import AppendOnlyTable
from closebook.streaming.job import FeedJob


class UpdateLog(FeedJob):
    """Appends valid updates to a log and invalid ones to a quarantine table, each with its ``status``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.log = open_update_table(spark, f"{base_dir}/log")
        self.quarantine = open_update_table(spark, f"{base_dir}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_published_on(stream_df.withColumn("status", update_status()))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.log.merge(batch_id, batch_df.filter("status = 'ok'")),
            lambda: self.quarantine.merge(batch_id, batch_df.filter("status != 'ok'")),
        )

    def result(self) -> DataFrame:
        return self.log.read().union(self.quarantine.read()).drop("published_on")


class FeedLateness(FeedJob):
    """Tracks update counts and publish delay after market close for each UTC hour.

    Each batch stores partial hourly aggregates for its new updates, which are combined on read.
    """

    lookup_tables = ("trading_days",)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        trading_days: DataFrame,
        late_after_hours: int = 6,
    ) -> None:
        super().__init__(spark, base_dir)
        self.trading_days = trading_days
        self.late_after_seconds = late_after_hours * SECONDS_PER_HOUR
        self.seen = open_update_table(
            spark,
            f"{base_dir}/seen",
            "update_id bigint, trade_date date, withdrawn boolean, published_at timestamp",
        )
        self.hours = AppendOnlyTable(
            spark,
            f"{base_dir}/hours",
            "hour_start timestamp, update_count bigint, withdrawal_count bigint, "
            "late_count bigint, max_delay_seconds bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_published_on(
            stream_df.select("update_id", "trade_date", "withdrawn", "published_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.seen.merge(batch_id, batch_df)
        delay_seconds = (
            unix_micros("published_at") - unix_micros("closes_at")
        ) / MICROS_PER_SECOND
        epoch_hour = floor(unix_seconds("published_at") / SECONDS_PER_HOUR)
        metric_columns = alias_columns(
            hour_start=timestamp_seconds(epoch_hour * SECONDS_PER_HOUR),
            update_count=lit(1),
            withdrawal_count=col("withdrawn").cast("int"),
            late_count=when(delay_seconds > self.late_after_seconds, 1).otherwise(0),
            max_delay_seconds=floor(delay_seconds),
        )
        # The trading calendar has one row per day, so it is small enough to broadcast.
        updates = self.seen.batch(batch_id).join(
            broadcast(self.trading_days), "trade_date", "left"
        )
        self.hours.write(batch_id, _aggregate_by_hour(updates.select(*metric_columns)))

    def result(self) -> DataFrame:
        return _aggregate_by_hour(self.hours.read())


def _aggregate_by_hour(metrics: DataFrame) -> DataFrame:
    counts = {
        column: F.sum(column)
        for column in ("update_count", "withdrawal_count", "late_count")
    }
    return metrics.groupBy("hour_start").agg(
        *alias_columns(**counts, max_delay_seconds=F.max("max_delay_seconds"))
    )
