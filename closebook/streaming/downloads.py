"""Streaming jobs that process vendor responses while a long-running download is in progress."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lag,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from closebook.distributed.actions import run_concurrently
from closebook.distributed.skew import broadcast_if_small
from closebook.functions.columns import alias_columns
from closebook.functions.dates import MICROS_PER_SECOND, utc_date
from closebook.sources import vendor
from closebook.sources.stored import (
    AppendOnlyTable,
    UpsertTable,
    DeduplicatedTable,
    VersionedTable,
)
from closebook.sources.tables import SCHEMAS
from closebook.streaming.job import FeedJob


class VendorIngest(FeedJob):
    """Maintains the vendor's latest close for each symbol and date, and quarantines failed responses."""

    feed = "vendor_responses"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.closes = VersionedTable(
            spark,
            f"{folder}/closes",
            "symbol string, trade_date date, close_price double, response_id bigint, fetched_at timestamp",
            vendor.QUOTE_KEYS,
            vendor.QUOTE_ORDER,
        )
        self.failed = AppendOnlyTable(
            spark,
            f"{folder}/failed_answers",
            f"{SCHEMAS['vendor_responses']}, outcome string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return vendor.drop_parsed_payloads(vendor.parse_responses(stream))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        responses = batch_df.persist()
        try:
            run_concurrently(
                self.spark,
                lambda: self.closes.merge(batch_id, vendor.extract_quotes(responses)),
                lambda: self.failed.write(batch_id, vendor.failed_answers(responses)),
            )
        finally:
            responses.unpersist()

    def result(self) -> DataFrame:
        return self.closes.read().drop("fetched_at")


class ThrottleEpisodes(FeedJob):
    """Sessionizes throttled responses into episodes separated by gaps of more than ``gap_seconds``.

    An unkeyed session window would send all rows to one task, and its watermark would drop late data.
    Instead, each batch recomputes the affected time range from the stored throttle events.
    """

    feed = "vendor_responses"

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = 300
    ) -> None:
        super().__init__(spark, folder)
        self.pause = gap_seconds * MICROS_PER_SECOND
        self.refusals = DeduplicatedTable(
            spark,
            f"{folder}/refusals",
            "request_id bigint, attempt int, micros bigint, fetched_on date",
            ["request_id", "attempt", "micros"],
            "fetched_on",
        )
        self.episodes = UpsertTable(
            spark,
            f"{folder}/episodes",
            "episode_start timestamp, episode_end timestamp, refusal_count bigint, request_count bigint",
            ["episode_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        time_cols = alias_columns(
            micros=unix_micros("fetched_at"),
            fetched_on=utc_date(unix_millis("fetched_at")),
        )
        return stream.filter(col("http_status") == vendor.HTTP_THROTTLED).select(
            "request_id", "attempt", *time_cols
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bounds = self.refusals.merge(
            batch_id, batch_df, first=F.min("micros"), last=F.max("micros")
        )
        if bounds["first"] is None:
            return
        start = unix_micros("episode_start")
        end = unix_micros("episode_end")
        is_within_gap = (end >= bounds["first"] - self.pause) & (
            start <= bounds["last"] + self.pause
        )
        affected_episodes = self.episodes.read(before=batch_id).filter(is_within_gap)
        since, until = affected_episodes.agg(
            least(F.min(start), lit(bounds["first"])),
            greatest(F.max(end), lit(bounds["last"])),
        ).first()
        events = self.refusals.read(before=batch_id + 1).filter(
            col("micros").between(since, until)
        )
        self.episodes.replace(
            batch_id,
            affected_episodes,
            self._episodes_of(events, (until - since) // self.pause + 2),
        )

    def result(self) -> DataFrame:
        return self.episodes.read()

    def _episodes_of(self, events: DataFrame, max_slots: int) -> DataFrame:
        """Group events into episodes. Events in one gap-sized time slot share an episode, so only slots are sorted."""
        slotted_df = events.withColumn("slot", floor(col("micros") / self.pause))
        window = Window.orderBy("slot")
        is_same_episode = col("earliest") - lag("latest").over(window) <= self.pause
        slots = (
            slotted_df.groupBy("slot")
            .agg(*alias_columns(earliest=F.min("micros"), latest=F.max("micros")))
            .withColumn(
                "opens_at", when(is_same_episode, None).otherwise(col("earliest"))
            )
            .select(
                "slot",
                timestamp_micros(F.max("opens_at").over(window)).alias("episode_start"),
            )
        )
        return (
            slotted_df.join(broadcast_if_small(slots, max_slots), "slot")
            .groupBy("episode_start")
            .agg(
                timestamp_micros(F.max("micros")).alias("episode_end"),
                count("*").alias("refusal_count"),
                count_distinct("request_id").alias("request_count"),
            )
        )
