"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.sources.tables import read_tables


class FeedJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    After a stop or failure, Spark replays the uncommitted batch with the same id. ``apply`` reads the
    table state from before that id and replaces any output already written for it, which gives
    exactly-once semantics. Jobs keep no in-memory state that a restart would lose.
    """

    # Name of the source table for the job's input stream.
    feed = "price_updates"
    # Names of the tables passed to the job's constructor after the folder.
    lookup_tables: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> Self:
        """Create a job ready to start or resume, loading the Parquet tables it needs from ``data_dir``."""
        return cls(spark, folder, *read_tables(spark, data_dir, *cls.lookup_tables))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``, such as ``"1 minute"``. If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until it is written."""
        self.start(stream).awaitTermination()
