"""Streaming job that computes the ratio of each close to the benchmark's close on the same date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, when

from closebook.defaults import BENCHMARK
from closebook.functions.dates import collect_epoch_days, is_in_epoch_days
from closebook.jobs.history import PriceTable
from closebook.operators.updates import BAR_KEYS, usable_updates
from closebook.sources.stored import UpsertTable
from closebook.streaming.job import FeedJob


class RelativeStrength(FeedJob):
    """Joins each close to the benchmark's close, regardless of arrival order.

    Each batch recomputes ratios for its own bars, and for all bars on dates where it updates the benchmark.
    """

    def __init__(
        self, spark: SparkSession, folder: str, benchmark: str = BENCHMARK
    ) -> None:
        super().__init__(spark, folder)
        self.is_benchmark = col("requested_symbol") == benchmark
        self.closes = PriceTable(spark, folder).closes
        self.ratios = UpsertTable(
            spark,
            f"{folder}/ratios",
            "requested_symbol string, trade_date date, close_price double, "
            "benchmark_close double, relative_price double",
            BAR_KEYS,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = self.closes.merge(
            batch_id,
            usable_updates(batch_df),
            days=collect_epoch_days("trade_date"),
            benchmark_days=collect_epoch_days(
                when(self.is_benchmark, col("trade_date"))
            ),
        )
        non_benchmark_days = set(metrics["days"]) - set(metrics["benchmark_days"])
        current_closes = self.closes.read(before=batch_id + 1)
        affected_bars = current_closes.filter(
            is_in_epoch_days("trade_date", metrics["benchmark_days"])
        ).unionByName(
            self.closes.touched_by(
                batch_id, is_in_epoch_days("trade_date", non_benchmark_days)
            )
        )
        benchmark_df = current_closes.filter(
            self.is_benchmark & is_in_epoch_days("trade_date", metrics["days"])
        )
        ratios = (
            affected_bars.filter(~self.is_benchmark)
            # Safe to broadcast: the benchmark is a single ticker with one row per day.
            .join(
                broadcast(
                    benchmark_df.selectExpr(
                        "trade_date", "close_price AS benchmark_close"
                    )
                ),
                "trade_date",
                "left",
            ).selectExpr(
                *BAR_KEYS,
                "close_price",
                "benchmark_close",
                "close_price / benchmark_close AS relative_price",
            )
        )
        self.ratios.merge(batch_id, ratios, removed=isnull("close_price"))

    def result(self) -> DataFrame:
        return self.ratios.read()
