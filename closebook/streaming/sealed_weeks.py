"""A weekly report that is published once and never revised."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from closebook.distributed.actions import run_concurrently
from closebook.functions.columns import alias_columns
from closebook.functions.dates import start_of_week, utc_date
from closebook.jobs.history import open_update_table
from closebook.operators.companies import with_company_name
from closebook.operators.updates import latest_updates, update_status, with_published_on
from closebook.operators.weekly import weekly_returns
from closebook.sources.stored import AppendOnlyTable
from closebook.sources.tables import SCHEMAS
from closebook.streaming.job import FeedJob


class FinalizedWeeklyReport(FeedJob):
    """Publishes each week's best gain and worst drop relative to the previous week's finalized closes.

    Finalization uses arrival time, not publish time: a week is finalized by the first valid update that
    arrives at least ``grace_period`` after the end of its Sunday in UTC. Each update is classified once, on
    first delivery. Rejected updates are either invalid (keeping their validation status), ``future_dated``
    (published more than ``max_clock_skew`` after arrival) or ``too_late`` (past their week's deadline).
    A watermark would give the same timing, but it silently drops late rows.
    """

    feed = "price_arrivals"
    lookup_tables = ("companies",)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        companies: DataFrame,
        grace_period: timedelta = timedelta(hours=12),
        max_clock_skew: timedelta = timedelta(seconds=1),
    ) -> None:
        super().__init__(spark, base_dir)
        self.companies = companies
        self.grace_millis = grace_period // timedelta(milliseconds=1)
        self.skew_micros = max_clock_skew // timedelta(microseconds=1)
        update_schema = (
            f"{SCHEMAS['price_updates']}, landed_at timestamp, status string"
        )
        self.updates = open_update_table(spark, f"{base_dir}/updates", update_schema)
        self.progress = AppendOnlyTable(spark, f"{base_dir}/progress", "open_from date")
        self.report = AppendOnlyTable(
            spark,
            f"{base_dir}/report",
            "week_start date, metric string, requested_symbol string, company_name string, "
            "previous_week_close double, week_close double, weekly_return double, ticker_count bigint",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        (prev_open_from,) = (
            self.progress.read(before=batch_id).agg(F.max("open_from")).first()
        )
        open_from_at_arrival = start_of_week(
            utc_date(unix_millis("landed_at") - self.grace_millis)
        )
        open_from = greatest(open_from_at_arrival, lit(prev_open_from))
        status = (
            when(update_status() != "ok", update_status())
            .when(
                unix_micros("published_at") - unix_micros("landed_at")
                > self.skew_micros,
                "future_dated",
            )
            .when(col("trade_date") < open_from, "too_late")
            .otherwise("ok")
        )
        update_columns = batch_df.drop("arrival_id", "landed_at").columns
        first_deliveries = batch_df.groupBy(*update_columns).agg(
            F.min("landed_at").alias("landed_at")
        )
        valid_arrivals = batch_df.filter(status.isin("ok", "too_late"))
        progress = valid_arrivals.agg(
            coalesce(F.max(open_from), lit(prev_open_from)).alias("open_from")
        )
        _, metrics = run_concurrently(
            self.spark,
            lambda: self.updates.merge(
                batch_id,
                with_published_on(first_deliveries).withColumn("status", status),
            ),
            lambda: self.progress.write(
                batch_id, progress, open_from=F.max("open_from")
            ),
        )
        if metrics["open_from"] != prev_open_from:
            self.report.write(
                batch_id,
                self._extremes(
                    self._sealed_closes(batch_id, prev_open_from, metrics["open_from"])
                ),
            )

    def result(self) -> DataFrame:
        return self.report.read()

    def set_aside(self) -> DataFrame:
        """Return the rejected updates, which are excluded from all reports, with their ``status``."""
        return self.updates.read().filter("status != 'ok'").drop("published_on")

    def _sealed_closes(
        self, batch_id: int, first_week: date | None, open_from: date
    ) -> DataFrame:
        """Return the closes for the newly finalized weeks and the week preceding them."""
        accepted = (
            self.updates.read(before=batch_id + 1)
            .filter("status = 'ok'")
            .filter(col("trade_date") < open_from)
        )
        if first_week:
            accepted = accepted.filter(
                col("trade_date") >= first_week - timedelta(weeks=1)
            )
        return latest_updates(accepted)

    def _extremes(self, closes: DataFrame) -> DataFrame:
        columns = [
            "requested_symbol",
            "previous_week_close",
            "week_close",
            "weekly_return",
        ]
        sort_keys = {
            "best_gain": -col("weekly_return"),
            "worst_drop": col("weekly_return"),
        }
        top_movers = {
            metric: F.min(struct(key.alias("standing"), *columns))
            for metric, key in sort_keys.items()
        }
        extremes = (
            weekly_returns(closes, max_weeks_apart=1)
            .groupBy("week_start")
            .agg(*alias_columns(ticker_count=count("*"), **top_movers))
            .unpivot(
                ["week_start", "ticker_count"], list(top_movers), "metric", "leader"
            )
            .select("week_start", "metric", "leader.*", "ticker_count")
        )
        return with_company_name(extremes.drop("standing"), self.companies)
