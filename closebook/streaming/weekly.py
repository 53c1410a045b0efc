"""Weekly bars and drop alerts computed from the price feed, including corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, greatest, struct, zip_with

from closebook.distributed.checkpoints import checkpoint_with_metrics
from closebook.functions.dates import collect_epoch_days, is_in_epoch_days
from closebook.operators.bars import (
    group_by_ticker_week,
    close_on,
    aggregate_by_weekday,
    traded_days,
)
from closebook.operators.companies import get_listed_tickers
from closebook.operators.updates import UPDATE_ORDER, usable_updates
from closebook.operators.weekly import with_week_range, with_weekly_return
from closebook.sources.stored import UpsertTable, TouchedKeys
from closebook.streaming.job import FeedJob

_WEEK_KEYS = ["requested_symbol", "week_start"]


class WeeklyBars(FeedJob):
    """Maintains each ticker's weekly close, high, low and bar count.

    The ``standing`` column stores the latest update for each weekday, including withdrawals. Each batch reads
    and recomputes only the affected weeks, so arbitrarily late corrections apply without Spark streaming state.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.weeks = UpsertTable(
            spark,
            f"{base_dir}/weeks",
            "requested_symbol string, week_start date, week_end date, week_close double, "
            "week_high double, week_low double, bar_count bigint, "
            "standing array<struct<published_at: timestamp, update_id: bigint, close_price: double>>",
            _WEEK_KEYS,
            bucketed=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._update_weeks(batch_df, batch_id)

    def result(self) -> DataFrame:
        return _non_empty_weeks(self.weeks.read())

    def _update_weeks(self, batch_df: DataFrame, batch_id: int) -> TouchedKeys:
        """Upsert the weeks affected by the batch and return their tickers."""
        latest_by_weekday = aggregate_by_weekday(
            F.max, struct(*UPDATE_ORDER, "close_price")
        ).alias("newest")
        weekly_updates = group_by_ticker_week(usable_updates(batch_df)).agg(
            latest_by_weekday
        )
        incoming, metrics = checkpoint_with_metrics(
            weekly_updates, weeks=collect_epoch_days("week_start")
        )
        tickers = TouchedKeys(incoming, "requested_symbol")
        existing = self.weeks.rows_of(tickers, before=batch_id).filter(
            is_in_epoch_days("week_start", metrics["weeks"])
        )
        merged = zip_with(
            "newest",
            coalesce("standing", "newest"),
            lambda new, old: greatest(new, old),
        )
        weeks = (
            incoming.join(existing, _WEEK_KEYS, "left")
            .select(*_WEEK_KEYS, merged.alias("standing"))
            .withColumn("closes", col("standing.close_price"))
            .withColumn("week_end", array_max(traded_days()))
            .withColumn("week_close", close_on("week_end"))
        )
        self.weeks.merge(batch_id, with_week_range(weeks).drop("closes"))
        return tickers


class WeeklyDropAlerts(WeeklyBars):
    """Keeps an alert for every week in which a ticker lost ``loss`` or more, for as long as that holds."""

    lookup_tables = ("companies",)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        companies: DataFrame,
        min_loss: float = 0.1,
    ) -> None:
        super().__init__(spark, base_dir)
        self.companies = companies
        self.loss = min_loss
        self.alerts = UpsertTable(
            spark,
            f"{base_dir}/alerts",
            "requested_symbol string, company_name string, week_start date, "
            "previous_week_close double, week_close double, weekly_return double",
            _WEEK_KEYS,
            bucketed=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tickers = self._update_weeks(batch_df, batch_id)
        weeks = _non_empty_weeks(self.weeks.rows_of(tickers, before=batch_id + 1))
        existing_alerts = self.alerts.rows_of(tickers, before=batch_id)
        drops = with_weekly_return(weeks).filter(col("weekly_return") <= -self.loss)
        updated_alerts = drops.join(
            tickers.among(get_listed_tickers(self.companies)),
            "requested_symbol",
            "left",
        )
        self.alerts.replace(
            batch_id, existing_alerts, updated_alerts.select(*existing_alerts.columns)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _non_empty_weeks(weeks: DataFrame) -> DataFrame:
    return weeks.filter("bar_count > 0").drop("standing")
