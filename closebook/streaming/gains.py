"""Streaming jobs that incrementally update per-ticker gains and portfolio values from the price feed."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, struct, when

from closebook.distributed.actions import run_concurrently
from closebook.distributed.checkpoints import checkpoint, checkpoint_counted
from closebook.distributed.skew import HotKeys
from closebook.functions.prices import MONEY_TYPE, to_money, to_share_price
from closebook.jobs.history import PriceTable
from closebook.operators.growth import (
    relative_gains,
    span_endpoints,
    with_relative_gain,
)
from closebook.operators.portfolio import totals
from closebook.operators.portfolio.book import PortfolioBook
from closebook.sources.stored import AppendOnlyTable, UpsertTable, TouchedKeys
from closebook.sources.tables import read_table
from closebook.streaming.job import FeedJob


class RunningGains(FeedJob):
    """Maintains each ticker's first bar, last bar and gain, upserting only the tickers in each batch.

    New endpoints are derived from the stored endpoints and the batch's bars. A ticker's full history is
    read only when one of its endpoints is withdrawn and the batch has no bar beyond it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.prices = PriceTable(spark, folder)
        self.gains = UpsertTable(
            spark,
            f"{folder}/gains",
            "requested_symbol string, start_date date, start_close double, end_date date, end_close double, "
            "relative_gain double",
            ["requested_symbol"],
            bucketed=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._update_gains(batch_df, batch_id)

    def _update_gains(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the gains of the batch's tickers and return their previous gains."""
        changed_bars = self.prices.touched_by(
            batch_id, self.prices.merge_batch(batch_id, batch_df)
        )
        tickers = TouchedKeys(self.prices.closes.batch(batch_id), "requested_symbol")
        old_gains = self.gains.rows_of(tickers, before=batch_id)
        candidates, rescan_count = checkpoint_counted(
            _update_endpoints(old_gains, changed_bars), "lost_an_end"
        )
        endpoints = candidates.filter("NOT lost_an_end").drop("lost_an_end")
        if rescan_count:
            rescan_keys = candidates.filter("lost_an_end").select("requested_symbol")
            bars = self.prices.bars_of(
                TouchedKeys(rescan_keys, "requested_symbol", rescan_count),
                before=batch_id + 1,
            )
            endpoints = endpoints.unionByName(
                rescan_keys.join(span_endpoints(bars), "requested_symbol", "left")
            )
        self.gains.merge(
            batch_id, with_relative_gain(endpoints), removed=isnull("start_date")
        )
        return old_gains

    def result(self) -> DataFrame:
        return self.gains.read()


class RefreshedGains(RunningGains):
    """Running gains bootstrapped from historical prices, with each ticker's historical gain as ``previous_gain``."""

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> Self:
        job = cls(spark, folder)
        job.load_history(read_table(spark, data_dir, "daily_prices"))
        return job

    def load_history(self, prices: DataFrame) -> None:
        """Write the initial bars and gains, unless a previous run already did."""

        def load_gains() -> None:
            if not self.gains.is_initialised():
                self.gains.initialise(relative_gains(prices))

        run_concurrently(
            self.spark, lambda: self.prices.load_history(prices), load_gains
        )

    def result(self) -> DataFrame:
        previous_gains = self.gains.read(before=0).selectExpr(
            "requested_symbol", "relative_gain AS previous_gain"
        )
        return super().result().join(previous_gains, "requested_symbol", "left")


class LivePortfolioValues(RunningGains):
    """Values fixed holdings at each ticker's latest close in the feed, falling back to their period's last close.

    Each batch applies price deltas to the portfolios holding tickers whose latest close changed.
    It looks up only those tickers' holdings and those portfolios' values.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.holdings = AppendOnlyTable(
            spark,
            f"{folder}/holdings",
            f"portfolio_id bigint, requested_symbol string, shares bigint, end_close {MONEY_TYPE}",
            ["requested_symbol"],
            bucketed=True,
        )
        self.values = UpsertTable(
            spark,
            f"{folder}/values",
            f"portfolio_id bigint, live_value {MONEY_TYPE}, repriced bigint",
            ["portfolio_id"],
            bucketed=True,
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str, data_dir: str) -> Self:
        job = cls(spark, folder)
        if not job.values.is_initialised():
            job.fix_holdings(PortfolioBook.open(spark, data_dir))
        return job

    def fix_holdings(self, book: PortfolioBook) -> None:
        """Write the holdings and initial portfolio values, unless a previous run already did."""
        if not self.values.is_initialised():
            self.holdings.initialise(
                book.holdings().select(
                    "portfolio_id", "requested_symbol", "shares", "end_close"
                )
            )
            initial_df = (
                self.holdings.read().groupBy("portfolio_id").agg(totals.end_value())
            )
            self.values.initialise(
                initial_df.selectExpr(
                    "portfolio_id", "end_value AS live_value", "0L AS repriced"
                )
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.values.is_initialised():
            raise RuntimeError("Call fix_holdings before starting the stream.")
        return stream

    @cached_property
    def _popular_tickers(self) -> HotKeys:
        holdings = self.holdings.read()
        return HotKeys.find(holdings, ["requested_symbol"], row_count=holdings.count())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        price = to_share_price("end_close")
        old_df = self._update_gains(batch_df, batch_id).select(
            "requested_symbol", price.alias("old_price")
        )
        new_df = self.gains.batch(batch_id).select(
            "requested_symbol", price.alias("new_price")
        )
        price_changes = checkpoint(
            new_df.join(old_df, "requested_symbol", "left").filter(
                "NOT new_price <=> old_price"
            )
        )
        holdings = self.holdings.rows_of(TouchedKeys(price_changes, "requested_symbol"))
        deltas = checkpoint(
            self._popular_tickers.join(holdings, price_changes, "portfolio_id")
            .groupBy("portfolio_id")
            .agg(
                expr(
                    "sum(shares * (coalesce(new_price, end_close) - coalesce(old_price, end_close))) AS gained"
                ),
                expr("count(new_price) - count(old_price) AS newly_priced"),
            )
        )
        updates = {
            "live_value": to_money(expr("live_value + gained")),
            "repriced": expr("repriced + newly_priced"),
        }
        values = self.values.rows_of(
            TouchedKeys(deltas, "portfolio_id"), before=batch_id
        )
        self.values.merge(
            batch_id,
            values.join(deltas, "portfolio_id")
            .withColumns(updates)
            .select(*values.columns),
        )

    def result(self) -> DataFrame:
        return self.values.read()


def _update_endpoints(
    stored_endpoints: DataFrame, changed_bars: DataFrame
) -> DataFrame:
    """Return updated endpoints for tickers with changed bars. Rows flagged ``lost_an_end`` must be recomputed."""
    is_withdrawn = isnull("close_price")
    bar = when(~is_withdrawn, struct("trade_date", "close_price"))
    change_summary = changed_bars.groupBy("requested_symbol").agg(
        F.min(bar).alias("earliest"),
        F.max(bar).alias("latest"),
        collect_set(when(is_withdrawn, col("trade_date"))).alias("withdrawn_days"),
    )
    endpoints = change_summary.join(
        stored_endpoints, "requested_symbol", "left"
    ).selectExpr(
        "requested_symbol",
        "least(start_date, earliest.trade_date) AS start_date",
        "IF(earliest IS NULL OR start_date < earliest.trade_date, start_close, earliest.close_price) AS start_close",
        "greatest(end_date, latest.trade_date) AS end_date",
        "IF(latest IS NULL OR end_date > latest.trade_date, end_close, latest.close_price) AS end_close",
        "withdrawn_days",
    )
    is_endpoint_withdrawn = expr(
        "arrays_overlap(withdrawn_days, array(start_date, end_date)) IS TRUE"
    )
    return endpoints.withColumn("lost_an_end", is_endpoint_withdrawn).drop(
        "withdrawn_days"
    )
