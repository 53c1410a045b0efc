"""Return profiles: each ticker's daily returns as a centred unit vector, so that dot products are correlations."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    sort_array,
    struct,
    unix_date,
    when,
)

from closebook.defaults import REPORT_YEAR
from closebook.distributed.checkpoints import checkpoint_counted
from closebook.functions import vectors
from closebook.functions.columns import alias_columns
from closebook.functions.dates import Period
from closebook.functions.prices import RETURN_LIMIT
from closebook.operators.bars import pack_weeks, repartition_by_ticker
from closebook.operators.calendar import TradingCalendar


@dataclass(frozen=True)
class ReturnProfiles:
    """``rows`` of ``requested_symbol, profile``, where each profile has one value per date in ``days``."""

    rows: DataFrame
    count: int
    days: list[date]

    def total(
        self, batch_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``batch_fn`` over all profile batches. The result ``shape`` must not grow with the ticker count."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                total += batch_fn(vectors.to_matrix(batch["profile"]))
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        partial_sums = self.rows.select("profile").mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        totals = (
            partial_sums.groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by("cell")
        )
        return totals["value"].to_numpy().reshape(shape)


def return_profiles(
    prices: DataFrame,
    trading_days: DataFrame,
    period: Period = REPORT_YEAR,
    min_returns: int = 200,
) -> ReturnProfiles:
    """Build profiles for tickers with at least ``min_returns`` returns in the period, excluding constant series.

    A profile holds the clipped return for each trading day, with missing returns filled with 0,
    mean-centred and scaled to unit length.
    """
    calendar = TradingCalendar.load(trading_days.filter(period.holds()))
    epoch_days = np.array(calendar.days, "datetime64[D]").astype(np.int64)

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            returns = vectors.daily_returns(
                batch["weeks"], batch["earlier_close"], epoch_days
            )
            values = np.nan_to_num(
                returns.clip(-RETURN_LIMIT, RETURN_LIMIT), copy=False
            )
            eligible = ((~np.isnan(returns)).sum(axis=1) >= min_returns) & (
                values != values[:, :1]
            ).any(axis=1)
            if eligible.any():
                symbols = batch["requested_symbol"].filter(eligible)
                yield pa.record_batch(
                    {
                        "requested_symbol": symbols,
                        "profile": vectors.to_unit_vectors(values[eligible]),
                    }
                )

    # Keep the weeks packed. Only the last close is needed from the weeks before the period.
    is_before_period = col("week_end") < period.start
    week = struct(unix_date("week_start").alias("monday"), "closes")
    history_columns = alias_columns(
        weeks=sort_array(collect_list(when(~is_before_period, week))),
        earlier_close=max_by("week_close", when(is_before_period, col("week_end"))),
    )
    weeks = pack_weeks(prices.filter(col("trade_date") <= period.end))
    profiles = (
        repartition_by_ticker(
            weeks.withColumn("closes", when(~is_before_period, col("closes")))
        )
        .groupBy("requested_symbol")
        .agg(*history_columns)
        .filter("size(weeks) > 0")
        .mapInArrow(build_profiles, "requested_symbol string, profile array<double>")
    )
    return ReturnProfiles(*checkpoint_counted(profiles), calendar.days)
