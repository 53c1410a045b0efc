"""Change feed of new, corrected and withdrawn closes. Updates apply in ``UPDATE_ORDER``, not arrival order."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_millis

from closebook.distributed.ordering import latest_per_key
from closebook.functions.dates import utc_date
from closebook.functions.prices import is_valid_close
from closebook.operators.bars import pack_weeks, row_status, unpack_weeks

BAR_KEYS = ["requested_symbol", "trade_date"]
UPDATE_ORDER = ["published_at", "update_id"]


def update_status() -> Column:
    """Return an update's validation status: ``ok`` or the rejection reason."""
    return row_status(col("withdrawn") | is_valid_close("close_price"))


def with_published_on(updates: DataFrame) -> DataFrame:
    """Add ``published_on``, the UTC publication date used to look up duplicates among stored updates."""
    return updates.withColumn("published_on", utc_date(unix_millis("published_at")))


def usable_updates(updates: DataFrame) -> DataFrame:
    """Return the valid updates, with a null ``close_price`` for withdrawals."""
    return updates.filter(update_status() == "ok").selectExpr(
        *BAR_KEYS, "IF(withdrawn, NULL, close_price) AS close_price", *UPDATE_ORDER
    )


def unusable_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates unchanged, adding the rejection reason as ``status``."""
    return updates.withColumn("status", update_status()).filter("status != 'ok'")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each bar. A withdrawn bar has a null ``close_price``."""
    return latest_per_key(usable_updates(updates), BAR_KEYS, UPDATE_ORDER)


def bars_as_of(prices: DataFrame, updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of bars for UTC days completed by ``as_of``, with updates published by then."""
    is_completed_day = col("trade_date") < as_of.astimezone(UTC).date()
    effective_updates = latest_updates(
        updates.filter(is_completed_day & (col("published_at") <= as_of))
    )
    unchanged_bars = unpack_weeks(pack_weeks(prices.filter(is_completed_day))).join(
        effective_updates, BAR_KEYS, "left_anti"
    )
    return unchanged_bars.unionByName(
        effective_updates.filter("close_price IS NOT NULL").drop(*UPDATE_ORDER)
    )
