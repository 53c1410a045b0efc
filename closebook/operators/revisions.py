"""Revision history of closing prices, with a validity interval for each version (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from closebook.distributed.checkpoints import checkpoint
from closebook.distributed.ordering import with_range_blocks
from closebook.distributed.skew import GROUP_LIMIT, HotKeys
from closebook.functions.columns import alias_columns
from closebook.operators.updates import BAR_KEYS, UPDATE_ORDER, usable_updates

_BLOCK_KEYS = [*BAR_KEYS, "block"]


def revision_history(updates: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Return one row per version. Withdrawals have a null close, and no-op updates create no version."""
    valid_updates = usable_updates(updates)
    hot_keys = HotKeys.find(valid_updates, BAR_KEYS, group_limit)
    if hot_keys:
        regular_updates, hot_updates = hot_keys.split(valid_updates)
        versions = _build_versions(regular_updates, BAR_KEYS).unionByName(
            _build_versions_distributed(hot_updates.distinct())
        )
    else:
        versions = _build_versions(valid_updates, BAR_KEYS)
    return versions.selectExpr(
        *BAR_KEYS,
        "version_no",
        "update_id",
        "close_price",
        "published_at AS valid_from",
        "valid_to"
    )


def _build_versions(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Build versions per key. Redelivered updates follow their originals as no-ops, so need no separate deduplication."""
    update_window = Window.partitionBy(*keys).orderBy(*UPDATE_ORDER)
    # Wrap the close in a struct to distinguish a withdrawal (null close) from having no previous update.
    state = struct("close_price")
    version_no = row_number().over(update_window).cast("bigint")
    valid_to = lead("published_at").over(update_window)
    return (
        updates.withColumn("repeats", state.eqNullSafe(lag(state).over(update_window)))
        .filter("NOT repeats")
        .withColumns({"version_no": version_no, "valid_to": valid_to})
        .drop("repeats")
    )


def _build_versions_distributed(updates: DataFrame) -> DataFrame:
    """Build versions independently for each block of updates, then reconcile them at block boundaries.

    The input must be deduplicated, because duplicates of an update cannot be split across range blocks.
    """
    versions = checkpoint(
        _build_versions(with_range_blocks(updates, BAR_KEYS, UPDATE_ORDER), _BLOCK_KEYS)
    )
    adjusted_columns = {
        "version_no": expr("version_no + zeroifnull(renumbered_by)"),
        "valid_to": coalesce("valid_to", "next_change"),
    }
    return (
        # Only a block's first and last bar can cross a boundary, so the boundaries are small enough to broadcast.
        versions.join(broadcast(_block_boundaries(versions)), _BLOCK_KEYS, "left")
        .filter("version_no > 1 OR continues IS NOT TRUE")
        .withColumns(adjusted_columns)
        .select(*versions.drop("block").columns)
    )


def _block_boundaries(versions: DataFrame) -> DataFrame:
    """Compute per-block adjustments for bars whose updates span multiple blocks.

    ``continues`` is true if the block's first version repeats the previous block's last close. ``renumbered_by``
    is its version number offset. Its last version is valid until ``next_change``, the first change in any later block.
    """
    block_window = Window.partitionBy(*BAR_KEYS).orderBy("block")
    earlier_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = block_window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    version = struct("version_no", "close_price", "published_at", "valid_to")
    previous = col("previous")
    duplicate_count = col("continues").cast("int")
    adjustments = alias_columns(
        renumbered_by=F.sum(col("closing.version_no") - duplicate_count).over(
            earlier_blocks
        )
        - duplicate_count,
        next_change=F.min(
            expr("IF(continues, opening.valid_to, opening.published_at)")
        ).over(later_blocks),
    )
    return (
        versions.groupBy(*_BLOCK_KEYS)
        .agg(*alias_columns(opening=F.min(version), closing=F.max(version)))
        .withColumn("previous", lag("closing").over(block_window))
        .withColumn(
            "continues",
            previous.isNotNull()
            & previous.close_price.eqNullSafe(col("opening.close_price")),
        )
        .select(*_BLOCK_KEYS, "continues", *adjustments)
        .dropna(how="all", subset=["renumbered_by", "next_change"])
    )
