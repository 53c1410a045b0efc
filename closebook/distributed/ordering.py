"""Ranking and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from closebook.distributed.checkpoints import checkpoint
from closebook.functions.columns import ColumnOrName


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the rows about evenly, regardless of group size, and add the partition ID as ``block``.

    Range boundaries are sampled and may differ between evaluations, so checkpoint before reusing the result.
    """
    return rows.repartitionByRange(*keys, *order).withColumn(
        "block", spark_partition_id()
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **amounts: ColumnOrName,
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``amounts``.

    ``order`` must be unique within each group. If ``keys`` is empty, the whole table is one group.

    A plain window would sort each group in a single task. Instead, each block is summed
    independently and only the block totals are combined.
    """
    blocks = checkpoint(with_range_blocks(rows, keys, order))
    block_keys = [*keys, "block"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    # Only a block's first group can start in an earlier block, so there is at most one offset row per block.
    offset_cols = {
        f"carried_{name}": F.sum(name).over(offset_window) for name in amounts
    }
    block_offsets = (
        blocks.groupBy(*block_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(offset_cols)
        .dropna(how="all", subset=list(offset_cols))
        .drop(*amounts)
    )
    total_cols = {
        name: F.sum(amount).over(block_window) + zeroifnull(f"carried_{name}")
        for name, amount in amounts.items()
    }
    return (
        blocks.join(broadcast(block_offsets), block_keys, "left")
        .withColumns(total_cols)
        .select(*rows.columns, *amounts)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``. Scales to groups of any size."""
    return with_running_totals(rows, keys, order, **{output_col: lit(1)})


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    Spark applies the limit in every task before the shuffle, so entire groups are not shuffled to one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [
        column for column in rows.columns if column not in (*keys, *version_cols)
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*version_cols, *value_cols)).alias("newest")
    )
    return latest_df.select(
        *(column if column in keys else f"newest.{column}" for column in rows.columns)
    )
