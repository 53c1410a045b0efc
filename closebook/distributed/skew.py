"""Hot key detection, salting and broadcast thresholds for skewed joins and groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from closebook.distributed.checkpoints import checkpoint_counted

# Maximum rows per key for a single task.
GROUP_LIMIT = 50_000

# Maximum row count for broadcasting a narrow table.
BROADCAST_LIMIT = 200_000

# Maximum salt values per join key, which also caps the replication of its lookup rows.
MAX_SALTS = 4_096


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint only if ``row_count``, a measured upper bound, is within ``BROADCAST_LIMIT``."""
    return broadcast(df) if row_count <= BROADCAST_LIMIT else df


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task. Falsy when there are none.

    ``ways`` has one row per hot key with the number of buckets to split it into.
    """

    keys: list[str]
    ways: DataFrame | None

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        limit: int = GROUP_LIMIT,
        row_count: int | None = None,
    ) -> "HotKeys":
        """Find keys with more than ``limit`` rows, skipping the scan if a known ``row_count`` rules them out."""
        keys = list(keys)
        if row_count is not None and row_count <= limit:
            return cls(keys, None)
        bucket_counts = df.groupBy(*keys).agg(ceil(count("*") / limit).alias("ways"))
        hot_keys_df, hot_key_count = checkpoint_counted(
            bucket_counts.filter("ways > 1")
        )
        return cls(
            keys,
            broadcast_if_small(hot_keys_df, hot_key_count) if hot_key_count else None,
        )

    def __bool__(self) -> bool:
        return self.ways is not None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        return df.join(self.ways, self.keys, "left_anti"), df.join(
            self.ways, self.keys, "left_semi"
        )

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join on the keys, salting each hot key across several tasks.

        Hot rows in ``skewed_df`` are salted by hashing the ``spread_by`` column. Only their matching
        rows in ``lookup_df`` are replicated, unless it already has a ``salt`` column from ``copied``.
        """
        if not self:
            return skewed_df.join(lookup_df, self.keys, how)
        salted_df = self._with(
            skewed_df, "salt", pmod(xxhash64(spread_by), _salt_count())
        )
        replicated_df = (
            lookup_df if "salt" in lookup_df.columns else self.copied(lookup_df)
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "salt"], how
        ).drop("salt")

    def copied(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row per ``salt`` of its key. Doing this before a shuffle avoids another one in ``join``."""
        return self._with(
            lookup_df, "salt", explode(sequence(lit(0), _salt_count() - 1))
        )

    def dealt(
        self, df: DataFrame, spread_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a hash bucket ``output_col`` that splits each hot key into task-sized groups; 0 for other keys."""
        if not self:
            return df.withColumn(output_col, lit(0).cast("bigint"))
        return self._with(
            df, output_col, zeroifnull(pmod(xxhash64(*spread_by), "ways"))
        )

    def _with(self, df: DataFrame, output_col: str, expr: Column) -> DataFrame:
        return (
            df.join(self.ways, self.keys, "left")
            .withColumn(output_col, expr)
            .drop("ways")
        )


def _salt_count() -> Column:
    return least(coalesce("ways", lit(1)), lit(MAX_SALTS))
