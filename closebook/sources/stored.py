"""Parquet tables written one numbered batch at a time, used as idempotent ``foreachBatch`` sinks.

Each batch is written to its own folder and is committed once its success marker exists. Rewriting a
batch creates a new version of it, and ``read(before=batch_id)`` returns the table state before that
batch. Together these let any job retry an interrupted batch without losing or duplicating rows.

Updates are merge-on-read: only changed rows are written, and the reader resolves the current row per key.
When the batches grow large or numerous, they are compacted into a snapshot: snapshot ``n`` holds everything
before batch ``n``. This module never deletes files; ``superseded_folders`` lists what is safe to delete.

A *bucketed* table partitions each folder by a hash of its first key, so a batch that affects few
keys reads only their buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, struct, xxhash64

from closebook.distributed.checkpoints import observe_metrics
from closebook.distributed.ordering import latest_per_key
from closebook.distributed.skew import broadcast_if_small
from closebook.functions.dates import collect_epoch_days, is_in_epoch_days
from closebook.sources.folders import folder_bytes, subfolder_names
from closebook.sources.versions import (
    SUCCESS_MARKER_OPTIONS,
    resolve_read_path,
    latest_committed_version,
    next_version,
)

# Check for compaction every FOLD_EVERY batches. Compact when the batches exceed FOLD_SHARE of the snapshot
# size, which keeps total compaction cost proportional to the rows written, or their count reaches FOLD_COUNT.
FOLD_EVERY = 16
FOLD_SHARE = 0.25
FOLD_COUNT = 512

BUCKETS = 16

# Maximum number of keys for predicate pushdown and bucket pruning. More would hit every bucket anyway.
PUSHDOWN_LIMIT = 200

_BATCH = "batch"
_SNAPSHOT = "snapshot"


class _TableParts(NamedTuple):
    """The folders that make up a table at a point in time: at most one snapshot, plus subsequent batches."""

    snapshot: list[str]
    batches: list[str]


class TouchedKeys:
    """The distinct values of a key column in a batch, with their buckets if within ``PUSHDOWN_LIMIT``.

    Passing the batch's actual ``row_count`` allows a broadcast join, so lookups avoid shuffling the table.
    """

    def __init__(
        self, batch_df: DataFrame, key: str, row_count: int | None = None
    ) -> None:
        self.key = key
        self.rows = batch_df.select(key).distinct()
        key_buckets = self.rows.select(key, _bucket_of(key)).head(PUSHDOWN_LIMIT + 1)
        self.buckets = dict(key_buckets) if len(key_buckets) <= PUSHDOWN_LIMIT else None
        if row_count is not None:
            self.rows = broadcast_if_small(self.rows, row_count)

    def among(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to these keys. Small key sets are pushed down to the scan to skip other row groups."""
        if self.buckets is None:
            return rows.join(self.rows, self.key, "left_semi").select(*rows.columns)
        return rows.filter(col(self.key).isin(list(self.buckets)))


def _bucket_of(key: str) -> Column:
    return pmod(xxhash64(key), BUCKETS)


class AppendOnlyTable:
    """An append-only table. Snapshots are sorted by ``keys`` to enable data skipping on lookups."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._buckets = set(range(BUCKETS)) if bucketed else None

    def is_initialised(self) -> bool:
        return bool(self._parts().snapshot)

    def initialise(self, rows: DataFrame) -> None:
        """Write ``rows`` as the table's initial snapshot."""
        self._save(rows, self._folder(_SNAPSHOT, 0))

    def write(
        self, batch_id: int, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Write a batch and return the aggregate ``metrics`` observed on it."""
        rows, observation = (
            observe_metrics(rows, **metrics) if metrics else (rows, None)
        )
        self._save(rows, self._folder(_BATCH, batch_id))
        self._fold_if_due(batch_id + 1)
        return observation.get if observation else {}

    def batch(self, batch_id: int) -> DataFrame:
        return self._load([self._folder(_BATCH, batch_id)])

    def read(self, before: int | None = None) -> DataFrame:
        snapshot, batches = self._parts(before)
        return self._load(snapshot + batches)

    def rows_of(
        self, touched_keys: TouchedKeys, before: int | None = None
    ) -> DataFrame:
        """Read the rows whose first key is in ``touched_keys``, pruning other buckets where possible."""
        pruned_table = copy(self)
        if self._buckets is not None and touched_keys.buckets is not None:
            pruned_table._buckets = set(touched_keys.buckets.values())
        return touched_keys.among(pruned_table.read(before))

    def next_batch_id(self) -> int:
        return next(self._finished(_BATCH), -1) + 1

    def superseded_folders(self) -> list[str]:
        """List the folders a retention job can delete: those not needed to read or to retry the last batch."""
        retain_from = next(self._finished(_SNAPSHOT, below=self.next_batch_id()), 0)
        batches = [
            self._folder(_BATCH, number)
            for number in self._finished(_BATCH, below=retain_from)
        ]
        snapshots = self._finished(_SNAPSHOT, below=retain_from, at_least=1)
        return sorted(
            [*batches, *(self._folder(_SNAPSHOT, number) for number in snapshots)]
        )

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}-{number:09d}"

    def _finished(
        self, kind: str, below: int | None = None, at_least: int = 0
    ) -> Iterator[int]:
        """Return the numbers of the committed folders of the given kind, latest first."""
        name_parts = (
            name.partition("-") for name in subfolder_names(self.spark, self.path)
        )
        numbers = sorted(
            (int(number) for prefix, _, number in name_parts if prefix == kind),
            reverse=True,
        )
        in_range = (
            number
            for number in numbers
            if at_least <= number and (below is None or number < below)
        )
        return (
            number
            for number in in_range
            if latest_committed_version(self.spark, self._folder(kind, number))
        )

    def _parts(self, before: int | None = None) -> _TableParts:
        snapshot_ids = list(
            islice(
                self._finished(_SNAPSHOT, below=None if before is None else before + 1),
                1,
            )
        )
        batch_ids = self._finished(
            _BATCH, below=before, at_least=max(snapshot_ids, default=0)
        )
        return _TableParts(
            [self._folder(_SNAPSHOT, number) for number in snapshot_ids],
            [self._folder(_BATCH, number) for number in batch_ids],
        )

    def _fold_if_due(self, next_batch_id: int) -> None:
        if next_batch_id % FOLD_EVERY:
            return
        parts = self._parts(next_batch_id)
        snapshot_bytes, batch_bytes = (
            sum(folder_bytes(self.spark, folder) for folder in part) for part in parts
        )
        if (
            batch_bytes > FOLD_SHARE * snapshot_bytes
            or len(parts.batches) >= FOLD_COUNT
        ):
            df = self.read(before=next_batch_id)
            sort_cols = self._snapshot_order()
            self._save(
                df.sortWithinPartitions(*sort_cols) if sort_cols else df,
                self._folder(_SNAPSHOT, next_batch_id),
            )

    def _snapshot_order(self) -> list[Column | str]:
        return list(self.keys)

    def _save(self, rows: DataFrame, folder: str) -> None:
        writer = rows.write
        if self._buckets is not None:
            bucketed_df = rows.withColumn("bucket", _bucket_of(self.keys[0])).hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.sortWithinPartitions(
                "bucket", *self.keys
            ).write.partitionBy("bucket")
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
            next_version(self.spark, folder)
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        folders = [resolve_read_path(self.spark, folder) for folder in folders]
        if self._buckets is not None:
            bucket_names = {f"bucket={bucket}" for bucket in self._buckets}
            subfolders = (
                (folder, name)
                for folder in folders
                for name in subfolder_names(self.spark, folder)
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in subfolders
                if name in bucket_names
            ]
        if not folders:
            # limit(0) marks the relation as empty, so the optimiser can eliminate joins and unions with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)


class DeduplicatedTable(AppendOnlyTable):
    """A table that keeps the first row for each key, no matter how late its duplicates arrive.

    Duplicates match on every column, including the date column ``day``, so a batch scans only its own dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], day: str
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self.day = day

    def merge(
        self, batch_id: int, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Write only the new rows and return the aggregate ``metrics`` observed on them."""
        new_rows = rows.dropDuplicates()
        if any(self._parts(before=batch_id)):
            (days,) = rows.agg(collect_epoch_days(self.day)).first()
            new_rows = new_rows.join(
                self.read(before=batch_id).filter(is_in_epoch_days(self.day, days)),
                self.keys,
                "left_anti",
            )
        return self.write(batch_id, new_rows.sortWithinPartitions(self.day), **metrics)

    def _snapshot_order(self) -> list[Column | str]:
        return [self.day]


class UpsertTable(AppendOnlyTable):
    """A table in which the latest batch containing a key upserts or deletes its row."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucketed: bool = False,
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, removed boolean, batch_id int", keys, bucketed
        )

    def merge(
        self, batch_id: int, rows: DataFrame, removed: Column | bool = False
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``removed`` are written as tombstones."""
        self.write(
            batch_id,
            rows.withColumns({"removed": lit(removed), "batch_id": lit(batch_id)}),
        )

    def replace(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace ``old_rows`` with ``new_rows``, writing only the differences."""
        values = struct(
            *(column for column in new_rows.columns if column not in self.keys)
        )
        old = old_rows.select(*self.keys, values.alias("old"))
        new = new_rows.select(*self.keys, values.alias("new"))
        changes = new.join(old, self.keys, "full").filter("NOT old <=> new")
        self.merge(
            batch_id,
            changes.select(*self.keys, "new.*", isnull("new").alias("removed")),
            col("removed"),
        )

    def read(self, before: int | None = None) -> DataFrame:
        snapshot, batches = self._parts(before)
        changes = self._load(batches)
        latest_df = (
            latest_per_key(changes, self.keys, ["batch_id"])
            if len(batches) > 1
            else changes
        )
        current_df = latest_df.filter("NOT removed")
        if snapshot:
            current_df = current_df.unionByName(
                self._load(snapshot).join(changes, self.keys, "left_anti")
            )
        return current_df.drop("removed", "batch_id")


class VersionedTable(AppendOnlyTable):
    """A table that resolves each key to its highest version, regardless of batch order.

    Rows in the initial snapshot have a null version and are superseded by any versioned row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self.version = list(version)

    def merge(
        self, batch_id: int, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Write the batch's latest row for each key, without reading the table."""
        return self.write(batch_id, self._newest(rows), **metrics)

    def read(self, before: int | None = None) -> DataFrame:
        return self._standing(before, self._load)

    def rows_of(
        self, touched_keys: TouchedKeys, before: int | None = None
    ) -> DataFrame:
        """Filter to ``touched_keys`` on load. Otherwise Spark would first join the full snapshot to the batches."""
        return self._standing(
            before, lambda folders: touched_keys.among(self._load(folders))
        )

    def _standing(
        self, before: int | None, load: Callable[[Sequence[str]], DataFrame]
    ) -> DataFrame:
        snapshot, batches = self._parts(before)
        changes = load(batches)
        latest_df = self._newest(changes) if len(batches) > 1 else changes
        if not snapshot:
            return latest_df
        snapshot_df = load(snapshot)
        has_version = self._has_version()
        if self._may_hold_versions(snapshot):
            latest_df = self._newest(snapshot_df.filter(has_version).union(changes))
        return latest_df.unionByName(
            snapshot_df.filter(~has_version).join(changes, self.keys, "left_anti")
        )

    def touched_by(self, batch_id: int, predicate: Column | str) -> DataFrame:
        """Return the latest row as of a batch for each key in it, considering only rows matching ``predicate``."""
        snapshot, batches = self._parts(before=batch_id)
        batch_df = self.batch(batch_id).filter(predicate)
        folders = snapshot + batches if self._may_hold_versions(snapshot) else batches
        if not folders:
            return batch_df
        existing_df = self._load(folders).filter(self._has_version()).filter(predicate)
        return self._newest(
            batch_df.unionByName(existing_df.join(batch_df, self.keys, "left_semi"))
        )

    def _may_hold_versions(self, snapshot: Sequence[str]) -> bool:
        """Return False for the initial snapshot, where a timestamp filter would scan every row and match none."""
        return any(folder != self._folder(_SNAPSHOT, 0) for folder in snapshot)

    def _snapshot_order(self) -> list[Column | str]:
        """Cluster unversioned rows together so that scans for versioned rows can skip them."""
        return [self._has_version(), *self.keys]

    def _has_version(self) -> Column:
        return isnotnull(self.version[0])

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, self.version)
