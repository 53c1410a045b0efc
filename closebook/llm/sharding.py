"""Size-balanced sharding using a fixed set of virtual slots.

Each record hashes to a stable slot, one of thousands. A small, versioned map assigns slots to
shards. Rebalancing updates that map, so only records in reassigned slots change shard.

Reassigning slots cannot fix skew from a hot record, one with enough duplicates to overload its slot.
These duplicates are counted map-side and redistributed round-robin across all slots.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from closebook.distributed.checkpoints import checkpoint
from closebook.distributed.skew import HotKeys
from closebook.functions.arrays import constant_array
from closebook.functions.columns import alias_columns
from closebook.llm.corpus import text_hash
from closebook.llm.expressions import null_to_empty
from closebook.sources.folders import has_success_marker, subfolder_names
from closebook.sources.versions import SUCCESS_MARKER_OPTIONS

SLOT_COUNT = 8_192

# Per-record overhead in bytes, added to the text size.
RECORD_OVERHEAD = 16

# A record is hot if it has more than HOT_KEY_ROWS rows and its slot exceeds HOT_KEY_LOAD_FACTOR times the mean load.
HOT_KEY_ROWS = 64
HOT_KEY_LOAD_FACTOR = 2


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where ``shards[slot]`` is the shard that owns the slot."""

    version: int
    shard_count: int
    shards: tuple[int, ...]

    def edited(
        self, slot_bytes: Mapping[int, int], shard_count: int, tolerance: float
    ) -> "SlotMap":
        """The next version, balanced for these loads and this number of shards; this one if no slot must move.

        Slots without a shard go, largest first, to the lightest shard. Then slots move from heavy
        shards to the lightest until all are within ``tolerance`` of the mean load of each other, or
        no single move narrows a gap.
        """
        if not 0 < shard_count <= len(self.shards):
            raise ValueError(
                f"The number of shards must be from 1 to the {len(self.shards)} slots."
            )
        slot_sizes = [slot_bytes.get(slot, 0) for slot in range(len(self.shards))]
        slots_by_shard = _place_unassigned_slots(self.shards, slot_sizes, shard_count)
        _rebalance_shards(
            slots_by_shard, slot_sizes, tolerance * sum(slot_sizes) / shard_count
        )
        shard_by_slot = {
            slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
        }
        shards = tuple(shard_by_slot[slot] for slot in range(len(slot_sizes)))
        unchanged = (shard_count, shards) == (self.shard_count, self.shards)
        return self if unchanged else SlotMap(self.version + 1, shard_count, shards)


def _place_unassigned_slots(
    shards: tuple[int, ...], slot_sizes: list[int], shard_count: int
) -> list[set[int]]:
    slots_by_shard: list[set[int]] = [set() for _ in range(shard_count)]
    unassigned_slots = []
    for slot, shard in enumerate(shards):
        if 0 <= shard < shard_count:
            slots_by_shard[shard].add(slot)
        elif slot_sizes[slot]:
            unassigned_slots.append(slot)
        else:
            slots_by_shard[slot % shard_count].add(slot)
    load_heap = sorted(
        (sum(slot_sizes[slot] for slot in slots), shard)
        for shard, slots in enumerate(slots_by_shard)
    )
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        load, shard = load_heap[0]
        slots_by_shard[shard].add(slot)
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))
    return slots_by_shard


def _rebalance_shards(
    slots_by_shard: list[set[int]], slot_sizes: list[int], max_imbalance: float
) -> None:
    """Greedily rebalance slots in place. Each move reduces the sum of squared loads, which guarantees termination."""
    loads = [sum(slot_sizes[slot] for slot in slots) for slots in slots_by_shard]
    while True:
        target_shard, *source_shards = sorted(
            range(len(slots_by_shard)), key=loads.__getitem__
        )
        for source_shard in reversed(source_shards):
            imbalance = loads[source_shard] - loads[target_shard]
            movable_slots = (
                [
                    slot
                    for slot in slots_by_shard[source_shard]
                    if 0 < slot_sizes[slot] < imbalance
                ]
                if imbalance > max_imbalance
                else []
            )
            if movable_slots:
                break
        else:
            return
        _, slot = min(
            (abs(imbalance - 2 * slot_sizes[slot]), slot) for slot in movable_slots
        )
        slots_by_shard[source_shard].remove(slot)
        slots_by_shard[target_shard].add(slot)
        loads[source_shard] -= slot_sizes[slot]
        loads[target_shard] += slot_sizes[slot]


@dataclass(frozen=True)
class SlotMapStore:
    """Stores each slot map version as a Parquet table in ``<folder>/version=N``. Not safe for concurrent writers."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """The versions that were written to the end, oldest first."""
        return [
            version
            for version in self._begun()
            if has_success_marker(self.spark, f"{self.folder}/version={version}")
        ]

    def load(self, version: int) -> SlotMap:
        rows = sorted(
            self.spark.read.parquet(f"{self.folder}/version={version}").collect()
        )
        return SlotMap(version, rows[0].shard_count, tuple(row.shard for row in rows))

    def save(self, slot_map: SlotMap) -> SlotMap:
        """Save the map under the next unused version, skipping any left by interrupted writes. Never overwrites."""
        version = max(self._begun(), default=0) + 1
        slot_map_df = self.spark.range(1, numPartitions=1).select(
            posexplode(constant_array(slot_map.shards, "int")).alias(
                "virtual_slot", "shard"
            ),
            lit(slot_map.shard_count).alias("shard_count"),
        )
        slot_map_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.folder}/version={version}"
        )
        return replace(slot_map, version=version)

    def _begun(self) -> list[int]:
        names = subfolder_names(self.spark, self.folder)
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    map_dir: str,
    slot_count: int = SLOT_COUNT,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` and ``map_version`` to every row.

    ``size`` is the text's UTF-8 byte length (zero for null) plus the record overhead. ``position`` is a
    contiguous zero-based index within the shard. The latest map in ``map_dir`` is rebalanced for these
    documents and saved as a new version if it changed; ``slot_count`` applies to the first version only.

    The slot is a hash of both id and text, so duplicate texts and rows with duplicate or null ids are
    distributed like any others. Duplicate rows are preserved: they stay adjacent, or are redistributed
    across all slots if the record is hot. Empty input yields no rows and a uniform map. Only one row per
    slot is collected to the driver, and the row-numbering window is partitioned by slot, not by shard.
    """
    store = SlotMapStore(docs.sparkSession, map_dir)
    versions = store.versions()
    current_map = (
        store.load(versions[-1]) if versions else SlotMap(0, 0, (-1,) * slot_count)
    )
    slot_count = len(current_map.shards)

    size = octet_length(null_to_empty("text")).cast("bigint") + RECORD_OVERHEAD
    slotted_df = docs.withColumns(
        {"size": size, "virtual_slot": _to_slot(_record_hash(), slot_count)}
    )
    slot_bytes, slot_row_counts = _compute_slot_loads(slotted_df)
    if hot_keys := _find_hot_records(
        slotted_df, slot_bytes, slot_row_counts, slot_count
    ):
        slotted_df = _redistribute_hot_records(slotted_df, hot_keys, slot_count)
        slot_bytes, slot_row_counts = _compute_slot_loads(slotted_df)

    slot_map = current_map.edited(slot_bytes, shard_count, tolerance)
    if slot_map is not current_map:
        slot_map = store.save(slot_map)

    slot = col("virtual_slot")
    slot_offsets = _compute_slot_offsets(slot_map, slot_row_counts)
    slot_row_number = row_number().over(
        Window.partitionBy(slot).orderBy("doc_id", text_hash())
    )
    return slotted_df.withColumns(
        {
            "shard": constant_array(slot_map.shards, "int")[slot],
            "position": constant_array(slot_offsets, "bigint")[slot]
            + slot_row_number
            - 1,
            "map_version": lit(slot_map.version),
        }
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard with each file sorted by position.

    The row-numbering window has already co-located each slot's rows, so no further shuffle is needed.
    """
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _record_hash() -> Column:
    return xxhash64("doc_id", text_hash())


def _to_slot(value: Column, slot_count: int) -> Column:
    return pmod(value, lit(slot_count)).cast("int")


def _compute_slot_loads(slotted_df: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Return the total bytes and row count for each non-empty slot."""
    loads = slotted_df.groupBy("virtual_slot").agg(F.sum("size"), count("*")).collect()
    return {slot: size for slot, size, _ in loads}, {
        slot: row_count for slot, _, row_count in loads
    }


def _find_hot_records(
    slotted_df: DataFrame,
    slot_bytes: Mapping[int, int],
    slot_row_counts: Mapping[int, int],
    slot_count: int,
) -> HotKeys | None:
    """Find hot records, counting only within skewed slots. Return None if no slot is skewed, the usual case."""
    skew_threshold_bytes = HOT_KEY_LOAD_FACTOR * sum(slot_bytes.values()) / slot_count
    skewed_slots = [
        slot
        for slot, size in slot_bytes.items()
        if size > skew_threshold_bytes and slot_row_counts[slot] > HOT_KEY_ROWS
    ]
    if not skewed_slots:
        return None
    candidates_df = slotted_df.filter(col("virtual_slot").isin(skewed_slots)).select(
        _record_hash().alias("identity")
    )
    return HotKeys.find(candidates_df, ["identity"], HOT_KEY_ROWS)


def _redistribute_hot_records(
    slotted_df: DataFrame, hot_keys: HotKeys, slot_count: int
) -> DataFrame:
    """Aggregate identical hot rows into one row with a count, then explode them round-robin across slots."""
    regular_df, hot_df = hot_keys.split(
        slotted_df.select(*alias_columns(row=struct("*"), identity=_record_hash()))
    )
    hot_counts_df = checkpoint(hot_df.groupBy("row").agg(count("*").alias("repeats")))
    assignments_df = (
        hot_counts_df.withColumn(
            "first_slot", _to_slot(xxhash64(to_json("row")), slot_count)
        )
        .withColumn(
            "turn", expr(f"explode(sequence(0, least(repeats, {slot_count}) - 1))")
        )
        .withColumn("slot", _to_slot(expr("first_slot + turn"), slot_count))
    )
    # Assignments are tiny compared with the rows they explode into, so set the partition count to prevent AQE coalescing.
    repartitioned_df = assignments_df.repartition(
        slotted_df.sparkSession.sparkContext.defaultParallelism, "slot"
    )
    redistributed_df = repartitioned_df.select(
        col("row").withField("virtual_slot", col("slot")).alias("row"),
        expr(f"explode(sequence(turn, repeats - 1, {slot_count}))"),
    )
    return regular_df.select("row.*").union(redistributed_df.select("row.*"))


def _compute_slot_offsets(
    slot_map: SlotMap, slot_row_counts: Mapping[int, int]
) -> tuple[int, ...]:
    """Return each slot's starting row offset within its shard, with slots concatenated in order."""
    shard_row_counts = [0] * slot_map.shard_count
    offsets = []
    for slot, shard in enumerate(slot_map.shards):
        offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += slot_row_counts.get(slot, 0)
    return tuple(offsets)
