"""Find strongly correlated tickers with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

A profile's *signature* records which side of each of 1,536 random hyperplanes it lies on (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Each of many hash tables buckets the tickers by a
few of those bits, and tickers that share a bucket and are close in Hamming distance are candidates. Most
collisions only reflect market-wide movement, and the signatures' 256-bit prefixes (*heads*) filter them out.

The signatures, each a tenth the size of a profile, are hash-partitioned into a few blocks, and one task checks
each block pair against all tables. A signature is thus shuffled once per block, regardless of the table count.
Only tickers with a candidate are joined to their profiles, and exact correlations are then checked within the
connected components of the candidate graph.

The guarantee holds at any scale: there are no false positives, and a pair exactly at the threshold is missed
with probability at most ``miss_chance``. More strongly correlated pairs are missed far less often.
"""

import itertools
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from closebook.distributed.graphs import connected_components
from closebook.distributed.skew import HotKeys
from closebook.functions import vectors
from closebook.operators.profiles import ReturnProfiles

MIN_CORRELATION = 0.9

SIGNATURE_BITS = 1_536
HEAD_BITS = 64 * vectors.HEAD_WORDS

# Minimum bits per hash table, regardless of the ticker count.
MIN_TABLE_BITS = 4

# Profiles per tile. A tile is compared with itself or another tile in one matrix operation.
TILE_SIZE = 1_000

# Approximate maximum size of a block of signatures, in tiles. Each task holds two blocks.
BLOCK_TILES = 150

# Candidate groups with more tiles than this are checked for a near-duplicate cluster before comparing all tile pairs.
CROWD_TILES = 16


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: ``count`` hash tables of ``bits`` signature bits each.

    A pair is pruned if its Hamming distance exceeds ``max_distance``, or ``max_head_distance`` for the heads.
    """

    count: int
    bits: int
    max_distance: int
    seed: int = 1
    max_head_distance: int = HEAD_BITS

    @classmethod
    def sized_for(
        cls, tickers: int, threshold: float, miss_chance: float, tile_size: int
    ) -> "HashTables":
        """Size the tables so that a ticker's buckets together hold about half a tile.

        Pruning and bucketing each get a third of the false negative budget ``miss_chance``, and the heads a thousandth.
        """
        if not 0 < miss_chance < 1:
            raise ValueError(
                f"The chance of a miss must lie between 0 and 1, not at {miss_chance}."
            )
        flip_prob = math.acos(threshold) / math.pi
        distances = np.arange(SIGNATURE_BITS + 1)
        distance_pmf = reduce(
            np.convolve, [(1 - flip_prob, flip_prob)] * SIGNATURE_BITS
        )
        in_range = distance_pmf[::-1].cumsum()[::-1] > miss_chance / 3
        head_distance_pmf = reduce(
            np.convolve, [(1 - flip_prob, flip_prob)] * HEAD_BITS
        )
        max_head_distance = int(
            np.flatnonzero(
                head_distance_pmf[::-1].cumsum()[::-1] > miss_chance / 1_000
            )[-1]
        )
        for bits in itertools.count(MIN_TABLE_BITS):
            table_miss_prob = 1 - (1 - distances[in_range] / SIGNATURE_BITS) ** bits
            count = bisect_left(
                range(2**31),
                True,
                key=lambda n: distance_pmf[in_range] @ table_miss_prob**n
                <= miss_chance / 3,
            )
            # Once the buckets far outnumber the tickers, another bit costs more in extra tables than it saves.
            if count * tickers / 2**bits <= tile_size / 2 or 2**bits >= 2 * tickers:
                return cls(
                    count,
                    bits,
                    int(distances[in_range][-1]),
                    max_head_distance=max_head_distance,
                )

    def places(self) -> np.ndarray:
        """Return the signature bit positions sampled by each table."""
        return np.random.default_rng([self.seed, self.bits]).integers(
            SIGNATURE_BITS, size=(self.count, self.bits)
        )

    def signed(self, profiles: DataFrame) -> DataFrame:
        """Compute each ticker's ``signature``."""
        seed = self.seed

        @arrow_udf("array<bigint>")
        def compute_signature(profile: pa.Array) -> pa.Array:
            return vectors.to_list_array(
                vectors.hyperplane_signatures(
                    vectors.to_matrix(profile), SIGNATURE_BITS, seed
                )
            )

        return profiles.select(
            "requested_symbol", compute_signature("profile").alias("signature")
        )


def find_correlated_pairs(
    profiles: ReturnProfiles,
    threshold: float = MIN_CORRELATION,
    miss_chance: float = 1e-3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``symbol_a, symbol_b, correlation`` for the pairs at or above the threshold, without duplicates."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbols, matrix, left, right = vectors.read_block_pair(batches, "profile")
        for tile_pair in itertools.product(
            vectors.split_into_tiles(left, tile_size),
            vectors.split_into_tiles(right, tile_size),
        ):
            left_idx, right_idx, correlation = vectors.linked_rows(
                matrix, *tile_pair, threshold
            )
            pairs = pa.record_batch(
                {
                    "one": symbols.take(left_idx),
                    "other": symbols.take(right_idx),
                    "value": correlation,
                }
            )
            yield pairs.filter(left_idx < right_idx) if left is right else pairs

    candidates = _group_candidates(profiles, threshold, miss_chance, tile_size)
    return candidates.applyInArrow(
        verify_candidates, "one string, other string, value double"
    ).selectExpr(
        "least(one, other) AS symbol_a",
        "greatest(one, other) AS symbol_b",
        "value AS correlation",
    )


def find_comovement_groups(
    profiles: ReturnProfiles,
    threshold: float = MIN_CORRELATION,
    miss_chance: float = 1e-12,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Assign each ticker to its connected component in the correlation graph, labelled by its minimum symbol.

    By default, an edge exactly at the threshold is missed with a probability of one in a trillion.
    """
    edges = _find_spanning_edges(
        _group_candidates(profiles, threshold, miss_chance, tile_size),
        threshold,
        tile_size,
    )
    components = connected_components(edges).withColumnRenamed(
        "name", "requested_symbol"
    )
    members = profiles.rows.join(components, "requested_symbol", "left").selectExpr(
        "requested_symbol", "coalesce(root, requested_symbol) AS group_symbol"
    )
    sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    large_groups = HotKeys.find(members, ["group_symbol"], row_count=profiles.count)
    return large_groups.join(members, sizes, "requested_symbol").select(
        *members.columns, "group_size"
    )


def _group_by_block_pair(
    rows: DataFrame, row_count: int, block_size: int
) -> GroupedData:
    """Replicate each row for every ``partner`` of its ``block`` and group by ``block_pair``, one pair per partition."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    block_count = math.ceil(max(row_count / block_size, math.sqrt(2 * parallelism)))
    return (
        rows.withColumn(
            "block", pmod(xxhash64("requested_symbol"), block_count).cast("int")
        )
        .withColumn("partner", explode(sequence(lit(0), lit(block_count - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .selectExpr(
            "* EXCEPT (low, high)", "int(high * (high + 1) div 2 + low) AS block_pair"
        )
        .repartitionById(block_count * (block_count + 1) // 2, "block_pair")
        .groupBy("block_pair")
    )


def _group_candidates(
    profiles: ReturnProfiles, threshold: float, miss_chance: float, tile_size: int
) -> GroupedData:
    """Find the tickers that have a candidate match in each block pair, and join them to their profiles.

    Rows are grouped into bundles of about one tile. A connected component of candidates is never split, however large.
    """
    tables = HashTables.sized_for(profiles.count, threshold, miss_chance, tile_size)
    bit_positions = tables.places()
    max_distances = (tables.max_distance, tables.max_head_distance)

    def select_candidates(block_pair: pa.Table) -> pa.Table:
        _, signatures, left, right = vectors.read_block_pair(
            block_pair.to_batches(), "signature"
        )
        roots = vectors.find_candidate_roots(
            signatures, left, right, bit_positions, *max_distances
        )
        row_idx, bundles = vectors.bundled(roots, left, right, tile_size)
        return (
            block_pair.drop_columns("signature")
            .take(row_idx)
            .append_column("bundle", pa.array(bundles))
        )

    block_pairs = _group_by_block_pair(
        tables.signed(profiles.rows), profiles.count, BLOCK_TILES * tile_size
    )
    schema = (
        "requested_symbol string, block int, partner int, block_pair int, bundle bigint"
    )
    # Force a sort-merge join: Spark underestimates array sizes and would broadcast profiles that are too large.
    candidates = block_pairs.applyInArrow(select_candidates, schema).join(
        profiles.rows.hint("merge"), "requested_symbol"
    )
    return candidates.groupBy("block_pair", "bundle")


def _find_spanning_edges(
    candidates: GroupedData, threshold: float, tile_size: int
) -> DataFrame:
    """Return a spanning forest of each bundle's correlated pairs as ``low, high`` edges, at most one per ticker."""
    large_group_size = CROWD_TILES * tile_size

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbols, matrix, left, right = vectors.read_block_pair(batches, "profile")
        roots = vectors.find_linked_roots(
            matrix, left, right, threshold, tile_size, len(matrix) > large_group_size
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(symbols)))
        yield pa.record_batch(
            {
                "one": symbols.take(non_root_idx),
                "other": symbols.take(roots[non_root_idx]),
            }
        )

    edges = candidates.applyInArrow(build_spanning_forest, "one string, other string")
    return edges.selectExpr("least(one, other) AS low", "greatest(one, other) AS high")
