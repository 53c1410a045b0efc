"""Near-duplicate detection with 64-bit SimHash fingerprints and an exact search over deletion variants.

When split into ``distance // 2 + 1`` segments, two fingerprints within the Hamming distance have a segment
that differs in at most one bit. Replacing that bit with a wildcard makes the two segments equal, so an
equi-join on the one-wildcard variants finds every candidate pair, which the full distance then verifies.

To handle skew, a dense cluster is never compared in a single task. Identical fingerprints are deduplicated
first. Those that share a segment value form a bucket, which is split into blocks of bounded size, and the
blocks are indexed and paired. Each block pair is verified independently and yields a spanning forest rather
than all its edges. A large cluster of near-duplicates is first connected within its blocks, so that blocks
of the same component need not be compared.

With billions of fingerprints, every bucket fills up with chance collisions. The bits outside a segment are
then split into ``distance + 1`` bands, at least one of which a matching pair must agree on, and each band
subdivides the buckets in its own hash table. This affects only the cost of the search, not its result.

Based on Zhang, Qin, Wang, Sun and Lu, "HmSearch: An Efficient Hamming Distance Query Processing Algorithm" (2013).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from closebook.distributed.checkpoints import checkpoint, checkpoint_counted
from closebook.distributed.graphs import connected_components
from closebook.distributed.skew import BROADCAST_LIMIT, HotKeys, broadcast_if_small
from closebook.functions.arrays import constant_array
from closebook.functions.columns import alias_columns, named_struct
from closebook.llm.corpus import (
    keep_documents,
    text_hash,
    unique_column_name,
    exclude_documents,
)
from closebook.llm.expressions import (
    lower_ascii,
    extract_matches,
    prevent_inlining,
    null_to_empty,
)

BITS = 64

# Approximate maximum number of fingerprints per block; two blocks are compared as one matrix.
BLOCK_SIZE = 1_024

# A bucket with more blocks than this triggers a search for large components before blocks are paired.
CROWD_BLOCKS = 16

# Buckets are subdivided once their expected size from chance collisions alone exceeds this.
FULL_CELL = 256

# A hash table's bit positions: its segment, and the band on which fingerprints in a bucket must also agree.
_Table = tuple[np.ndarray, np.ndarray]


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint, n_rows`` per document; ``n_rows`` is how often its row occurs.

    Text is split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes. A text shorter than one shingle is treated as a single shingle, and a
    null or blank text has fingerprint 0.
    """
    words = col("words")
    shingle_start = col("first")
    shingle = concat_ws(
        " ", *(get(words, shingle_start + offset) for offset in range(shingle_words))
    )
    hashes = (
        docs.select(
            "doc_id",
            "text",
            *alias_columns(text_hash=text_hash(), partition=spark_partition_id()),
        )
        .withColumn(
            "words",
            prevent_inlining(extract_matches(lower_ascii(null_to_empty("text")))),
        )
        .withColumn(
            "first",
            explode(sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))),
        )
        .withColumn("hash", when(size(words) > 0, xxhash64(shingle)).otherwise(0))
    )
    # Each sum packs two bit counters, one in each half of a long. Duplicate rows are summed together only
    # within a partition, which has too few words to overflow a counter.
    half = BITS // 2
    votes = array(
        *(
            expr(f"sum(shiftright(hash, {bit}) & {1 << half | 1})")
            for bit in range(half)
        )
    )
    bit_counts = hashes.groupBy("doc_id", "text_hash", "partition").agg(
        *alias_columns(
            shingles=F.count("*"), n_rows=count_if(shingle_start == 0), votes=votes
        )
    )
    has_majority = f"2 * (shiftright(votes[bit % {half}], bit - bit % {half}) & {(1 << half) - 1}) > shingles"
    simhash_sql = f"aggregate(sequence(0, {BITS - 1}), 0L, (so_far, bit) -> so_far | shiftleft(bigint({has_majority}), bit))"
    fingerprinted = bit_counts.withColumn("fingerprint", expr(simhash_sql))
    return fingerprinted.groupBy("doc_id", "text_hash", "fingerprint").agg(
        F.sum("n_rows").alias("n_rows")
    )


def find_spanning_edges(
    nodes: DataFrame, count: int, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``low, high`` edges spanning the near-duplicate components of ``count`` distinct ``fingerprint`` values."""
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"The distance must be from 0 to {BITS // 2 - 1} bits.")
    tables = list(_iter_hash_tables(count, max_distance))
    unassigned = nodes.withColumn("crowd", lit(None).cast("bigint"))
    blocks, overflow_count = checkpoint_counted(
        _build_blocks(unassigned, tables, block_size), col("part") >= CROWD_BLOCKS
    )
    if not overflow_count:
        return _find_cross_block_edges(blocks, tables, max_distance)

    components = connected_components(
        _verify_candidates(
            blocks.filter("size(members) > 1"), "members", "members", max_distance
        )
    )
    large_components = broadcast_if_small(
        components.groupBy("root").count().filter(col("count") > block_size),
        count // block_size,
    )
    assignments = components.join(large_components, "root", "left_semi").selectExpr(
        "name AS fingerprint", "root AS crowd"
    )
    blocks = checkpoint(
        _build_blocks(
            nodes.join(assignments, "fingerprint", "left"), tables, block_size
        )
    )
    return _find_cross_block_edges(blocks, tables, max_distance).union(
        components.filter("root < name").select("root", "name")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``fingerprints`` of all documents with ``component_id`` and ``is_representative`` added.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and each
    group is a connected component. Its representative is the document with the smallest id, which is
    also the ``component_id``. Null ids sort last and ties are broken by text hash. Duplicate rows
    produce one output row, and all texts without words belong to the same group.
    """
    doc_fingerprints, doc_count = checkpoint_counted(fingerprints(docs, shingle_words))
    sort_key = named_struct(
        no_id=isnull("doc_id"), doc_id="doc_id", text_hash="text_hash"
    )
    nodes, node_count = checkpoint_counted(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_spanning_edges(
            nodes.select("fingerprint"), node_count, max_distance, block_size
        )
    )
    representatives = _with_representatives(
        nodes, components.withColumnRenamed("name", "fingerprint")
    )
    hot_keys = HotKeys.find(doc_fingerprints, ["fingerprint"], row_count=doc_count)
    return hot_keys.join(
        doc_fingerprints, representatives.select("fingerprint", "leader"), "doc_id"
    ).select(
        *doc_fingerprints.columns,
        *alias_columns(
            component_id="leader.doc_id", is_representative=sort_key == col("leader")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unmodified row for the representative of each group from ``find_near_duplicate_groups``."""
    is_duplicated = col("is_representative") & (col("n_rows") > 1)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    affected, duplicated_count = checkpoint_counted(
        groups.filter(~col("is_representative") | is_duplicated), is_duplicated
    )
    unique_docs = exclude_documents(docs, affected)
    if not duplicated_count:
        return unique_docs
    row_num_col = unique_column_name(docs, "copy")
    dedup_window = Window.partitionBy("doc_id", text_hash()).orderBy(
        xxhash64(to_json(struct("*")))
    )
    ranked = keep_documents(docs, affected.filter(is_duplicated)).withColumn(
        row_num_col, row_number().over(dedup_window)
    )
    return unique_docs.union(ranked.filter(col(row_num_col) == 1).drop(row_num_col))


def _with_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``first`` per component. Most fingerprints have no edges and skip the aggregation."""
    connected, count = checkpoint_counted(nodes.join(components, "fingerprint"))
    representatives = broadcast_if_small(
        connected.groupBy("root").agg(F.min("first").alias("leader")), count
    )
    hot_keys = HotKeys.find(connected, ["root"], BROADCAST_LIMIT, count)
    lookup = broadcast_if_small(
        hot_keys.join(connected, representatives, "fingerprint").select(
            "fingerprint", "leader"
        ),
        count,
    )
    return nodes.join(lookup, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _iter_hash_tables(count: int, max_distance: int) -> Iterator[_Table]:
    for segment in np.array_split(np.arange(BITS), max_distance // 2 + 1):
        other_bits = np.setdiff1d(np.arange(BITS), segment)
        is_saturated = count > FULL_CELL << len(segment)
        for band in (
            np.array_split(other_bits, max_distance + 1)
            if is_saturated
            else [other_bits[:0]]
        ):
            yield segment, band


def _build_blocks(nodes: DataFrame, tables: list[_Table], block_size: int) -> DataFrame:
    """Group fingerprints into blocks, returning each block's ``members`` and their shared bucket ``value``.

    The ``block`` key consists of the hash table, the members' known component (``crowd``) if any, the
    salt (``part``), and the bitwise AND and OR of the members.
    """
    fingerprint = col("fingerprint")
    masks = [int(np.bitwise_or.reduce(1 << np.concatenate(table))) for table in tables]
    buckets = nodes.select(
        "*",
        posexplode(array(*map(fingerprint.bitwiseAND, masks))).alias(
            "table_no", "value"
        ),
    )
    # Wrapping ``crowd`` in a struct makes the join key null-safe.
    buckets = buckets.withColumn("kin", struct("table_no", "crowd"))
    salted = HotKeys.find(buckets, ["value", "kin"], block_size).dealt(
        buckets, ["fingerprint", "table_no"], "part"
    )
    block_key = struct(
        "table_no",
        "crowd",
        "part",
        *alias_columns(all_have=bit_and(fingerprint), any_has=bit_or(fingerprint)),
    )
    return salted.groupBy("value", "table_no", "crowd", "part").agg(
        *alias_columns(block=block_key, members=collect_list(fingerprint))
    )


def _find_cross_block_edges(
    blocks: DataFrame, tables: list[_Table], max_distance: int
) -> DataFrame:
    """Return spanning edges for candidate block pairs. Members are joined only for blocks that are in a pair."""
    pairs, pair_count = checkpoint_counted(
        _neighbouring_blocks(blocks, tables, max_distance)
    )
    candidates = pairs
    for side in ("left", "right"):
        members = blocks.select(
            *alias_columns(**{side: "block", f"{side}_members": "members"})
        )
        candidates = candidates.join(
            members.join(
                broadcast_if_small(pairs.select(side), pair_count), side, "left_semi"
            ),
            side,
        )
    return _verify_candidates(candidates, "left_members", "right_members", max_distance)


def _verify_candidates(
    candidates: DataFrame, left: str, right: str, max_distance: int
) -> DataFrame:
    """Compare each row's two fingerprint arrays and return a spanning forest of the pairs within ``max_distance``."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            union_find = _UnionFind()
            for block_pair in zip(*map(_to_numpy_arrays, batch.columns)):
                union_find.link_close(*block_pair, max_distance)
            yield union_find.edges()

    return candidates.select(*alias_columns(left=left, right=right)).mapInArrow(
        verify_batches, "low bigint, high bigint"
    )


def _neighbouring_blocks(
    blocks: DataFrame, tables: list[_Table], max_distance: int
) -> DataFrame:
    """Return candidate ``left, right`` block pairs whose segments differ in at most one bit.

    Pairs are pruned by a lower bound on the Hamming distance: the number of bits set in all members of
    one block and none of the other. The bound is exact for single-fingerprint blocks.
    """
    differing_bits = (
        "(l.block.all_have & ~r.block.any_has) | (r.block.all_have & ~l.block.any_has)"
    )
    is_candidate = expr(
        f"l.block.table_no = r.block.table_no AND bit_count({differing_bits}) <= {max_distance}"
    )
    is_candidate &= expr("(l.block.crowd = r.block.crowd) IS NOT TRUE")
    segments = constant_array((segment.tolist() for segment, _ in tables), "array<int>")
    variants = blocks.withColumn(
        "wildcard", explode(segments[col("table_no")])
    ).withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))
    bit_unset = variants.filter("variant = value")
    bit_set = variants.filter("variant != value")
    same_variant = expr("l.variant = r.variant AND l.wildcard = r.wildcard")
    one_bit_pairs = bit_unset.alias("l").join(
        bit_set.alias("r"), same_variant & is_candidate
    )

    # Equal segments share all their variants, so join them on the segment value to avoid duplicate pairs.
    is_ordered = expr(
        "l.block < r.block OR (l.block = r.block AND l.block.all_have != l.block.any_has)"
    )
    exact_pairs = blocks.alias("l").join(
        blocks.alias("r"), expr("l.value = r.value") & is_candidate & is_ordered
    )
    pair_columns = alias_columns(left="l.block", right="r.block")
    return one_bit_pairs.select(*pair_columns).union(exact_pairs.select(*pair_columns))


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values = lists.values.to_numpy()
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


class _UnionFind:
    """Union-find over the fingerprints of one batch of block pairs; a tree's root is its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        parents = self.parents
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def link_close(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> None:
        """Union the pairs within ``max_distance``, finding each connected component by breadth-first search."""
        adjacency = (
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
        )
        unvisited_left = adjacency.any(axis=1)
        unvisited_right = np.ones(len(right), dtype=bool)
        while unvisited_left.any():
            rows = unvisited_left.argmax(keepdims=True)
            component = []
            while len(rows):
                unvisited_left[rows] = False
                columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited_right)
                unvisited_right[columns] = False
                component += [*left[rows].tolist(), *right[columns].tolist()]
                rows = np.flatnonzero(
                    adjacency[:, columns].any(axis=1) & unvisited_left
                )
            min_root, *other_roots = sorted(set(map(self.root, component)))
            self.parents.update(dict.fromkeys(other_roots, min_root))

    def edges(self) -> pa.RecordBatch:
        nodes = list(self.parents)
        endpoints = {"low": list(map(self.root, nodes)), "high": nodes}
        return pa.record_batch(
            {name: pa.array(values, pa.int64()) for name, values in endpoints.items()}
        )
