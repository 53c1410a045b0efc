"""NumPy routines that run inside Python tasks, one Arrow batch at a time."""

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate batch sizes for generating pairs and comparing signature words, chosen to fit the CPU cache.
_LISTED_PAIRS = 60_000
_COMPARED_WORDS = 32_000

# Number of leading signature words compared as a prefilter before the rest is fetched.
HEAD_WORDS = 4

# Number of hash tables used to detect dense clusters of near-duplicates.
_CROWD_TABLES = 8


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def exponential_moving_average(histories: pa.Array, span: int) -> pa.Array:
    """Compute the exponential moving average of each list independently, seeded with its first value."""
    offsets = np.concatenate(
        [[0], histories.value_lengths().to_numpy().cumsum()]
    ).astype(np.int32)
    values = histories.flatten().to_numpy()
    averages = np.empty(len(values))
    # A groupby over the lists would build indexes many times the size of the batch.
    for start, end in itertools.pairwise(offsets):
        averages[start:end] = (
            pd.Series(values[start:end]).ewm(span=span, adjust=False).mean().to_numpy()
        )
    return pa.ListArray.from_arrays(offsets, averages)


def daily_returns(
    weeks: pa.Array, prior_closes: pa.Array, days: np.ndarray
) -> np.ndarray:
    """Compute daily returns on the sorted ``days`` for each list of weeks, with NaN for missing returns.

    Weeks are ``struct<monday, closes>`` in date order. A list's first return uses its prior close, if it has one.
    """
    flat_weeks = weeks.flatten()
    by_weekday = (
        flat_weeks.field("closes")
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(flat_weeks), -1)
    )
    week, weekday = np.nonzero(~np.isnan(by_weekday))
    rows = weeks.value_parent_indices().to_numpy()[week]
    closes = by_weekday[week, weekday]
    prev_closes = np.roll(closes, 1)
    first_indices = np.flatnonzero(np.diff(rows, prepend=-1))
    prev_closes[first_indices] = prior_closes.to_numpy(zero_copy_only=False)[
        rows[first_indices]
    ]
    dates = flat_weeks.field("monday").to_numpy()[week] + weekday
    in_days = np.isin(dates, days)
    returns = np.full((len(weeks), len(days)), np.nan)
    with np.errstate(over="ignore"):
        returns[rows[in_days], np.searchsorted(days, dates[in_days])] = (
            closes / prev_closes - 1
        )[in_days]
    return returns


def to_unit_vectors(matrix: np.ndarray) -> pa.Array:
    """Mean-centre and L2-normalise each row, and return the rows as a list array."""
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return to_list_array(centred / np.linalg.norm(centred, axis=1, keepdims=True))


def hyperplane_signatures(vectors: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Compute each vector's LSH signature from ``bits`` random hyperplanes, packed into 64-bit words."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], bits))
    return np.packbits(vectors @ planes > 0, axis=1).view(np.int64)


def bucket_codes(signatures: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return an integer bucket code per signature and hash table. Each row of ``places`` is a table's bit positions."""
    return np.stack(list(_iter_bucket_codes(signatures, places)), axis=1)


def _iter_bucket_codes(
    signatures: np.ndarray, places: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the columns of ``bucket_codes``. Bits are packed into bytes first, which is 8x faster than into full codes."""
    by_word = (
        np.ascontiguousarray(signatures.T)
        .view(np.uint8)
        .reshape(-1, len(signatures), 8)
    )
    by_byte = by_word.transpose(0, 2, 1).reshape(-1, len(signatures))
    for bit_positions in places.tolist():
        codes = np.zeros(len(signatures), np.int64)
        for group in itertools.batched(bit_positions, 8):
            packed = np.zeros(len(signatures), np.uint8)
            for position in group:
                packed += packed
                packed += (by_byte[position // 8] & (128 >> position % 8) > 0).view(
                    np.uint8
                )
            codes <<= len(group)
            codes |= packed
        yield codes


def read_block_pair(
    batches: Iterable[pa.RecordBatch], column: str
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tickers, ``column`` as a matrix, and the left and right row indices.

    The sides are two blocks that reference each other as ``partner``. For a single ``block``, both are the same array.
    """
    table = pa.Table.from_batches(batches)
    side = table["block"].to_numpy() - table["partner"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side > 0) if side.any() else left
    return (
        table["requested_symbol"].combine_chunks(),
        to_matrix(table[column]),
        left,
        right,
    )


def split_into_tiles(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return np.split(rows, range(size, len(rows), size))


def find_candidate_roots(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    places: np.ndarray,
    max_distance: int,
    max_head_distance: int = 64 * HEAD_WORDS,
) -> np.ndarray:
    """Return each row's component root, connecting left and right rows that share a bucket and have similar signatures.

    Similar means a Hamming distance of at most ``max_distance`` overall and ``max_head_distance`` in the leading words.
    """
    heads = signatures[:, :HEAD_WORDS].copy()
    roots = np.arange(len(signatures))
    # Linking adjacent rows in bucket order connects most of a dense cluster, so its pairs can be skipped in every bucket.
    for codes in bucket_codes(signatures, places[:_CROWD_TABLES]).T:
        order = np.argsort(codes)
        roots = _merge_components(
            roots, *_close_pairs(signatures, order[:-1], order[1:], max_distance)
        )
    is_right = None if left is right else np.isin(np.arange(len(roots)), right)
    for codes in _iter_bucket_codes(signatures, places):
        rows, collisions = _find_bucket_collisions(codes, roots, is_right)
        sorted_heads = heads.take(rows, axis=0)
        for candidates in _rebatch_pairs(
            _close_pairs(sorted_heads, *batch, max_head_distance)
            for batch in collisions
        ):
            roots = _merge_components(
                roots, *_close_pairs(signatures, *rows[candidates], max_distance)
            )
    return roots


def _find_bucket_collisions(
    codes: np.ndarray, roots: np.ndarray, is_right: np.ndarray | None
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return row indices sorted by code, and pairs of positions in that order with equal codes but different roots.

    If ``is_right`` is given, each pair has one row from each side.
    """
    root_bits = len(roots).bit_length()
    rows, keys = _sort_rows_by_key(
        (codes << 1 | (0 if is_right is None else is_right)) << root_bits | roots
    )
    starts = _run_ends(keys if is_right is None else keys >> root_bits)
    ends = _run_ends(keys >> (root_bits + 1))
    positions = np.flatnonzero(starts < ends)
    starts, ends = starts[positions], ends[positions]
    if is_right is None:
        return rows, _iter_range_pairs(positions, starts, ends)
    # Within a bucket, right rows sort after left rows. Each left row skips the range of right rows that share its root.
    connected = np.flatnonzero(
        (np.bincount(roots) > 1)[keys[positions] & (2**root_bits - 1)]
    )
    skip_keys = keys[positions[connected]] + 2**root_bits
    skip_starts, skip_ends = np.searchsorted(keys, [skip_keys, skip_keys + 1])
    pairs_before_skip = _iter_range_pairs(
        positions[connected], starts[connected], skip_starts
    )
    starts[connected] = skip_ends
    return rows, itertools.chain(
        pairs_before_skip, _iter_range_pairs(positions, starts, ends)
    )


def _sort_rows_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys in key order. If both fit in one word, they are packed for a much faster sort."""
    row_bits = len(keys).bit_length()
    if keys.max() >> (63 - row_bits):
        rows = np.argsort(keys)
        return rows, keys[rows]
    packed = np.sort(keys << row_bits | np.arange(len(keys)))
    return packed & (2**row_bits - 1), packed >> row_bits


def _run_ends(values: np.ndarray) -> np.ndarray:
    """For each element of a sorted array, return the exclusive end index of its run of equal values."""
    changes = values[1:] != values[:-1]
    return (np.flatnonzero(np.append(changes, True)) + 1)[
        np.append(False, changes).cumsum()
    ]


def _iter_range_pairs(
    places: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches that pair each position in ``places`` with every index in its ``[start, end)`` range."""
    counts = ends - starts
    splits = np.searchsorted(
        counts.cumsum(), range(_LISTED_PAIRS, counts.sum(), _LISTED_PAIRS)
    )
    for batch_positions, batch_ends, batch_counts in zip(
        *(np.split(column, splits) for column in (places, ends, counts))
    ):
        range_ids = np.arange(len(batch_positions)).repeat(batch_counts)
        yield batch_positions[range_ids], np.arange(len(range_ids)) + (
            batch_ends - batch_counts.cumsum()
        )[range_ids]


def _rebatch_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Combine small batches of pairs to avoid recomputing every row's root for each one."""
    buffer, count = [], 0
    for batch in pairs:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _LISTED_PAIRS:
            yield np.concatenate(buffer, axis=1)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer, axis=1)


def _close_pairs(
    signatures: np.ndarray, one: np.ndarray, other: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    batch_size = _COMPARED_WORDS // signatures.shape[1]
    ones = np.ones(signatures.shape[1], np.float32)
    batches = zip(
        split_into_tiles(one, batch_size), split_into_tiles(other, batch_size)
    )
    differences = (
        signatures.take(left, axis=0) ^ signatures.take(right, axis=0)
        for left, right in batches
    )
    distances = [
        np.bitwise_count(words.view(np.uint64)).astype(np.float32) @ ones
        for words in differences
    ]
    matches = np.flatnonzero(np.concatenate(distances) <= max_distance)
    return one[matches], other[matches]


def bundled(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows that share a root with a row on the other side, and bundle ids that never split a component."""
    left_counts, right_counts = (
        np.bincount(roots[side], minlength=len(roots))[roots] for side in (left, right)
    )
    rows = np.flatnonzero(
        left_counts > 1 if left is right else (left_counts > 0) & (right_counts > 0)
    )
    return rows, np.searchsorted(np.sort(roots[rows]), roots[rows]) // size


def linked_rows(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left index, right index and cosine similarity of unit vector pairs at or above the threshold."""
    similarities = np.minimum(vectors[left] @ vectors[right].T, 1.0)
    rows, columns = np.nonzero(similarities >= threshold)
    return left[rows], right[columns], similarities[rows, columns]


def find_linked_roots(
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    tile_size: int,
    crowded: bool,
) -> np.ndarray:
    """Return each row's component root in the similarity graph, skipping tile pairs already in one component.

    If ``crowded``, rows are first shuffled into tiles twice, with different seeds, and compared only within
    each tile. The second pass merges the components found by the first.
    """
    roots = np.arange(len(vectors))
    for seed in (1, 2) if crowded else ():
        for tile in split_into_tiles(
            np.random.default_rng(seed).permutation(len(vectors)), tile_size
        ):
            roots = _merge_components(
                roots, *linked_rows(vectors, tile, tile, threshold)[:2]
            )
    by_component_size = (
        side[np.lexsort((roots[side], -np.bincount(roots)[roots[side]]))]
        for side in (left, right)
    )
    for tiles in itertools.product(
        *(split_into_tiles(side, tile_size) for side in by_component_size)
    ):
        if np.ptp(roots[np.concatenate(tiles)]):
            roots = _merge_components(
                roots, *linked_rows(vectors, *tiles, threshold)[:2]
            )
    return roots


def _merge_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    return (
        find_component_roots(len(roots), roots[one], roots[other])[roots]
        if len(one)
        else roots
    )


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its connected component."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    return ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)
