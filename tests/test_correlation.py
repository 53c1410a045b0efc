"""Test return profiles, correlated pairs and comovement groups against brute-force references."""

import math
from datetime import date
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from closebook.functions import vectors
from closebook.functions.dates import Period
from closebook.operators import correlation
from closebook.operators.correlation import (
    TILE_SIZE,
    HashTables,
    find_comovement_groups,
    find_correlated_pairs,
)
from closebook.operators.profiles import ReturnProfiles, return_profiles
from closebook.sources.tables import read_tables
from tests import brute_force
from tests.building import calendar_rows, price_rows, weekdays_between
from tests.comparing import assert_same_rows, get_query_plan
from tests.measuring import measure_shuffle_write_bytes, measure_shuffle_write_rows


@pytest.fixture(scope="module")
def crowd():
    """Return tickers and profiles: a third are exact or near duplicates, and 30 form a chain with dissimilar ends."""
    rng = np.random.default_rng(4)
    centroid, *basis = np.linalg.qr(rng.standard_normal((60, 3)))[0].T
    matrix = np.vstack(
        [
            np.tile(centroid, (40, 1)),
            centroid
            + rng.standard_normal((110, 60)) * rng.uniform(0.01, 0.07, (110, 1)),
            [
                np.cos(angle) * basis[0] + np.sin(angle) * basis[1]
                for angle in 0.44 * (np.arange(30) // 3)
            ],
            rng.standard_normal((270, 60)),
        ]
    )
    matrix = rng.permutation(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    return [f"T{i:03d}" for i in range(len(matrix))], matrix


@pytest.fixture(scope="module")
def profiles(spark, crowd):
    tickers, matrix = crowd
    df = spark.createDataFrame(
        pa.table(
            {"requested_symbol": tickers, "profile": vectors.to_list_array(matrix)}
        )
    )
    return ReturnProfiles(df, len(tickers), days=[])


def test_profiles_are_clipped_zero_filled_centred_and_normalised(
    spark, awkward, awkward_dir
):
    profiles = return_profiles(
        *read_tables(spark, awkward_dir, "daily_prices", "trading_days")
    )
    expected = {}
    for ticker, bars in brute_force.histories(awkward["daily_prices"]).items():
        returns = {
            dt: bars[dt] / bars[prev_dt] - 1
            for prev_dt, dt in zip(bars, list(bars)[1:])
        }
        values = np.clip([returns.get(dt, 0) for dt in profiles.days], -0.1, 0.1)
        if len(returns.keys() & profiles.days) >= 200 and values.min() < values.max():
            expected[ticker] = (values - values.mean()) / np.linalg.norm(
                values - values.mean()
            )
    actual = dict(profiles.rows.collect())
    assert actual.keys() == expected.keys() and profiles.count == len(expected) > 3
    assert all(np.allclose(actual[ticker], expected[ticker]) for ticker in expected)


@pytest.fixture(scope="module")
def market(spark, large_dir):
    """Return the profiles, tickers and profile matrix for the largest dataset."""
    profiles = return_profiles(
        *read_tables(spark, large_dir, "daily_prices", "trading_days")
    )
    table = profiles.rows.toArrow().sort_by("requested_symbol")
    return (
        profiles,
        table["requested_symbol"].to_pylist(),
        vectors.to_matrix(table["profile"]),
    )


def assert_pairs_correct_with_high_recall(pairs_df, tickers, matrix):
    similarity = matrix @ matrix.T
    true_pairs = {
        (tickers[a], tickers[b]): similarity[a, b]
        for a, b in zip(*np.nonzero(np.triu(similarity >= 0.9, 1)))
    }
    rows = pairs_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) >= 0.99 * len(true_pairs) > 0
    assert all(abs(row.correlation - true_pairs[row[:2]]) < 1e-12 for row in rows)


def compute_brute_force_groups(tickers, matrix):
    adjacency, groups = matrix @ matrix.T >= 0.9, {}
    for root in range(len(tickers)):
        if root not in groups:
            reachable = adjacency[root]
            while (
                expanded := adjacency[reachable].any(axis=0)
            ).sum() > reachable.sum():
                reachable = expanded
            groups |= dict.fromkeys(
                np.flatnonzero(reachable), (tickers[root], reachable.sum())
            )
    return [(tickers[node], *group) for node, group in groups.items()]


@pytest.mark.parametrize("tile_size", [TILE_SIZE, 60])
def test_pairs_are_correct_and_unique_with_high_recall(crowd, profiles, tile_size):
    assert_pairs_correct_with_high_recall(
        find_correlated_pairs(profiles, tile_size=tile_size), *crowd
    )


@pytest.mark.parametrize("tile_size", [TILE_SIZE, 100, 40])
def test_groups_match_brute_force(crowd, profiles, monkeypatch, tile_size):
    monkeypatch.setattr(correlation, "CROWD_TILES", 2)
    assert_same_rows(
        find_comovement_groups(profiles, tile_size=tile_size).collect(),
        compute_brute_force_groups(*crowd),
    )


def test_full_market_matches_brute_force_with_default_settings(market):
    profiles, tickers, matrix = market
    assert_pairs_correct_with_high_recall(
        find_correlated_pairs(profiles), tickers, matrix
    )
    assert_same_rows(
        find_comovement_groups(profiles).collect(),
        compute_brute_force_groups(tickers, matrix),
    )


@pytest.mark.parametrize("tickers", [0, 3_000, 10**6])
def test_lsh_meets_target_recall_at_threshold(tickers):
    tables = HashTables.sized_for(tickers, 0.9, 0.05, TILE_SIZE)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((10_000, 250, 2))
    )[0].transpose(2, 0, 1)
    pair = base, 0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal
    signatures = [
        vectors.hyperplane_signatures(side, correlation.SIGNATURE_BITS, tables.seed)
        for side in pair
    ]
    same_bucket = np.equal(
        *(vectors.bucket_codes(side, tables.places()) for side in signatures)
    ).any(axis=1)
    within_distance = (
        np.bitwise_count(np.bitwise_xor(*signatures).view(np.uint64)).sum(axis=1)
        <= tables.max_distance
    )
    assert tables.bits >= 4 and 0.95 <= np.mean(same_bucket & within_distance) < 0.99


def test_comparison_count_scales_subquadratically():
    def estimate_comparisons(num_tickers):
        tables = HashTables.sized_for(num_tickers, 0.9, 1e-12, TILE_SIZE)
        return tables.count * num_tickers**2 / 2**tables.bits

    assert estimate_comparisons(10**9) / estimate_comparisons(10**6) < 1_000**1.3


def test_extra_hash_tables_for_higher_recall_do_not_inflate_shuffle(spark, profiles):
    for measure in (measure_shuffle_write_rows, measure_shuffle_write_bytes):
        baseline = measure(
            spark, lambda: find_comovement_groups(profiles, miss_chance=1e-2).collect()
        )
        assert (
            measure(spark, lambda: find_comovement_groups(profiles).collect())
            < 1.5 * baseline
        )


@pytest.mark.parametrize("blocks", [1, 2])
def test_colliding_pairs_within_max_distance_share_a_bundle(monkeypatch, blocks):
    monkeypatch.setattr(vectors, "_LISTED_PAIRS", 500)
    rng = np.random.default_rng(2)
    matrix = np.tile(
        rng.standard_normal((201, 60)), (3, 1)
    ) + 0.4 * rng.standard_normal((603, 60))
    tables = HashTables(count=3, bits=5, max_distance=280)
    signatures = vectors.hyperplane_signatures(
        matrix, correlation.SIGNATURE_BITS, tables.seed
    )
    bits = np.unpackbits(signatures.view(np.uint8), axis=1)
    same_bucket = (
        (bits[:, None, tables.places()] == bits[None, :, tables.places()])
        .all(axis=3)
        .any(axis=2)
    )
    within_distance = (
        np.bitwise_count((signatures[:, None] ^ signatures).view(np.uint64)).sum(axis=2)
        <= 280
    )
    left = np.arange(0, 603, blocks)
    right = left if blocks == 1 else np.arange(1, 603, 2)

    roots = vectors.find_candidate_roots(
        signatures, left, right, tables.places(), tables.max_distance
    )
    bundles = dict(zip(*vectors.bundled(roots, left, right, size=1)))
    candidates = [
        (a, b)
        for a, b in np.argwhere(same_bucket & within_distance)
        if a != b and a in left and b in right
    ]
    assert len(set(bundles.values())) > 100 and all(
        bundles[a] == bundles[b] for a, b in candidates
    )


def test_dense_cluster_avoids_all_pairs_comparison(monkeypatch):
    spies = {
        name: Mock(wraps=getattr(vectors, name))
        for name in ("_close_pairs", "linked_rows")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(vectors, name, spy)
    matrix = 1 + 0.05 * np.random.default_rng(3).standard_normal((4_000, 60))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    tables = HashTables.sized_for(4_000, 0.9, 1e-12, 100)
    sides = np.split(np.arange(4_000), 2)
    signatures = vectors.hyperplane_signatures(
        matrix, correlation.SIGNATURE_BITS, tables.seed
    )

    assert not vectors.find_candidate_roots(
        signatures, *sides, tables.places(), tables.max_distance
    ).any()
    assert not vectors.find_linked_roots(
        matrix, *sides, 0.9, tile_size=100, crowded=True
    ).any()
    assert (
        sum(len(call.args[1]) for call in spies["_close_pairs"].call_args_list)
        < 10 * 4_000
    )
    assert spies["linked_rows"].call_count == 2 * 40


@pytest.mark.parametrize("tickers", [30_000, 300_000, 2_000_000])
def test_candidates_per_ticker_stay_bounded_as_market_grows(tickers):
    tables = HashTables.sized_for(tickers, 0.9, 1e-3, TILE_SIZE)
    assert tables.count * tickers / 2**tables.bits <= TILE_SIZE / 2


@pytest.mark.parametrize("blocks", [1, 2])
def test_signature_prefix_filter_prunes_pairs_sharing_only_market_factor(
    monkeypatch, blocks
):
    rng = np.random.default_rng(5)
    returns = 0.7 * rng.standard_normal(250) + rng.standard_normal((3_001, 250))
    matrix = np.vstack([returns, returns[:200] + 0.4 * rng.standard_normal((200, 250))])
    tables = HashTables.sized_for(len(matrix), 0.9, 1e-3, TILE_SIZE)
    left = np.arange(0, len(matrix), blocks)
    signatures = vectors.hyperplane_signatures(
        matrix, correlation.SIGNATURE_BITS, tables.seed
    )
    search_args = (
        signatures,
        left,
        left if blocks == 1 else left[1:] - 1,
        tables.places(),
        tables.max_distance,
    )
    expected = vectors.find_candidate_roots(*search_args)

    monkeypatch.setattr(
        vectors, "_close_pairs", spy := Mock(wraps=vectors._close_pairs)
    )
    roots = vectors.find_candidate_roots(*search_args, tables.max_head_distance)
    assert np.array_equal(roots, expected) and np.array_equal(
        roots[-200:], np.arange(200)
    )
    bucket_calls = spy.call_args_list[vectors._CROWD_TABLES :]
    comparisons = [
        (call.args[0].shape == signatures.shape, len(call.args[1]))
        for call in bucket_calls
    ]
    assert (
        sum(count for is_full, count in comparisons if is_full)
        < sum(count for _, count in comparisons) / 50
    )


def test_signature_prefix_filter_uses_a_thousandth_of_false_negative_budget():
    tables = HashTables.sized_for(3_000, 0.9, 0.5, TILE_SIZE)
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(1).standard_normal((20_000, 250, 2))
    )[0].transpose(2, 0, 1)
    pair = base, 0.9 * base + math.sqrt(1 - 0.9**2) * orthogonal
    signatures = [
        vectors.hyperplane_signatures(side, correlation.SIGNATURE_BITS, tables.seed)
        for side in pair
    ]
    distances = np.bitwise_count(np.bitwise_xor(*signatures).view(np.uint64))[
        :, : vectors.HEAD_WORDS
    ].sum(axis=1)
    assert 0 < np.mean(distances > tables.max_head_distance) < 2 * 0.5 / 1_000


@pytest.mark.parametrize("code_bits", [3, 50])
@pytest.mark.parametrize("blocks", [1, 2])
def test_bucket_collisions_are_emitted_once_unless_already_connected(
    monkeypatch, blocks, code_bits
):
    monkeypatch.setattr(vectors, "_LISTED_PAIRS", 100)
    codes, roots, sides = np.random.default_rng(6).integers(
        [[8], [100], [2]], size=(3, 200)
    )
    rows, batches = vectors._find_bucket_collisions(
        codes << (code_bits - 3), roots, None if blocks == 1 else sides == 1
    )
    actual_pairs = np.sort(rows[np.concatenate(list(batches), axis=1)], axis=0).T
    expected = (
        (codes[:, None] == codes)
        & (roots[:, None] != roots)
        & ((sides[:, None] != sides) | (blocks == 1))
    )
    assert sorted(actual_pairs.tolist()) == np.argwhere(np.triu(expected)).tolist()


def test_profiles_use_packed_weeks_and_last_close_before_period(frame, monkeypatch):
    monkeypatch.setattr(
        "closebook.operators.profiles.checkpoint_counted", lambda df: (df, df.count())
    )
    days = weekdays_between("2025-01-08", "2025-01-13")
    closes = dict(zip(days, [102.0, 51.0, 51.0, 53.55]))
    histories = {
        "NEW": {},
        "PAUSED": {date(2023, 5, 1): 7.0, date(2024, 6, 1): 100.0},
        "SAME WEEK": {date(2025, 1, 3): 7.0, date(2025, 1, 6): 100.0},
    }
    rows = [
        row
        for ticker, prior_closes in histories.items()
        for row in price_rows(ticker, prior_closes | closes)
    ]
    rows += price_rows("ENDED", histories["PAUSED"]) + price_rows(
        "FROZEN", dict.fromkeys(days, 5.0)
    )
    tables = frame("daily_prices", rows), frame("trading_days", calendar_rows(days))
    profiles = return_profiles(*tables, Period(days[0], days[-1]), min_returns=3)

    actual = dict(profiles.rows.collect())
    assert actual.keys() == histories.keys()
    for ticker, prior_closes in histories.items():
        values = np.array([0.02 if prior_closes else 0, -0.1, 0, 0.05])
        assert np.allclose(
            actual[ticker],
            (values - values.mean()) / np.linalg.norm(values - values.mean()),
        )
    assert "Window" not in get_query_plan(
        profiles.rows
    ) and "Generate" not in get_query_plan(profiles.rows)
    assert (
        return_profiles(
            *tables, Period(date(2025, 1, 11), date(2025, 1, 12)), min_returns=0
        ).count
        == 0
    )
