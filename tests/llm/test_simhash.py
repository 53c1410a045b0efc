"""Test SimHash fingerprints against a Python reference, and near-duplicate groups against all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from closebook.functions.vectors import find_component_roots
from closebook.llm import simhash
from closebook.llm.simhash import (
    BLOCK_SIZE,
    drop_near_duplicates,
    fingerprints,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.brute_force import fingerprint_of, groups_by_all_pairs
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    distinct_documents,
    documents,
    odd_documents,
    prose,
    with_clashing_columns,
)


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize("shingle_words", [4, 1])
def test_fingerprints_match_reference_implementation(corpus, shingle_words):
    rows = (
        documents(["a b", "A  b\tc d", "a b c d e", "a a a a a a b"]) + odd_documents()
    )
    actual = fingerprints(with_clashing_columns(corpus(rows)), shingle_words).collect()
    expected = Counter(
        (doc_id, fingerprint_of(text, shingle_words))
        for doc_id, text in distinct_documents(rows)
    )
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in actual) == expected
    assert sum(row.n_rows for row in actual) == len(rows)


@pytest.mark.parametrize(
    "max_distance, block_size, count",
    [
        (4, BLOCK_SIZE, 2_000),
        (4, 3, 2_000),
        (4, 20, 10**10),
        (1, BLOCK_SIZE, 2_000),
        (5, 20, 2_000),
        (0, 20, 2_000),
    ],
)
def test_spanning_edges_yield_same_components_as_all_pairs(
    frame, max_distance, block_size, count
):
    rng = Random(max_distance)
    centre = rng.getrandbits(64)
    chain = [2**64 - 1]
    random_hashes = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(60):
        chain.append(flip_random_bits(rng, chain[-1], max_distance))
    cluster = [flip_random_bits(rng, centre, rng.randint(0, 6)) for _ in range(500)]
    boundary_hashes = [
        flip_random_bits(rng, bits, max_distance + i % 2)
        for i, bits in enumerate(random_hashes)
    ]
    hashes = sorted({0, 1, 2**63, *chain, *random_hashes, *cluster, *boundary_hashes})
    signed_hashes = np.array(hashes, np.uint64).view(np.int64).tolist()

    fingerprints_df = frame("fingerprint bigint", [(bits,) for bits in signed_hashes])
    edges = find_spanning_edges(
        fingerprints_df, count, max_distance, block_size
    ).collect()
    index_by_hash = {bits: i for i, bits in enumerate(signed_hashes)}
    endpoints = (
        np.array([index_by_hash[edge[side]] for edge in edges], int) for side in (0, 1)
    )
    assert find_component_roots(
        len(hashes), *endpoints
    ).tolist() == groups_by_all_pairs(hashes, max_distance)
    assert all(edge.low < edge.high for edge in edges)


def test_dense_cluster_avoids_pairwise_block_comparisons(frame, monkeypatch):
    rng = Random(1)
    pair_counts = []
    find_pairs = simhash._neighbouring_blocks

    def record_pair_count(*args):
        pairs_df = find_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(simhash, "_neighbouring_blocks", record_pair_count)
    cluster = {flip_random_bits(rng, 0, 2) >> 1 for _ in range(3_000)}
    edges_df = find_spanning_edges(
        frame("fingerprint bigint", [(bits,) for bits in cluster]),
        len(cluster),
        4,
        block_size=20,
    )
    assert {edge.high for edge in edges_df.collect()} == cluster - {
        min(cluster)
    } and pair_counts == [0]


def test_component_id_is_minimum_doc_id(corpus):
    rng = Random(6)
    originals = [prose(rng, 600).split() for _ in range(12)]
    texts = [
        " ".join(word for word in rng.choice(originals) if rng.random() > 0.002)
        for _ in range(150)
    ]
    expected = groups_by_all_pairs(list(map(fingerprint_of, texts)))
    groups = sorted(find_near_duplicate_groups(corpus(documents(texts))).collect())
    assert [row.component_id for row in groups] == expected
    assert {row.doc_id for row in groups if row.is_representative} == set(expected)
    assert len(set(expected)) < len(set(map(fingerprint_of, texts))) / 2


def test_deduplicates_edge_case_rows_to_one_per_group(corpus):
    rows = odd_documents()
    deduplicated_df = drop_near_duplicates(with_clashing_columns(corpus(rows)))
    first_row_by_text = {
        (row[1] or "").strip(" \t\r\n\x0b\x0c"): row for row in reversed(rows)
    }
    assert Counter(row[:5] for row in deduplicated_df.collect()) == Counter(
        first_row_by_text.values()
    )
    assert_clashing_columns_preserved(deduplicated_df)


def test_empty_table_returns_no_rows(corpus):
    assert drop_near_duplicates(corpus([])).collect() == []
