"""Test the corpus report queries on the sample tables against Python reference implementations."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from closebook.llm import queries, recipe
from tests.comparing import get_query_plan, to_tuples
from tests.llm.brute_force import (
    contamination,
    fingerprint_of,
    groups_by_all_pairs,
    text_counts,
)


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: sorted(to_tuples(pq.read_table(f"{sample_dir}/{name}.parquet")))


def collect_sorted_rows(df):
    assert not any(
        operator in get_query_plan(df)
        for operator in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
    return sorted(df.collect())


def test_shard_assignments(spark, sample_dir, table):
    rows = collect_sorted_rows(queries.shard_assignments(spark, sample_dir))
    shard_sizes = Counter()
    texts = [(doc_id, text.encode()) for doc_id, text, *_ in table("documents")]
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    ]
    for row in rows:
        shard_sizes[row.shard] += row.size
    row_counts = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard in range(40) for slot in range(row_counts[shard])
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots
    assert len(shard_sizes) == 40 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )


def test_benchmark_overlap(spark, sample_dir, table):
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in contamination(
            table("documents"), table("benchmark")
        )
    ]
    assert collect_sorted_rows(queries.benchmark_overlap(spark, sample_dir)) == sorted(
        expected
    )


def test_rule_verdicts(spark, sample_dir, table):
    rows = collect_sorted_rows(queries.rule_verdicts(spark, sample_dir))
    assert [row[:7] for row in rows] == [
        (doc_id, *text_counts(text)) for doc_id, text, *_ in table("documents")
    ]
    assert all(
        rows[doc_id].kept == (quality and not rows[doc_id].base_failed)
        for doc_id, quality, _ in table("labels")
    )


def test_quality_grades(spark, sample_dir, table):
    rows = sorted(queries.quality_grades(spark, sample_dir).collect())
    is_correct = [
        rows[doc_id].kept == (quality and not toxic)
        for doc_id, quality, toxic in table("labels")
    ]
    assert len(rows) == len(table("documents")) and sum(is_correct) > 0.97 * len(
        is_correct
    )


def test_quality_grades_on_held_out_documents(spark, large_dir, tmp_path):
    labels = pq.read_table(f"{large_dir}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    pq.write_table(labels[: len(labels) // 2], tmp_path / "labels.parquet")
    kept_by_id = dict(
        queries.quality_grades(spark, str(tmp_path)).select("doc_id", "kept").collect()
    )
    predictions = defaultdict(list)
    for doc_id, quality, toxic in to_tuples(labels[len(labels) // 2 :]):
        predictions["toxic" if toxic else "clean" if quality else "junk"].append(
            kept_by_id[doc_id]
        )
    assert (
        fmean(predictions["clean"]) > 0.98
        and fmean(predictions["toxic"]) < 0.08
        and fmean(predictions["junk"]) < 0.08
    )


def test_near_duplicates(spark, sample_dir, table):
    hashes = [fingerprint_of(row[1]) for row in table("documents")]
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", group_id)
        for doc_id, group_id in enumerate(groups_by_all_pairs(hashes))
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected


def test_archived_pages(spark, sample_dir, table):
    payloads = [(page_id, html.encode()) for page_id, _, html in table("pages")]
    expected = [
        (page_id, len(html), sha256(html).hexdigest(), "response", None)
        for page_id, html in payloads
    ]
    assert [
        row[:5] for row in sorted(queries.archived_pages(spark, sample_dir).collect())
    ] == expected


def test_document_tokens(spark, sample_dir, table):
    rows = sorted(queries.document_tokens(spark, sample_dir).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, len(text.encode())) for doc_id, text, *_ in table("documents")
    ]
    assert all(
        0 < row.n_tokens <= row.n_bytes and row.over_limit == (row.n_tokens > 512)
        for row in rows
    )


def test_training_mixture_matches_domain_weights(spark, large_dir):
    tokens_by_domain = Counter()
    for row in collect_sorted_rows(queries.training_mixture(spark, large_dir)):
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: tokens / tokens_by_domain.total()
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.01)
