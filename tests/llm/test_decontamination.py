"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit, split

from closebook.llm import decontamination
from closebook.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import contamination
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    odd_documents,
    prose,
    with_clashing_columns,
)

BENCHMARK = "item_id bigint, text string"


def collect_contamination(result_df):
    for row in result_df.collect():
        hit_positions = tuple(
            position for span in row.spans for position in range(span.start, span.end)
        )
        assert len(hit_positions) == row.n_hit and all(
            prev.end < curr.start for prev, curr in zip(row.spans, row.spans[1:])
        )
        yield row.doc_id, row.n_words, hit_positions, tuple(row.item_ids)


@pytest.mark.parametrize(
    "winnowing, broadcast_limit",
    [
        (WinnowingConfig(), 9_999),
        (WinnowingConfig(7, 2), 0),
        (WinnowingConfig(9, 8), 9_999),
    ],
)
def test_matches_brute_force_with_hash_ties_and_chance_overlaps(
    frame, corpus, monkeypatch, winnowing, broadcast_limit
):
    monkeypatch.setattr(decontamination, "BROADCAST_LIMIT", broadcast_limit)
    rng = Random(5)
    items = list(
        enumerate(
            " ".join(rng.choices("ab", k=length))
            for length in (6, 8, 9, 10, 11, 25, 40)
        )
    )
    items.append((7, "a " * 50))
    rows = documents(
        [" ".join(rng.choices("ab", k=rng.randint(0, 50))) for _ in range(300)]
        + ["A " * 3_000]
    )
    result_df = find_contamination(corpus(rows), frame(BENCHMARK, items), winnowing)
    assert Counter(collect_contamination(result_df)) == Counter(
        contamination(rows, items, winnowing.match_words)
    )


def test_detects_ten_word_but_not_nine_word_overlap_at_any_offset(frame, corpus):
    item_words = [f"w{i}" for i in range(40)]
    texts = [
        f"x{start}, {'; '.join(item_words[start : start + length]).upper()}!"
        for length in (10, 9)
        for start in range(31)
    ]
    result_df = find_contamination(
        corpus(documents(texts)), frame(BENCHMARK, [(1, " ".join(item_words))])
    )
    assert [row.n_hit for row in sorted(result_df.collect())] == [10] * 31 + [0] * 31


def test_fingerprint_density_is_about_two_sevenths(spark):
    words_df = spark.range(1).select(
        split(lit(prose(Random(2), 7_000)), " ").alias("words")
    )
    positions = [
        row.position
        for row in WinnowingConfig()
        .fingerprints(words_df, lit([10]))
        .select("position")
        .collect()
    ]
    assert 1_900 < len(set(positions)) == len(positions) < 2_100


def test_handles_edge_cases_in_documents_and_benchmark(frame, corpus):
    rows = odd_documents()
    items = [
        (1, None),
        (2, "..."),
        (3, "one"),
        (3, "one"),
        (4, "École"),
        (None, rows[-2][1]),
        (5, rows[6][1][9:900]),
    ]
    items += [(6, rows[-4][1]), (7, "k"), (8, "école")]
    docs_df = with_clashing_columns(corpus(rows))
    benchmark_df = with_clashing_columns(frame(BENCHMARK, items))
    assert Counter(
        collect_contamination(find_contamination(docs_df, benchmark_df))
    ) == Counter(contamination(rows, items))

    clean_df = drop_contaminated(docs_df, benchmark_df)
    expected = [row for row in rows if not next(contamination([row], items))[2]]
    assert Counter(row[:5] for row in clean_df.collect()) == Counter(expected)
    assert_clashing_columns_preserved(clean_df)


def test_handles_empty_tables(frame, corpus):
    assert find_contamination(corpus([]), frame(BENCHMARK, [(1, "a")])).collect() == []
    assert list(
        collect_contamination(
            find_contamination(corpus(documents(["a b"])), frame(BENCHMARK, []))
        )
    ) == [(0, 2, (), ())]
