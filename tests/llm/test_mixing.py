"""Test token budgets against hand-computed values, and sampling against a sequential scan of each leaf group."""

from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from closebook.llm import mixing
from closebook.llm.corpus import text_hash
from closebook.llm.mixing import MixtureLevel, MixtureRecipe, sample_mixture
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    odd_documents,
    with_clashing_columns,
)

LEVELS = (
    MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}),
    MixtureLevel("source", {"wiki": 2, ("de", "wiki"): 1}),
)


def make_documents(**token_counts):
    """Build ten-word documents that sum to the given token count for each ``lang_source``."""
    paths = [
        name.split("_")
        for name, count in token_counts.items()
        for _ in range(count // 10)
    ]
    return [(doc_id, "word " * 10, *path, 50) for doc_id, path in enumerate(paths)]


@pytest.mark.parametrize(
    "total, max_epochs, group_limit, expected",
    [
        (120, 1, mixing.GROUP_LIMIT, (60, 30, 15, 15)),
        # English web covers the English wiki shortfall; German stays at its 25% share.
        (800, 1, mixing.GROUP_LIMIT, (100, 500, 100, 100)),
        (800, 2, mixing.GROUP_LIMIT, (200, 400, 100, 100)),
        # German exceeds its share only once English is exhausted; German web covers the German wiki shortfall.
        (2_000, 1, 0, (100, 1_000, 300, 600)),
        (99_999, 2, mixing.GROUP_LIMIT, (200, 2_000, 600, 4_000)),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    corpus, monkeypatch, total, max_epochs, group_limit, expected
):
    monkeypatch.setattr(mixing, "GROUP_LIMIT", group_limit)
    monkeypatch.setattr(mixing, "BROADCAST_LIMIT", group_limit)
    docs_df = corpus(
        make_documents(en_wiki=100, en_web=1_000, de_wiki=300, de_web=2_000, xx_web=500)
    )
    mixture = sample_mixture(
        docs_df, MixtureRecipe(LEVELS, total_tokens=total, max_epochs=max_epochs)
    )
    budgets = dict(
        zip([("en", "wiki"), ("en", "web"), ("de", "wiki"), ("de", "web")], expected)
    )
    assert {tuple(row.path): row.budget for row in mixture.budgets.collect()} == budgets
    sampled_counts = Counter(
        (row.lang, row.source) for row in mixture.documents.collect()
    )
    assert sampled_counts == {
        path: -(-budget // 10) for path, budget in budgets.items()
    }


@pytest.mark.parametrize("range_bits", [2, mixing.RANGE_BITS])
def test_samples_shortest_prefix_that_meets_each_leaf_budget(
    corpus, monkeypatch, range_bits
):
    monkeypatch.setattr(mixing, "RANGE_BITS", range_bits)
    rng = Random(2)
    choices = ["en", "de"], ["wiki", "web", "web", "web"], range(100)
    docs_df = corpus([(doc_id, "", *map(rng.choice, choices)) for doc_id in range(600)])
    mixture = sample_mixture(
        docs_df,
        MixtureRecipe(LEVELS, corpus_share=0.8, max_epochs=4, seed=5),
        tokens="n_chars",
    )

    doc_hash = xxhash64("doc_id", text_hash(), lit(5))
    rows = docs_df.withColumn(
        "draws", array(*(xxhash64(doc_hash, lit(epoch)) for epoch in range(4)))
    ).collect()
    expected = []
    for leaf in mixture.budgets.collect():
        leaf_rows = [row for row in rows if [row.lang, row.source] == leaf.path]
        remaining_budget = leaf.budget
        for epoch, _, row in sorted(
            (epoch, row.draws[epoch], row) for row in leaf_rows for epoch in range(4)
        ):
            if remaining_budget > 0 or epoch < leaf.budget // leaf.tokens:
                expected.append((row.doc_id, epoch))
                remaining_budget -= row.n_chars
    assert sorted(mixture.documents.select("doc_id", "epoch").collect()) == sorted(
        expected
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}


def test_sample_depends_on_seed_but_not_row_order(corpus):
    rows = make_documents(en_web=2_000)
    recipe = MixtureRecipe(LEVELS, total_tokens=500)
    runs = [(rows, recipe), (rows[::-1], recipe), (rows, replace(recipe, seed=1))]
    baseline, reordered, reseeded = (
        sorted(sample_mixture(corpus(data), config).documents.collect())
        for data, config in runs
    )
    assert baseline == reordered != reseeded


def test_oversized_budget_samples_all_edge_case_rows_in_every_epoch(corpus):
    recipe = MixtureRecipe([MixtureLevel("lang")], corpus_share=9, max_epochs=2)
    sampled_df = sample_mixture(
        with_clashing_columns(corpus(odd_documents())), recipe
    ).documents
    expected = Counter((*row, epoch) for row in odd_documents() for epoch in (0, 1))
    assert Counter((*row[:5], row.epoch) for row in sampled_df.collect()) == expected
    assert_clashing_columns_preserved(sampled_df, but=("epoch",))


@pytest.mark.parametrize(
    "rows, total",
    [([], 10), ([(1, None, "en", "web", None)], 10), (make_documents(en_web=50), 0)],
)
def test_sample_is_empty_without_tokens_or_budget(corpus, rows, total):
    assert (
        sample_mixture(
            corpus(rows), MixtureRecipe(LEVELS, total_tokens=total)
        ).documents.collect()
        == []
    )


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="Weights"):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="recipe"):
        MixtureRecipe(LEVELS, max_epochs=0)
