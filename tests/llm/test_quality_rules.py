"""Test text statistics against a Python reference implementation, and rule learning on held-out rows."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from closebook.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from closebook.llm.quality_rules import (
    COUNT_COLUMNS,
    drop_low_quality,
    apply_quality_rules,
    learn_quality_rules,
    with_text_statistics,
)
from tests.llm.brute_force import text_counts
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    odd_documents,
    prose,
    with_clashing_columns,
)

LABELS = "doc_id bigint, quality int"


def test_statistics_match_reference_implementation(corpus):
    rng = Random(3)
    fragments = ["a", "b", "A", "𝐀#", "<>", " ", " ", " ", "\n", "\n", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 250))) for _ in range(300)]
    half_repeated = " ".join(f"w{i}" for i in [*range(15), *range(45)])
    rows = (
        documents([*texts, half_repeated, half_repeated[:-4], "a " * 40_000])
        + odd_documents()
    )
    result_df = with_text_statistics(with_clashing_columns(corpus(rows)))
    actual = result_df.select("text", *COUNT_COLUMNS, "base_failed").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (row[1], *text_counts(row[1])) for row in rows
    )
    assert_clashing_columns_preserved(result_df, but=("n_words",))


def test_learns_conjunction_and_single_condition_despite_label_noise():
    rng = np.random.default_rng(2)
    features = dict(zip("xyzw", rng.random((4, 6_000))))
    is_bad = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    rules = learn_rules(features, is_bad ^ (rng.random(6_000) < 0.02))
    rule_masks = [
        np.all(
            [cond.holds(features[cond.statistic]) for cond in rule.conditions], axis=0
        )
        for rule in rules
    ]
    assert np.mean(np.any(rule_masks, axis=0) == is_bad) > 0.99 and len(rules) <= 4
    assert {
        "".join(sorted({cond.statistic for cond in rule.conditions}))
        for rule in rules[:2]
    } == {"xy", "z"}


@pytest.mark.parametrize("is_bad", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_learns_no_rules_from_single_class_or_constant_feature(is_bad):
    assert learn_rules({"x": np.ones(len(is_bad))}, np.array(is_bad, dtype=bool)) == []


def test_returns_name_of_first_matching_rule(frame):
    high_x = Condition("x", True, 5)
    low_y = Condition("y", False, 1)
    df = frame("x int, y int", [(9, 0), (9, 2), (5, 1), (5, 2)])
    result_df = df.select(
        first_matching_rule(
            [Rule((high_x, low_y), 3, 0), Rule((high_x,), 2, 0), Rule((low_y,), 2, 0)]
        )
    )
    assert [name for (name,) in result_df.collect()] == [
        "x > 5 AND y <= 1",
        "x > 5",
        "y <= 1",
        None,
    ]


def test_learned_rules_drop_held_out_low_quality_rows_and_keep_clean_rows(
    frame, corpus
):
    rng = Random(4)
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "815 "),
    ]
    row_transforms = rng.choices(transforms, k=500)
    rows = documents(
        [transform(prose(rng, rng.randint(60, 150))) for transform in row_transforms]
    )
    labels = [
        (doc_id, int(transform is str))
        for doc_id, transform in enumerate(row_transforms[:300])
    ] + [(None, 0), (400, None)]
    docs_df = with_clashing_columns(corpus(rows + odd_documents()))
    rules = learn_quality_rules(docs_df, frame(LABELS, labels * 2), max_rows=250)

    filtered_df = drop_low_quality(docs_df, rules)
    clean_rows = [
        row for row, transform in zip(rows, row_transforms) if transform is str
    ]
    clean_rows += [row for row in odd_documents() if not text_counts(row[1])[-1]]
    assert Counter(row[:5] for row in filtered_df.collect()) == Counter(clean_rows)
    assert_clashing_columns_preserved(filtered_df)
    assert apply_quality_rules(docs_df, rules).filter("kept").count() == len(clean_rows)


def test_handles_empty_tables(frame, corpus):
    docs_df = corpus(documents([prose(Random(1), 60), "short"]))
    assert learn_quality_rules(docs_df, frame(LABELS, [])) == []
    assert learn_quality_rules(corpus([]), frame(LABELS, [(1, 0)])) == []
    assert [row.doc_id for row in drop_low_quality(docs_df, []).collect()] == [0]
    assert apply_quality_rules(corpus([]), []).collect() == []
