"""Test the tagger against path enumeration and numerical gradients, and PII detection on held-out texts. All PII is synthetic."""

import re
from dataclasses import astuple
from itertools import product
from random import Random

import numpy as np
import pytest

from closebook.llm import personal_data
from closebook.llm.personal_data import (
    Span,
    SpanModel,
    find_personal_data,
    find_pattern_spans,
    resolve_overlapping_spans,
)
from closebook.llm.sequence_tagger import Tagger
from tests.llm.brute_force import pii_spans
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    odd_documents,
    prose,
    with_clashing_columns,
)

PASSAGES = "text string, spans array<struct<kind: string, start: int, end: int>>"


def make_passage(rng, prefix):
    """Build a labeled passage containing either PII that no regex matches or a non-PII value."""
    digits, user, host = (
        str(rng.randrange(10**9, 10**10)),
        *re.sub("[ñé]", "", prose(rng, 2)).split(),
    )
    kind, value = rng.choice(
        [
            ("phone", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}"),
            ("email", f"{user}[at]{host}.org"),
            (None, rng.choice([digits[:4], f"{digits[0]}.{digits[1]}", f"({user})"])),
        ]
    )
    spans = [(kind, len(prefix) + 1, len(prefix) + 1 + len(value))] if kind else []
    return f"{prefix} {value} {prose(rng, 5)}", spans


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    passages = [make_passage(rng, prose(rng, rng.randint(1, 9))) for _ in range(2_000)]
    passages += [
        (None, []),
        ("", None),
        ("short", [("email", 2, 99), (None, 0, 1), ("email", None, 1), None]),
    ]
    return SpanModel.fit(spark.createDataFrame(passages, PASSAGES), steps=300)


@pytest.fixture
def tiny():
    """Return a tagger with large random float64 weights, and three short input windows."""
    rng = np.random.default_rng(3)
    initial_weights = astuple(Tagger.untrained(6, 2, rng))
    tagger = Tagger(
        *(
            np.float64(scale) * weights
            for scale, weights in zip((5, 2, 20, 4), initial_weights)
        )
    )
    return tagger, np.array([[1, 2, 3, 4, 0], [5, 5, 2, 0, 0], [3, 0, 0, 0, 0]]).T


def path_scores(tagger, symbols, window):
    emissions = tagger.emissions(symbols)[:, :, window]
    return {
        path: emissions[range(len(path)), path].sum()
        + tagger.transitions[(0, *path[:-1]), path].sum()
        for path in product(range(5), repeat=len(symbols))
    }


@pytest.mark.parametrize("entry_cost", [0, 2, 4, 6, 9, 13, 100])
def test_decode_returns_highest_scoring_path(tiny, entry_cost):
    tagger, symbols = tiny
    tagger.transitions[0, 1:] -= entry_cost
    decoded = list(tagger.decode(symbols))
    assert decoded or entry_cost
    for window in range(3):
        tags = [0] * len(symbols)
        for _, kind, start, end, _ in (span for span in decoded if span[0] == window):
            tags[start:end] = [2 * kind + 1] + [2 * kind + 2] * (end - start - 1)
        scores = path_scores(tagger, symbols, window)
        assert tuple(tags) == max(scores, key=scores.get)


def test_loss_matches_enumeration_and_gradients_match_finite_differences(tiny):
    tagger, symbols = tiny
    tags = np.array([[0, 1, 2, 0, 0], [3, 4, 4, 0, 0], [0, 0, 0, 0, 0]]).T
    loss, gradients = tagger.loss_and_gradients(symbols, tags)
    window_scores = [path_scores(tagger, symbols, window) for window in range(3)]
    nll_losses = [
        np.logaddexp.reduce(list(scores.values())) - scores[tuple(gold)]
        for scores, gold in zip(window_scores, tags.T)
    ]
    assert loss == pytest.approx(np.mean(nll_losses))

    for weights, gradient in zip(vars(tagger).values(), gradients):
        for index in np.argsort(-np.abs(gradient), axis=None)[:12]:
            weights.flat[index] += 1e-6
            numerical_gradient = (
                tagger.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-6
            assert numerical_gradient == pytest.approx(gradient.flat[index], abs=1e-4)
            weights.flat[index] -= 1e-6


def test_padding_does_not_change_emission_scores(tiny):
    tagger, symbols = tiny
    assert np.allclose(
        tagger.emissions(np.pad(symbols, ((0, 9), (0, 0))))[:5],
        tagger.emissions(symbols),
    )


def test_merges_partial_spans_and_resolves_conflicts_by_score():
    partial_spans = [Span(10, 20, "email", 4), Span(15, 30, "email", 9)]
    conflicting_spans = [
        Span(8, 12, "ip", 5),
        Span(40, 60, "card", 7),
        Span(38, 45, "phone", 4),
        Span(50, 70, "phone", 4),
    ]
    assert resolve_overlapping_spans(partial_spans + conflicting_spans) == [
        Span(10, 30, "email", 9),
        *conflicting_spans[2:],
    ]


def test_detects_held_out_pii_across_window_boundary(corpus, model):
    rng = Random(2)
    prefix_lengths = range(
        personal_data.WINDOW_SIZE - personal_data.WINDOW_OVERLAP - 30,
        personal_data.WINDOW_SIZE + 10,
    )
    passages = [
        make_passage(rng, prose(rng, 150)[:length]) for length in [*prefix_lengths] * 3
    ]
    rows = sorted(
        find_personal_data(
            corpus(documents([text for text, _ in passages])), model
        ).collect()
    )
    is_correct = [
        [span[:3] for span in row.personal_data] == spans
        for row, (_, spans) in zip(rows, passages)
    ]
    assert np.mean(is_correct) > 0.95 and all(
        span.by_tagger for row in rows for span in row.personal_data
    )


def test_pattern_spans_match_reference_implementation():
    rng = Random(7)
    fragments = ["a", "b.c", "@", ".", "-", "_", " ", "+", "+1 (", ")", "é"]
    fragments += ["1", "25", "256", "007", "1.2.", "4111 1111 ", "1111"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(20_000)
    ]
    assert all(find_pattern_spans(text) == pii_spans(text) for text in texts)
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        personal_data.PATTERNS
    )


def test_patterns_scan_long_character_runs_in_linear_time():
    assert find_pattern_spans("a" * 500_000 + " @ " + "7" * 500_000 + ".1.1.1") == []
    assert find_pattern_spans("0" * 500_000 + ".1.1.1") == [Span(0, 500_006, "ip")]


def test_reports_pattern_matches_and_no_pii_in_edge_case_rows(corpus, model):
    pii_text = "𝐀 mail ann@example.org or 10.0.0.1, card 4111 1111 1111 1111."
    result_df = find_personal_data(
        with_clashing_columns(corpus(documents([pii_text]) + odd_documents())), model
    )
    scanned = result_df.collect()
    assert len(scanned) == len(odd_documents()) + 1
    assert [row.personal_data for row in scanned if row.personal_data] == [
        [("email", 7, 22, False), ("ip", 26, 34, False), ("card", 41, 60, False)]
    ]
    assert_clashing_columns_preserved(result_df, but=("personal_data",))


def test_handles_empty_tables(spark, corpus):
    empty_model = SpanModel.fit(spark.createDataFrame([], PASSAGES))
    assert find_personal_data(corpus([]), empty_model).collect() == []
    assert find_personal_data(
        corpus(documents(["at 1.2.3.4"])), empty_model
    ).first().personal_data == [("ip", 3, 10, False)]
