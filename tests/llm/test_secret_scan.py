"""Test secret patterns against Python regexes, and the randomness model on held-out strings. All credentials are synthetic."""

import math
import string
from random import Random

import pytest
from pyspark.sql.functions import lit

from closebook.llm.expressions import redact_spans
from closebook.llm.secret_scan import ALPHABET, RandomnessModel, find_secrets
from tests.llm.brute_force import secret_spans
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    odd_documents,
    with_clashing_columns,
)

SAMPLES = "sample string, is_secret boolean"
NAME_PARTS = "get set user account request handler default config stream reader index value table service".split()
UNSEEN_IDENTIFIER_PARTS = (
    "string order create result detail content server input random counter".split()
)


def key(rng):
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )


def name(rng, parts):
    words = rng.choices(parts, k=5)
    return rng.choice(
        ["_".join(words), "".join(map(str.title, words)), "_".join(words).upper()]
    )


@pytest.fixture(scope="module")
def model(frame):
    rng = Random(3)
    samples = [(key(rng), True) for _ in range(2_000)] + [
        (name(rng, NAME_PARTS), False) for _ in range(2_000)
    ]
    return RandomnessModel.fit(
        frame(SAMPLES, [*samples, (None, True), ("", False), ("no label", None)])
    )


def test_computes_log_likelihood_ratio_from_smoothed_counts(spark, frame):
    fitted_model = RandomnessModel.fit(
        frame(SAMPLES, [("ab", True), ("ab", True), ("ac", False)]), smoothing=1
    )
    alphabet_size = len(ALPHABET)
    expected = math.log(
        (3 / (2 + alphabet_size)) ** 2
        / (2 / (1 + alphabet_size) * 1 / (1 + alphabet_size))
    )
    (ratio,) = (
        spark.range(1).select(fitted_model.log_likelihood_ratio(lit("ab"))).first()
    )
    assert ratio == pytest.approx(expected, abs=1e-3)


def test_detects_held_out_keys_but_not_identifiers(corpus, model):
    rng = Random(4)
    tokens = [key(rng) for _ in range(300)] + [
        name(rng, NAME_PARTS + UNSEEN_IDENTIFIER_PARTS) for _ in range(300)
    ]
    rows = sorted(
        find_secrets(
            corpus(documents([f"𝐀 é «{token}»." for token in tokens])), model
        ).collect()
    )
    flagged = [
        row.secrets == [("random", 5, 5 + len(token))]
        for row, token in zip(rows, tokens)
    ]
    assert sum(flagged[:300]) >= 294 and sum(flagged[300:]) <= 6


def test_pattern_spans_match_reference_implementation(corpus, model):
    rng = Random(6)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "paſſword",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "𝐀",
    ]
    fragments += [
        "AKIA",
        "AKIA0123456",
        "0123abcd",
        "deadbeefcafe",
        "A1B2C3D4",
        "x.y/z+w-",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [
        "token=secret: abcdefghijklmnop",
        "0123456789abcdef é" * 5_000,
        "f" * 200_000,
    ]
    rows = documents(texts) + odd_documents()
    result_df = find_secrets(with_clashing_columns(corpus(rows)), model)
    scanned = result_df.collect()
    assert len(scanned) == len(rows)
    assert all(
        [span for span in row.secrets if span.kind != "random"]
        == secret_spans(row.text)
        for row in scanned
    )
    assert {span.kind for row in scanned for span in row.secrets} == {
        "assign",
        "access",
        "hex",
        "random",
    }
    assert_clashing_columns_preserved(result_df, but=("secrets",))


def test_uses_only_patterns_when_training_data_lacks_a_class(frame, corpus):
    docs_df = corpus(documents(["Zx81KqP0vLm7Tt3RwYb2 0123456789abcdef"]))
    for samples in ([], [("Zx81KqP0vLm7Tt3RwYb2", True)]):
        assert find_secrets(
            docs_df, RandomnessModel.fit(frame(SAMPLES, samples))
        ).first().secrets == [("hex", 21, 37)]


def test_empty_table_returns_no_rows(corpus, model):
    assert find_secrets(corpus([]), model).collect() == []


def test_redacts_detected_secrets(corpus, model):
    texts = [
        "é token=0123456789abcdef, then Zx81KqP0vLm7Tt3RwYb2",
        "nothing here",
        None,
    ]
    redacted_df = find_secrets(corpus(documents(texts)), model).select(
        "doc_id", redact_spans("text", "secrets")
    )
    assert dict(redacted_df.collect()) == {
        0: "é [assign], then [random]",
        1: "nothing here",
        2: None,
    }
