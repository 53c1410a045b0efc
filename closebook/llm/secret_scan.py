"""Detect credentials in text using known patterns and a token randomness model.

Two character-level Markov models are fitted on labelled samples, one for random strings and one for
ordinary identifiers. A token is flagged as a secret if its log-likelihood ratio exceeds a threshold.
Transition counting and scanning both use native Spark expressions, and the scan requires no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    explode,
    lit,
    position,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from closebook.functions.arrays import evaluate_once, constant_array, map_with_previous
from closebook.functions.columns import named_struct
from closebook.llm.expressions import (
    extract_matches,
    prevent_inlining,
    null_to_empty,
    prefix_sums,
)

# Characters used in hex, base32, base62, base64 and base64url keys. State 0 is the start of a token.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
STATE_COUNT = len(ALPHABET) + 1

# Known credential formats, as (kind, regex, capture group, minimum length of that group).
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
PATTERN_KINDS = tuple(kind for kind, *_ in PATTERNS)
MODEL_KIND = "random"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of character transitions in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame, smoothing: float = 0.5) -> "RandomnessModel":
        """Fit on all ``sample, is_secret`` rows, collecting only the per-class transition counts to the driver.

        Rows containing nulls are ignored, and samples are split on characters outside ``ALPHABET``.
        ``smoothing`` is added to every count. All log ratios are zero unless both classes are present.
        """
        tokens_df = samples.select(
            "is_secret",
            explode(extract_matches(col("sample"), f"{TOKEN_CHARACTER}+")).alias(
                "token"
            ),
        )
        transitions_df = tokens_df.dropna().select(
            "is_secret", explode(_transition_indices(col("token"))).alias("step")
        )
        transition_counts = Counter()
        state_totals = Counter()
        for is_secret, transition, count in (
            transitions_df.groupBy("is_secret", "step").count().collect()
        ):
            transition_counts[is_secret, transition] = count
            state_totals[is_secret, transition // STATE_COUNT] += count
        if not (state_totals[True, 0] and state_totals[False, 0]):
            return cls((0.0,) * STATE_COUNT**2)

        def log_prob(is_secret: bool, transition: int) -> float:
            total = state_totals[
                is_secret, transition // STATE_COUNT
            ] + smoothing * len(ALPHABET)
            return math.log(
                (transition_counts[is_secret, transition] + smoothing) / total
            )

        return cls(
            tuple(
                log_prob(True, transition) - log_prob(False, transition)
                for transition in range(STATE_COUNT**2)
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token of ``ALPHABET`` characters, in nats. A positive score means it is more likely random."""
        ratio_lookup = constant_array(
            (round(ratio, 4) for ratio in self.log_ratios), "double"
        )
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, transition: acc + ratio_lookup[transition],
        )


def _transition_indices(token: Column) -> Column:
    """Map each (previous, current) character pair in a token to its index in the flattened transition matrix."""
    states = transform(
        extract_matches(token, "."),
        lambda character: position(character, lit(ALPHABET)),
    )
    return evaluate_once(
        states,
        lambda arr: map_with_previous(
            arr, lambda prev_state, state: zeroifnull(prev_state) * STATE_COUNT + state
        ),
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` spans with code point offsets, sorted by start and then kind.

    The kind comes from ``PATTERNS``, or is ``random`` for a token of at least ``min_length`` characters
    whose log-likelihood ratio exceeds ``min_log_ratio``. Spans of the same kind never overlap; spans of
    different kinds may. Each row is scanned independently and in full, and null text yields no spans.
    """
    text = null_to_empty("text")

    def has_min_length(length: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= length

    def is_likely_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) > min_log_ratio

    detectors = [
        (pattern, group, has_min_length(length))
        for _, pattern, group, length in PATTERNS
    ]
    detectors.append((f"{TOKEN_CHARACTER}{{{min_length},}}", 0, is_likely_random))
    matches = concat(
        *(
            _locate_matches(text, rank, *detector)
            for rank, detector in enumerate(detectors)
        )
    )
    kinds = lit([*PATTERN_KINDS, MODEL_KIND])
    spans = transform(
        sort_array(matches),
        lambda span: named_struct(
            kind=kinds[span.rank], start=span.start, end=span.end
        ),
    )
    return docs.withColumn("secrets", prevent_inlining(spans))


def _locate_matches(
    text: Column,
    rank: int,
    pattern: str,
    group: int,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return ``start, rank, end`` for each match whose capture ``group`` satisfies ``predicate``.

    Spark returns matches without their offsets, so offsets are computed as prefix sums of the
    match and gap lengths. Text with no matches is scanned only once.
    """

    def build_span(match: Column, end: Column) -> Column:
        return named_struct(start=end - F.length(match), rank=lit(rank), end=end)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        group_values = extract_matches(text, pattern, group) if group else matches
        spans = zip_with(
            zip_with(matches, end_offsets, build_span),
            group_values,
            lambda span, value: when(predicate(value), span),
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    return evaluate_once(extract_matches(text, pattern), matches_to_spans)
