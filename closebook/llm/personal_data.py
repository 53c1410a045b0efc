"""Detect personal data (PII) in text using validated regex matches, supplemented by a character-level tagger.

The tagger processes every character. Texts are split into overlapping windows and decoded in batches of
thousands. The spans from each text's windows are then merged into one non-overlapping set.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, length, lit, xxhash64

from closebook.llm.expressions import prevent_inlining, to_valid_utf8
from closebook.llm.sequence_tagger import Tagger

WINDOW_SIZE = 384
WINDOW_OVERLAP = 48
INFERENCE_BATCH_SIZE = 2_000

TRAINING_WINDOW_SIZE = 72
TRAINING_BATCH_SIZE = 32

# Minimum log-odds for accepting a tagged span, equivalent to odds of about 20:1.
MIN_SCORE = 3.0

# Id 0 is padding, each ASCII character has its own id, and all other characters share the last id.
VOCAB_SIZE = 130

# Common formats for each kind. A match that fails at the start of a character run fails anywhere in it, so the
# email and IP patterns are tried only there or at the end of the previous match, which keeps the search linear.
PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_tagger": pa.bool_(),
    }
)


class Span(NamedTuple):
    """A code point range from ``start`` to ``end`` (exclusive). ``score`` is the tagger's log-odds versus no span."""

    start: int
    end: int
    kind: str
    score: float = 0.0


def is_plausible(kind: str, value: str) -> bool:
    """Validate a value with the format-independent checks for its kind: checksum, ranges, digit count or at sign."""
    digit_groups = regex.findall("[0-9]+", value)
    digits = "".join(digit_groups)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ip":
        is_ipv4 = len(digit_groups) == 4 and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in digit_groups
        )
        return is_ipv4 or "::" in value or value.count(":") == 7
    return kind != "email" or bool(
        regex.search(r"(?i)@|[(\[{<] ?at ?[)\]}>]|\bdot\b", value)
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Find each kind's leftmost non-overlapping regex matches and return those that pass validation."""
    has_digit = any(digit in text for digit in "0123456789")
    kinds = [
        kind for kind in PATTERNS if ("@" in text if kind == "email" else has_digit)
    ]
    matches = (
        (kind, match) for kind in kinds for match in PATTERNS[kind].finditer(text)
    )
    return [
        Span(*match.span(), kind)
        for kind, match in matches
        if is_plausible(kind, match[0])
    ]


def resolve_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Combine the spans from a text's windows into one non-overlapping set.

    Overlapping spans of the same kind are duplicates or fragments of one span and are merged. Conflicts
    between kinds are resolved by weighted interval scheduling, which maximises the total score.
    """
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.kind, span.start)):
        if merged and merged[-1].kind == span.kind and span.start < merged[-1].end:
            previous = merged.pop()
            span = previous._replace(
                end=max(previous.end, span.end), score=max(previous.score, span.score)
            )
        merged.append(span)

    merged.sort(key=lambda span: span.end)
    predecessor_counts = [
        bisect_right(merged, span.start, key=lambda other: other.end) for span in merged
    ]
    best_scores = [0.0]
    for span, predecessor_count in zip(merged, predecessor_counts):
        best_scores.append(
            max(best_scores[-1], best_scores[predecessor_count] + span.score)
        )
    selected, remaining = [], len(merged)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(merged[remaining - 1])
            remaining = predecessor_counts[remaining - 1]
        else:
            remaining -= 1
    return selected[::-1]


@dataclass(frozen=True)
class SpanModel:
    """A trained tagger and the names of the span kinds it predicts."""

    kinds: tuple[str, ...]
    tagger: Tagger

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_rows: int = 20_000,
        steps: int = 900,
        seed: int = 0,
    ) -> "SpanModel":
        """Train on rows of ``text`` and ``spans``, an array of ``kind, start, end`` with code point offsets.

        The model is fitted on a seeded sample of at most ``max_rows`` rows. Null or empty texts and spans
        containing a null are ignored. If there are no spans, the model has no kinds and detects nothing.
        """
        passages_df = labelled_df.select(
            to_valid_utf8("text").alias("text"), "spans"
        ).filter(length("text") > 0)
        rows = (
            passages_df.orderBy(xxhash64("text", "spans", lit(seed)))
            .limit(max_rows)
            .collect()
        )
        examples = [(row.text, _get_valid_spans(row)) for row in rows]
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        rng = np.random.default_rng(seed)
        tagger = Tagger.untrained(VOCAB_SIZE, len(kinds), rng)
        _init_embeddings_by_char_class(tagger.embeddings)
        if kinds:
            tagger.train(_iter_training_batches(examples, kinds, rng), steps)
        return cls(kinds, tagger)

    def spans(self, texts: Iterable[str]) -> dict[int, list[Span]]:
        """Predict non-overlapping spans, keyed by text index. Texts with no spans are omitted."""
        if not self.kinds:
            return {}
        spans_by_text = defaultdict(list)
        # Batch windows of similar length together to minimise padding.
        for chunk in batched(_iter_windows(texts), 16 * INFERENCE_BATCH_SIZE):
            for batch in batched(
                sorted(chunk, key=lambda window: len(window[2])), INFERENCE_BATCH_SIZE
            ):
                text_indices, offsets, char_ids = zip(*batch)
                for window_index, kind_id, start, end, score in self.tagger.decode(
                    _pad_windows(char_ids)
                ):
                    offset = offsets[window_index]
                    spans_by_text[text_indices[window_index]].append(
                        Span(offset + start, offset + end, self.kinds[kind_id], score)
                    )
        return {
            text_index: resolve_overlapping_spans(spans)
            for text_index, spans in spans_by_text.items()
        }


def find_personal_data(
    docs_df: DataFrame, model: SpanModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``personal_data``, an array of ``kind, start, end, by_tagger`` findings ordered by start, then kind.

    Findings include every span from ``find_pattern_spans``, plus tagger spans that pass validation, score
    at least ``min_score`` and overlap no regex span. Each row is scanned independently and in full, with
    no shuffle. Null and empty texts have no findings.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int, by_tagger: boolean>>")
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans_by_text = model.spans(text.as_py() for text in texts)
            findings = [
                _merge_findings(text.as_py(), spans_by_text.get(index, ()), min_score)
                for index, text in enumerate(texts)
            ]
            yield pa.array(findings, pa.list_(SPAN_TYPE))

    return docs_df.withColumn(
        "personal_data", prevent_inlining(scan_texts(to_valid_utf8("text")))
    )


def _merge_findings(
    text: str, tagger_spans: Sequence[Span], min_score: float
) -> list[tuple[str, int, int, bool]]:
    findings = [
        (span.kind, span.start, span.end, False) for span in find_pattern_spans(text)
    ]
    if tagger_spans:
        pattern_mask = np.zeros(len(text), dtype=bool)
        for _, start, end, _ in findings:
            pattern_mask[start:end] = True
        for start, end, kind, score in tagger_spans:
            if (
                score >= min_score
                and not pattern_mask[start:end].any()
                and is_plausible(kind, text[start:end])
            ):
                findings.append((kind, start, end, True))
    return sorted(findings, key=lambda finding: finding[1])


def _encode_text(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(code_points, VOCAB_SIZE - 2).astype(np.uint8) + 1


def _iter_windows(texts: Iterable[str]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the text index, offset and character ids of each sliding window."""
    for text_index, text in enumerate(texts):
        char_ids = _encode_text(text)
        for offset in range(
            0, max(len(text) - WINDOW_OVERLAP, bool(text)), WINDOW_SIZE - WINDOW_OVERLAP
        ):
            yield text_index, offset, char_ids[offset : offset + WINDOW_SIZE]


def _pad_windows(windows: Sequence[np.ndarray]) -> np.ndarray:
    """Stack windows as the columns of a batch, right-padding each with at least one padding id."""
    batch = np.zeros((len(windows), max(map(len, windows)) + 1), np.uint8)
    for row, window in zip(batch, windows):
        row[: len(window)] = window
    return batch.T.astype(np.intp, order="C")


def _get_valid_spans(row: Row) -> list[Span]:
    spans = [Span(span.start, span.end, span.kind) for span in row.spans or () if span]
    return [
        span
        for span in spans
        if None not in span and 0 <= span.start < span.end <= len(row.text)
    ]


def _init_embeddings_by_char_class(embeddings: np.ndarray) -> None:
    """Cluster initial embeddings by class (digit, lowercase, uppercase, whitespace) to generalise within each class."""
    ascii_chars = list(map(chr, range(128)))
    for dimension, predicate in enumerate(
        (str.isdigit, str.islower, str.isupper, str.isspace)
    ):
        char_ids = _encode_text("".join(filter(predicate, ascii_chars)))
        embeddings[:, char_ids] *= 0.2
        embeddings[dimension, char_ids] += 1


def _iter_training_batches(
    examples: Sequence[tuple[str, list[Span]]],
    kinds: Sequence[str],
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows from the examples. As at inference, a window may truncate a span at either end."""
    encoded = []
    for text, spans in examples:
        tags = np.zeros(len(text), np.uint8)
        for start, end, kind, _ in sorted(spans):
            if not tags[start:end].any():
                tags[start:end] = 2 * kinds.index(kind) + 2
                tags[start] -= 1
        encoded.append((_encode_text(text), tags))
    while True:
        windows = []
        for index in rng.integers(len(encoded), size=TRAINING_BATCH_SIZE):
            offset = rng.integers(
                max(len(encoded[index][0]) - TRAINING_WINDOW_SIZE, 0) + 1
            )
            windows.append(
                [
                    sequence[offset : offset + TRAINING_WINDOW_SIZE]
                    for sequence in encoded[index]
                ]
            )
        char_ids, tags = map(_pad_windows, zip(*windows))
        tags[0] -= (tags[0] > 0) & (tags[0] % 2 == 0)
        yield char_ids, tags
