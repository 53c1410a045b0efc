"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest

from closebook.functions.vectors import find_component_roots
from closebook.llm.personal_data import Span
from tests.llm.corpora import distinct_documents

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def contamination(rows, benchmark_items, match_words=10):
    """Yield each document's ID, word count, contaminated word positions and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - match_words + 1, bool(words))):
            ngram_index[tuple(words[start : start + match_words])].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in distinct_documents(rows):
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(matched_ids - {None})
        )


def secret_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def passes_luhn(digits):
    weighted = (
        "0246813579"[int(digit)] if i % 2 else digit
        for i, digit in enumerate(digits[::-1])
    )
    return sum(map(int, weighted)) % 10 == 0


def pii_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        Span(*match.span(), kind)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and repeated-trigram words; flag fixed-rule failures."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    fails_rules = len(words) < 50 or 2 * repeat_count > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeat_count,
        fails_rules,
    )


def fingerprint_of(text, shingle_words=4):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups_by_all_pairs(fingerprints, max_distance=4):
    """Return, for each fingerprint, the index of the first fingerprint in its connected component."""
    bits = np.array(fingerprints, np.uint64)
    return find_component_roots(
        len(bits), *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ).tolist()
