"""Explainable quality filtering using text statistics, two fixed rules and a learned decision list.

Statistics and rules are evaluated as row-level Spark expressions, so filtering requires no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
)

from closebook.functions.arrays import evaluate_once, map_with_previous
from closebook.functions.columns import alias_columns, named_struct
from closebook.llm.corpus import sample_labelled_documents, unique_column_name
from closebook.llm.decision_lists import Rule, first_matching_rule, learn_rules
from closebook.llm.expressions import (
    index_range,
    extract_matches,
    prevent_inlining,
    null_to_empty,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Size of the word n-grams used to detect repetition within a text.
PHRASE_WORDS = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features for rule learning, as (numerator, denominator) counts. A zero denominator gives a ratio of zero.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``RATIO_COLUMNS`` and ``base_failed``, computed over each row's full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once.
    ``base_failed`` flags texts with fewer than 50 words or with more than half of their words repeated.
    All counts and ratios are zero for null text.
    """
    stats_col = unique_column_name(docs, "statistics")
    stats_df = _with_statistics_struct(docs, stats_col)
    return stats_df.withColumns(
        {
            field: col(stats_col)[field]
            for field in (*COUNT_COLUMNS, *RATIO_COLUMNS, "base_failed")
        }
    ).drop(stats_col)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rules that reject documents similar to those with ``quality`` 0 in ``labels``.

    Rules are fitted on a seeded sample of at most ``max_rows`` labelled documents, excluding those
    that already fail the fixed rules. No rules are returned unless both classes are present.
    """
    sample_df = sample_labelled_documents(docs, labels, col("quality"), max_rows, seed)
    rows = sorted(
        with_text_statistics(sample_df)
        .filter(~col("base_failed"))
        .select("draw", "label", *RATIO_COLUMNS)
        .collect()
    )
    features = {name: np.array([row[name] for row in rows]) for name in RATIO_COLUMNS}
    return learn_rules(features, np.array([row.label == 0 for row in rows], dtype=bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``with_text_statistics`` columns, ``failed_rule`` (first matching learned rule, or null) and ``kept``.

    Each row is evaluated independently, regardless of its id or any duplicates. Null and empty
    texts fail the fixed rules.
    """
    evaluated_df = with_text_statistics(docs).withColumn(
        "failed_rule", first_matching_rule(rules)
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & isnull("failed_rule"))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with only the input columns."""
    return (
        apply_quality_rules(docs.select(struct("*").alias("row"), "text"), rules)
        .filter("kept")
        .select("row.*")
    )


def _with_statistics_struct(docs: DataFrame, output_col: str) -> DataFrame:
    """Add all statistics as a single struct column."""
    words_col, phrases_col, counts_col = (
        unique_column_name(docs, base_name)
        for base_name in ("words", "phrases", "counts")
    )
    text = null_to_empty("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    count_exprs = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_lines": size(lines),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: size(arr) - size(array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(col(phrases_col)),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_non_letters": _count_characters(text, r"[^\p{L}\s\p{M}]"),
    }
    counts = col(counts_col)
    statistics = named_struct(
        **{field: counts[field] for field in COUNT_COLUMNS},
        **{
            field: counts[numerator] / greatest(counts[denominator], lit(1))
            for field, (numerator, denominator) in RATIO_COLUMNS.items()
        },
        base_failed=(counts.n_words < MIN_WORDS)
        | (100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words),
    )
    return (
        docs.withColumn(words_col, prevent_inlining(extract_matches(text)))
        .withColumn(phrases_col, prevent_inlining(_sorted_phrases(col(words_col))))
        .withColumn(
            counts_col,
            prevent_inlining(
                named_struct(
                    **{
                        field: expr.cast("bigint")
                        for field, expr in count_exprs.items()
                    }
                )
            ),
        )
        .withColumn(output_col, statistics)
        .drop(words_col, phrases_col, counts_col)
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(text, lit(character_class))


def _sorted_phrases(words: Column) -> Column:
    """Return each word n-gram with its start index, sorted so that duplicates are adjacent."""
    phrase_count = greatest(size(words) - PHRASE_WORDS + 1, lit(0))
    shifted_words = {
        f"word{offset}": F.slice(words, offset + 1, phrase_count)
        for offset in range(PHRASE_WORDS)
    }
    return sort_array(
        arrays_zip(*alias_columns(**shifted_words, start=index_range(phrase_count)))
    )


def _count_repeated_words(phrases: Column) -> Column:
    """Count the words covered by duplicate n-grams. ``phrases`` must be sorted."""

    def phrases_equal(left: Column, right: Column) -> Column:
        return (
            (left.word0 == right.word0)
            & (left.word1 == right.word1)
            & (left.word2 == right.word2)
        )

    def count_newly_covered_words(starts: Column) -> Column:
        return map_with_previous(
            starts,
            lambda prev_start, start: least(start - prev_start, lit(PHRASE_WORDS)),
        )

    duplicates = F.filter(
        phrases,
        lambda phrase, i: phrases_equal(phrase, get(phrases, i - 1))
        | phrases_equal(phrase, get(phrases, i + 1)),
    )
    covered_counts = evaluate_once(
        sort_array(duplicates.start), count_newly_covered_words
    )
    return aggregate(covered_counts, lit(0), lambda acc, x: acc + x)
