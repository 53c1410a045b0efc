"""Grade document quality using an ordinal regression trained on ratings and hashed text features.

Features are a text's distinct words, stems and punctuation, plus binned ratios of repetition, all-caps
words and non-alphabetic tokens. Feature hashing removes the need for a vocabulary. One score per text gives
the probability of every grade, and hence the expected grade and the probability of meeting a minimum grade.
"""

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, ifnull, lit

from closebook.functions.columns import ColumnOrName, as_column
from closebook.llm.corpus import sample_labelled_documents
from closebook.llm.expressions import prevent_inlining, to_valid_utf8
from closebook.llm.ordinal_regression import OrdinalModel

TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")

# Word prefixes let inflected forms share features. Several lengths are used because stems vary in length.
STEM_LENGTHS = (3, 5, 7)

# A ratio produces one binary feature for each of these thresholds that it exceeds.
SHARE_LEVELS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def extract_hashed_features(text: str) -> set[int]:
    """Extract features from the full text and return their 32-bit hashes."""
    tokens = TOKEN_PATTERN.findall(text.lower())
    words = text.split()
    ratios = {
        "repeated pairs": 1 - (len(set(pairwise(words))) + 1) / max(len(words), 1),
        "capital words": sum(map(str.isupper, words)) / max(len(words), 1),
        "other than letters": 1
        - (sum(map(str.isalpha, tokens)) + 1) / (len(tokens) + 1),
    }
    ratio_features = (
        f"{name} over {threshold}"
        for name, ratio in ratios.items()
        for threshold in SHARE_LEVELS
        if ratio > threshold
    )
    distinct_tokens = set(tokens)
    stems = {
        token[:length]
        for length in STEM_LENGTHS
        for token in distinct_tokens
        if len(token) >= length
    }
    return set(
        map(
            crc32,
            map(
                str.encode,
                chain(
                    distinct_tokens, [f"{stem} stem" for stem in stems], ratio_features
                ),
            ),
        )
    )


def fit_grade_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    grade: ColumnOrName = "grade",
    max_rows: int = 8_000,
    penalty: float = 0.3,
    seed: int = 0,
) -> OrdinalModel:
    """Fit a model that predicts ``grade`` (higher is better) from the documents in ``ratings_df``, keyed by ``doc_id``.

    The model is fitted on the features of a seeded sample of at most ``max_rows`` rated documents.
    Null grades are ignored. A larger L1 ``penalty`` keeps fewer features.

    Feature weights sum to a single score, so a defect that one word establishes as well as twenty, such as
    abuse, is best labelled with the lowest grade: only the lowest and highest grades have unbounded score ranges.
    """

    @arrow_udf("array<bigint>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            (sorted(extract_hashed_features(text.as_py())) for text in texts),
            pa.list_(pa.int64()),
        )

    sample_df = sample_labelled_documents(
        docs_df, ratings_df, as_column(grade).cast("double"), max_rows, seed
    )
    training_table = (
        sample_df.select(
            "draw", "label", extract_features(to_valid_utf8("text")).alias("features")
        )
        .toArrow()
        .sort_by("draw")
    )
    return OrdinalModel.fit(
        [row.values.to_numpy() for row in training_table["features"]],
        np.array(training_table["label"]),
        penalty,
    )


def grade_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    ``kept`` is true unless the tail probability is below ``min_probability``. Rows are graded independently,
    with no shuffle. Null text is treated as empty and scores 0. A single-grade model assigns that grade
    to every row; a model trained on no ratings predicts nulls and keeps every row.
    """

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [model.score(extract_hashed_features(text.as_py())) for text in texts],
                pa.float64(),
            )

    def probability_at_least(grade: float) -> Column:
        n_lower_grades = sum(model_grade < grade for model_grade in model.grades)
        if 0 < n_lower_grades < len(model.grades):
            return 1 / (1 + exp(model.thresholds[n_lower_grades - 1] - col("score")))
        return lit(float(not n_lower_grades))

    expected_grade = tail_probability = lit(None).cast("double")
    if model.grades:
        increments = (
            (higher - lower) * probability_at_least(higher)
            for lower, higher in pairwise(model.grades)
        )
        expected_grade = sum(increments, lit(model.grades[0]))
        tail_probability = probability_at_least(min_grade)
    return docs_df.withColumn(
        "score", prevent_inlining(score_texts(to_valid_utf8("text")))
    ).withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_probability,
            "kept": ifnull(tail_probability >= min_probability, lit(True)),
        }
    )
