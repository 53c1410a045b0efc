"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "vel",
    "ño",
    "dra",
    "sun",
    "pe",
    "ist",
    "or",
    "zé",
    "ban",
    "chi",
]

# Column names that the operators use internally or in their output, plus one that needs quoting.
CLASHING_NAMES = (
    "words",
    "Row",
    "path",
    "identity",
    "text_hash",
    "listed",
    "counts",
    "statistics",
    "phrases",
    "first",
    "hash",
    "fingerprint",
    "position",
    "label",
    "draw",
    "copy",
    "drawn_in",
    "salt",
    "tokens",
    "start",
    "a.b",
    "size",
    "shard",
    "epoch",
    "kept",
    "score",
    "n_words",
    "n_tokens",
    "secrets",
    "personal_data",
    "component_id",
)


def prose(rng: Random, word_count: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def documents(texts: list[str | None], first_id: int = 0) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            ("en", "de")[doc_id % 2],
            f"src{doc_id % 7}",
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts, first_id)
    ]


def odd_documents() -> list[tuple]:
    """Return edge cases: nulls in every column, empty, blank and very long texts, and duplicate texts, rows and IDs."""
    rng = Random(1)
    normal_texts = [prose(rng, 70) for _ in range(6)]
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "ÉCOLE İstanbul 𝐀𝐁 \u212a\xa0no-break\x1c\x00",
        "x" * 100_000,
    ]
    rows = documents(
        [*texts, prose(rng, 30_000), *normal_texts[:3], normal_texts[0]], first_id=9_000
    )
    null_id_rows = [
        (None, text, None, None, None)
        for text in (normal_texts[3], normal_texts[4], None)
    ]
    return [
        *rows,
        rows[-2],
        rows[-2],
        (rows[-3][0], normal_texts[5], "en", None, 1),
        *null_id_rows,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(
    result_df: DataFrame, but: tuple[str, ...] = ()
) -> None:
    assert max(Counter(column.lower() for column in result_df.columns).values()) == 1
    row = result_df.first()
    assert all(row[name] == name for name in CLASHING_NAMES if name not in but)


def distinct_documents(rows: list[tuple]) -> set[tuple]:
    return {(doc_id, text or "") for doc_id, text, *_ in rows}
